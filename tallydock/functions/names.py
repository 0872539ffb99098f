"""Helpers for data-derived column names, which may contain dots or backticks or differ only by case."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COLUMNS_SETTING = "spark.tallydock.maxColumns"
MAX_COLUMNS = 20_000


def quote_identifier(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column `name`, treating dots as literal characters."""
    return F.col(quote_identifier(name))


def sanitize_name(name: str) -> str:
    """Replace each sequence of non-word characters in `name` with an underscore."""
    return re.sub(r"\W+", "_", name)


def to_sql_names(names: Iterable[str]) -> list[str]:
    """Convert `names` to unique SQL identifiers that need no quoting.

    For example, `geo.zone` and `Geo Zone` become `geo_zone` and `geo_zone__2`. Identifiers that
    would not start with an ASCII letter are prefixed with `attr`.
    """
    counts, sql_names = Counter(), []
    for name in names:
        tokens = re.findall("[A-Za-z0-9]+", name)
        base = "_".join(
            tokens if tokens and tokens[0][0].isalpha() else ["attr", *tokens]
        ).lower()
        counts[base] += 1
        sql_names.append(base if counts[base] == 1 else f"{base}__{counts[base]}")
    return sql_names


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to case-insensitive duplicates: `Name`, `name` become `Name`, `name_2`."""
    names = [name or "_" for name in names]
    reserved = {name.lower() for name in names}
    assigned: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in assigned or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        assigned[candidate.lower()] = candidate
    return list(assigned.values())


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return disambiguate_names([*df.columns, f"_{base_name}"])[-1]


def discover_names(df: DataFrame, names: Column, limit: int | None = None) -> list[str]:
    """Collect the distinct names in an array column, ordered by earliest position and then name.

    Raises `ValueError` if there are more than `limit` names (default: `spark.tallydock.maxColumns`).
    """
    limit = limit or int(
        df.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(MAX_COLUMNS))
    )
    name_rows = (
        df.select(F.posexplode(names).alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(limit + 1)
    )
    if len(name_rows) > limit:
        raise ValueError(
            f"the data has more than {limit} column names; name the ones to keep"
        )
    return [row["name"] for row in name_rows]
