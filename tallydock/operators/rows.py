"""Select, count, deduplicate and preview rows, and convert them to and from JSON."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.functions.json_text import with_members
from tallydock.functions.names import column, disambiguate_names, quote_identifier
from tallydock.operators.joins import broadcast_if_small

PREVIEW_ROWS = 20
DISTINCT_ROWS_PER_TASK = 500_000

# At this sample size and threshold, a row is hot if its duplicates fill about a tenth of a task.
_SAMPLES_PER_TASK = 100
_HOT_ROW_SAMPLE_THRESHOLD = 10


def select_fields(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named top-level columns, treating dots in names as literal characters."""
    return rows.select(*map(quote_identifier, names))


def empty_as_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as the CSV reader does."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: F.nullif(column(name), F.lit("")) for name in string_cols}
    )


def deduplicate_rows(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of the named columns (default: all); nulls compare equal.

    A plain `distinct` holds all rows of an input split in memory, so a large table is first hash
    partitioned, with the partition count based on its row count. Hot rows, found by sampling,
    bypass that shuffle to avoid skew; the result does not depend on the sample.
    `rows` is scanned three times, so materialize it after an expensive or nondeterministic step.
    """
    selected = select_fields(rows, names or rows.columns)
    num_tasks = (
        0
        if selected.isStreaming
        else math.ceil(selected.count() / DISTINCT_ROWS_PER_TASK)
    )
    # A task holds repartitioned rows twice, so splitting into two partitions saves no memory.
    if num_tasks <= 2:
        return selected.distinct()
    keys = [f"c{position}" for position in range(len(selected.columns))]
    renamed = selected.toDF(*keys)
    sample_counts = (
        renamed.sample(_SAMPLES_PER_TASK / DISTINCT_ROWS_PER_TASK, seed=0)
        .groupBy(keys)
        .count()
    )
    hot_rows = storage.truncate_lineage(
        sample_counts.filter(F.col("count") >= _HOT_ROW_SAMPLE_THRESHOLD).select(keys)
    )
    join_conditions = [
        F.col(f"given.{key}").eqNullSafe(F.col(f"frequent.{key}")) for key in keys
    ]
    hot_lookup = broadcast_if_small(hot_rows).alias("frequent")
    remaining = renamed.alias("given").join(hot_lookup, join_conditions, "left_anti")
    repartitioned = remaining.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
    return repartitioned.distinct().union(hot_rows).toDF(*selected.columns)


def take_rows(rows: DataFrame, count: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return `count` arbitrary rows, or the first `count` by `order_by`, without a full sort."""
    return (rows.orderBy(*map(quote_identifier, order_by)) if order_by else rows).limit(
        count
    )


def preview(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Print the first rows as a table and return those same rows."""
    preview_df = storage.truncate_lineage(rows.limit(count))
    preview_df.show(count)
    return preview_df


def rows_to_json(rows: DataFrame) -> DataFrame:
    """Serialize each row to a compact JSON object in `json_text`, omitting null fields."""
    return rows.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("json_text")
    )


def json_to_rows(lines: DataFrame, text: str, names: Sequence[str]) -> DataFrame:
    """Parse the JSON in column `text`, adding `is_good` and a string column per top-level name.

    `is_good` is true if the line is exactly one strict JSON object; otherwise its members are null.
    """
    members = F.col("_members")
    return (
        with_members(lines, "_members", column(text))
        .withColumn("is_good", members.isNotNull())
        .select(
            "*",
            *(
                members[name].alias(alias)
                for name, alias in zip(names, disambiguate_names(names))
            ),
        )
        .drop("_members")
    )
