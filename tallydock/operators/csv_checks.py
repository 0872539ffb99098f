"""Pre-load checks on the headers, field counts and values of CSV objects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallydock.functions.casts import cast_text, is_full_match

# Values with leading zeros are codes rather than numbers, and casting would drop the zeros.
_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"


def detect_header_drift(
    headers: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return `missing_names`, `extra_names` and `is_reordered` (for shared columns) per object."""
    expected_header = F.lit(list(expected_columns))
    return headers.select(
        "object_key",
        F.array_except(expected_header, "header").alias("missing_names"),
        F.filter("header", lambda name: ~name.isin(*expected_columns)).alias(
            "extra_names"
        ),
        (
            F.array_intersect("header", expected_header)
            != F.array_intersect(expected_header, "header")
        ).alias("is_reordered"),
    )


def with_shape_outcome(
    records: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Add `outcome`: "header" on a header mismatch, else "short", "long" or "ok" by field count."""
    field_count = F.col("field_count")
    outcome = (
        F.when(F.col("header") != F.lit(list(expected_columns)), "header")
        .when(field_count < len(expected_columns), "short")
        .when(field_count > len(expected_columns), "long")
        .otherwise("ok")
    )
    return records.withColumn("outcome", outcome)


def infer_types(cells: DataFrame) -> DataFrame:
    """Return the non-null count (`filled_count`) and narrowest lossless type per object and column.

    `inferred_type` is long, double, date or string. All-null columns default to string.
    """
    value = F.col("value")
    type_checks = {
        "long": is_full_match(value, _INTEGER_PATTERN)
        & value.try_cast("long").isNotNull(),
        "double": is_full_match(value, rf"{_INTEGER_PATTERN}(\.[0-9]+)?"),
        "date": cast_text(value, DateType()).isNotNull(),
    }
    candidate_types = [
        F.when(F.every(F.when(value.isNotNull(), check)), name)
        for name, check in type_checks.items()
    ]
    return cells.groupBy("object_key", "column_name").agg(
        F.count("value").alias("filled_count"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )
