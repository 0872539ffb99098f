"""Compare two tables as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import quote_identifier


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row in `source` (as `source_rows`) and `target` (as `loaded_rows`).

    Comparison is null-safe. Both sides share one aggregation, so duplicates are counted map-side.
    """
    combined = source.withColumn("_in_source", F.lit(True)).unionByName(
        target.withColumn("_in_source", F.lit(False))
    )
    return combined.groupBy(*map(quote_identifier, source.columns)).agg(
        F.count_if("_in_source").alias("source_rows"),
        F.count_if(~F.col("_in_source")).alias("loaded_rows"),
    )


def reconcile_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `side` (missing or unexpected) and `row_count`."""
    return (
        count_row_occurrences(expected, actual)
        .filter("source_rows != loaded_rows")
        .selectExpr(
            *map(quote_identifier, expected.columns),
            "if(source_rows > loaded_rows, 'missing', 'unexpected') AS side",
            "abs(source_rows - loaded_rows) AS row_count",
        )
    )


def new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows of `incoming` not in `existing`. Unlike `subtract`, this uses no join."""
    return (
        count_row_occurrences(incoming, existing)
        .filter("loaded_rows = 0")
        .drop("source_rows", "loaded_rows")
    )
