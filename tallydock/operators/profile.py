"""Exact column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import column


def profile_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per named column with its counts, maximum length and most frequent value.

    Values are cast to strings. Frequency ties go to the smallest value. All columns share one scan.
    """
    text_df = df.select(*(column(name).cast("string").alias(name) for name in names))
    value_counts = (
        text_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias("column_name"), F.lit(0).alias("count")
    )
    most_frequent = F.min(
        F.expr("if(value IS NULL, NULL, struct(-count AS rarity, value))")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0))").alias("null_count"),
            F.expr("sum(if(value = '', count, 0))").alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
