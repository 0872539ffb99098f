"""Evaluate an expensive expression, such as a JSON parse, once per row and reuse the result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions across branches and lambdas.
    """
    return F.transform(F.array(value), body)[0]


def with_computed(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from inlining its expression."""
    return df.withColumn(output_col, value).withColumn(
        output_col, F.explode(F.array(output_col))
    )
