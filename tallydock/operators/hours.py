"""Hourly aggregation that packs several hours into each shuffled row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import column

# An hour with no rows still occupies a column. If a task sees only one hour, full-day blocks
# would use more memory than they save.
HOURS_PER_BLOCK = 8


def aggregate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute `agg_func(value)` as `output_col`, grouped by `keys` ending in a date and an hour.

    Consecutive hours are pivoted into one row before the shuffle. The other keys are thus shuffled
    once per block, and a block's hours land in the same partition, where the next aggregation can
    combine them. Map-side partial aggregation still applies. The date, the hour and `value` must
    not be null.
    """
    *other_keys, day, hour = map(column, keys)
    day_name, hour_name = keys[-2:]
    offset = hour % HOURS_PER_BLOCK
    # Identify each block by its first hour, in hours since the Unix epoch.
    first_hour = (F.unix_date(day) * 24 + hour - offset).alias("_first_hour")
    hourly_aggs = [
        agg_func(F.when(offset == i, value)).alias(str(i))
        for i in range(HOURS_PER_BLOCK)
    ]
    return (
        df.groupBy(*other_keys, first_hour)
        .agg(*hourly_aggs)
        .unpivot([*other_keys, "_first_hour"], None, "_offset", output_col)
        .filter(column(output_col).isNotNull())
        .select(
            *other_keys,
            F.expr("date_from_unix_date(floor(_first_hour / 24))").alias(day_name),
            F.expr("pmod(_first_hour, 24) + int(_offset)").alias(hour_name),
            column(output_col),
        )
    )
