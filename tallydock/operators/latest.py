"""Deduplicate to the latest record per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import quote_identifier
from tallydock.operators.hours import aggregate_in_blocks


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
    in_blocks: bool = False,
) -> DataFrame:
    """Return the full row with the greatest `order_by` values per key; nulls sort lowest.

    `extra_aggs` adds named aggregates over all rows of a key. Using an aggregation instead of a
    window allows map-side partial aggregation, so a hot key shuffles only one row per task.
    Hourly keys without `extra_aggs` can use `in_blocks`; see `aggregate_in_blocks`.
    """
    extra_aggs = extra_aggs or {}
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *extra_aggs)
    ]
    record = F.struct(*map(quote_identifier, [*order_by, *value_cols]))
    if in_blocks and not extra_aggs:
        latest = aggregate_in_blocks(df, keys, F.max, record, "_winner")
    else:
        latest = df.groupBy(*map(quote_identifier, keys)).agg(
            F.max(record).alias("_winner"),
            *(agg.alias(name) for name, agg in extra_aggs.items())
        )
    return latest.select(
        *map(quote_identifier, keys), "_winner.*", *map(quote_identifier, extra_aggs)
    )
