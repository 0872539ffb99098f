"""Join helpers that handle skewed keys."""

import heapq
import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.storage import truncate_lineage

BROADCAST_ROWS = 1_000_000
MAX_PUSHDOWN_RANGES = 32

_RANGE_BUCKETS = 4096


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregated `lookup_df` that has at most one row per join key.

    Spark broadcasts the lookup table only if it is under the session's size threshold. Otherwise,
    adaptive query execution splits skewed partitions of `df`, but only if both sides come directly
    from a shuffle. An aggregate by the join key does not, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most `max_rows` rows."""
    return df.hint("broadcast") if df.count() <= max_rows else df


def get_distinct_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct combinations of `keys` in `batch`, computed once for reuse."""
    return truncate_lineage(batch.select(*keys).distinct())


def matching(
    history: DataFrame,
    batch: DataFrame,
    keys: list[str],
    stored_by: str | None = None,
    may_broadcast: bool = True,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Semi-join `history` to `batch` on `keys`, broadcasting small key sets to avoid a shuffle.

    If the history files are sorted by the integer key `stored_by`, only pages within the ranges
    from `build_range_filter` are read. If `may_broadcast` is false, Spark chooses the join
    strategy. Pass the result of `get_distinct_keys` as `wanted` if it is already computed.
    """
    if wanted is None:
        wanted = get_distinct_keys(batch, keys)
    if stored_by:
        history = history.filter(build_range_filter(wanted, stored_by))
    return history.join(
        broadcast_if_small(wanted) if may_broadcast else wanted, keys, "left_semi"
    )


def build_range_filter(
    df: DataFrame, key: str, ranges: int = MAX_PUSHDOWN_RANGES
) -> Column:
    """Build a predicate of at most `ranges` ranges that covers every non-null `key` in `df`.

    The key must be an integer. The widest gaps between its values are excluded, so a few outliers
    do not force a scan of everything between them and the other values.
    """
    key_col = F.col(key)
    key_as_double = F.col(key).cast("double")
    bounds = map(F.lit, df.agg(F.min(key_as_double), F.max(key_as_double)).first())
    by_bucket = df.filter(key_col.isNotNull()).groupBy(
        F.width_bucket(key_as_double, *bounds, _RANGE_BUCKETS)
    )
    buckets = sorted(
        row[1:] for row in by_bucket.agg(F.min(key_col), F.max(key_col)).collect()
    )
    gaps = {i: buckets[i][0] - buckets[i - 1][1] for i in range(1, len(buckets))}
    splits = sorted({0, *heapq.nlargest(ranges - 1, gaps, key=gaps.get), len(buckets)})
    predicates = (
        key_col.between(buckets[start][0], buckets[end - 1][1])
        for start, end in pairwise(splits)
    )
    return reduce(operator.or_, predicates, F.lit(False))
