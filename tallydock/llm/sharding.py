"""Partition an ordered table into contiguous shards, minimizing the maximum shard size.

Rows with the same key form a group that is never split, and groups are ordered by key. A binary
search finds the smallest capacity at which greedy packing fits into the requested number of shards.

The search runs on key range aggregates rather than on every group. It treats a range with multiple
groups as splittable at any offset, which gives a lower bound on the capacity. Spark then subdivides
only the ranges that contain a split point, and the search repeats. Once every split point falls on
a range boundary, the lower bound is achieved and the splits are optimal for the actual groups.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.llm.documents import with_struct_fields
from tallydock.operators.ordered import with_rank

# Each iteration splits a key range into at most 2 ** SPLIT_BITS subranges.
SPLIT_BITS = 12


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    split_bits: int = SPLIT_BITS,
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive 0-based index per shard ordered by key and `doc_id`.

    `key` must be an integer: a text hash colocates duplicates and mixes sources, while `doc_id`
    preserves corpus order. Null keys are treated as 0, and sizes that are null or below 1 as 1.
    Duplicate rows get separate slots. Groups are never split, regardless of size; with fewer groups
    than shards, some shards are empty. Empty input produces empty output. Other columns are
    preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.coalesce(key.cast("long"), F.lit(0))
    rank_col = temp_column_name(df, "rank")
    ranked_df = with_rank(df, [key, F.col("doc_id")], rank_col)
    sizes_df = ranked_df.select(
        key.alias("key"), F.greatest(size.cast("long"), F.lit(1)).alias("size")
    )
    shard_offsets = np.array(
        _compute_shard_offsets(sizes_df, num_shards, split_bits), np.int64
    )

    @F.arrow_udf("shard int, slot bigint")
    def lookup_shard_slot(ranks: pa.Array) -> pa.Array:
        shard = np.searchsorted(shard_offsets, ranks.to_numpy(), "right") - 1
        columns = [shard.astype(np.int32), ranks.to_numpy() - shard_offsets[shard]]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    return with_struct_fields(ranked_df, lookup_shard_slot(rank_col)).drop(rank_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files and rows in slot order."""
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(path)


class _KeyRange(NamedTuple):
    low: int
    high: int
    size: int
    rows: int


def _compute_shard_offsets(
    sizes_df: DataFrame, num_shards: int, split_bits: int
) -> list[int]:
    """Return the starting row offset of each shard."""
    ranges = _aggregate_key_ranges(sizes_df, F.lit(64 - split_bits))
    while True:
        layout = _KeyRangeLayout(sorted(ranges))
        splits = layout.cuts(num_shards)
        to_refine = {
            layout.range_at(split) for split in splits if not layout.is_bound(split)
        }
        if not to_refine:
            return [layout.rows_before(split) for split in splits]
        prefixes_by_width = defaultdict(list)
        for low, high, _, _ in to_refine:
            width = (low ^ high).bit_length()
            prefixes_by_width[width].append(low >> width)
        shifts = [
            F.when(
                F.shiftright("key", width).isin(prefixes), max(width - split_bits, 0)
            )
            for width, prefixes in prefixes_by_width.items()
        ]
        ranges = (ranges - to_refine) | _aggregate_key_ranges(
            sizes_df, F.coalesce(*shifts)
        )


def _aggregate_key_ranges(sizes_df: DataFrame, shift: Column) -> set[_KeyRange]:
    """Aggregate keys that differ only in their low `shift` bits; skip rows with a null shift."""
    totals_df = (
        sizes_df.withColumn("shift", shift)
        .dropna(subset="shift")
        .groupBy("shift", F.expr("shiftright(key, shift)"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    return {_KeyRange(*row[2:]) for row in totals_df.collect()}


class _KeyRangeLayout:
    """Key ranges indexed by cumulative size. Only single-key ranges cannot be split."""

    def __init__(self, ranges: Sequence[_KeyRange]):
        self._ranges = ranges
        self._bounds = [0, *accumulate(key_range.size for key_range in ranges)]
        self._rows = [0, *accumulate(key_range.rows for key_range in ranges)]
        self._total = self._bounds[-1]

    def is_bound(self, offset: int) -> bool:
        return self._bounds[bisect_left(self._bounds, offset)] == offset

    def range_at(self, offset: int) -> _KeyRange:
        return self._ranges[bisect_right(self._bounds, offset) - 1]

    def rows_before(self, boundary: int) -> int:
        return self._rows[bisect_left(self._bounds, boundary)]

    def cuts(self, num_shards: int) -> list[int]:
        """Return each shard's start offset at the smallest feasible capacity.

        When the capacity allows several split points, such as next to a very large group, spread
        the remaining data evenly so that the last shards are not underfilled.
        """
        capacity = bisect_left(
            range(self._total), True, key=lambda size: self._fits(size, num_shards)
        )
        min_starts = [self._total]
        for _ in range(num_shards - 1):
            min_starts.append(self._around(min_starts[-1] - capacity)[1])
        splits = [0]
        for remaining in range(num_shards - 1, 0, -1):
            start = splits[-1]
            target = start + -(-(self._total - start) // (remaining + 1))
            nearest = min(
                self._around(target),
                key=lambda split: (split == start, abs(split - target)),
            )
            splits.append(
                min(
                    max(nearest, min_starts[remaining]),
                    self._around(start + capacity)[0],
                )
            )
        return splits

    def _fits(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self._around(offset + capacity)[0]
        return offset == self._total

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self._total)
        if (
            self.is_bound(offset)
            or self.range_at(offset).low < self.range_at(offset).high
        ):
            return offset, offset
        next_idx = bisect_left(self._bounds, offset)
        return self._bounds[next_idx - 1], self._bounds[next_idx]
