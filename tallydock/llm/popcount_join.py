"""Exact Hamming-distance self-join of 64-bit fingerprints using segment popcounts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Points are range-joined on grids,
and candidate pairs are verified by exact Hamming distance.

A single grid over all coordinates would have too many neighbouring cells to probe. However, points
within distance r agree on at least one of any r + 1 disjoint sets of coordinates, so they share a
cell in one of the r + 1 grids over those sets. Skewed cells are recursively subdivided along their
remaining coordinates, so grids get finer as the corpus grows and where near-duplicates cluster.
Cells that are still skewed after the last level are split into blocks and compared pairwise. This
bounds the number of points a task holds in memory without missing any pair.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.once import with_computed
from tallydock.llm.words import counts_to_offsets, concat_ranges, run_starts
from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import materialize

# Short segments lose the least information: fewer fingerprints share a point, so cells are smaller.
SEGMENT_BITS = 2
MAX_CELL_POINTS = 4096
MAX_GRIDS = 1000

_POINT_COLUMNS = ("point", "fingerprint")
_POINTS_PER_BATCH = 1 << 16


def find_spanning_edges(
    points: DataFrame,
    radius: int,
    segment_bits: int = SEGMENT_BITS,
    cell_points: int = MAX_CELL_POINTS,
    max_grids: int = MAX_GRIDS,
) -> DataFrame:
    """Return enough edges (`a`, `b`) within Hamming distance `radius` to connect all such pairs.

    `points` must be a materialized table of distinct `fingerprint` values. A cell of n mutually
    close fingerprints yields n - 1 edges rather than all pairs. Cells with more than `cell_points`
    points are subdivided as long as each point is replicated to at most `max_grids` grids.
    """
    if radius < 0 or segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError(
            "the radius must not be negative, and segments must divide 64 bits"
        )
    point = _embedding(F.col("fingerprint"), segment_bits)
    skewed_df = with_computed(points.select("fingerprint"), "point", point).withColumns(
        {
            "grid": F.lit(0),
            "cell": F.lit(0).cast("long"),
            "count": F.lit(points.count()),
        }
    )
    cell_dfs = []
    for masks in _grid_levels(radius, segment_bits, max_grids):
        subgrids = F.sequence(
            F.col("grid") * (radius + 1), F.col("grid") * (radius + 1) + radius
        )
        mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("grid")]
        assigned_df = skewed_df.select(
            *_POINT_COLUMNS, F.explode(subgrids).alias("grid")
        )
        assigned_df = assigned_df.withColumn(
            "cell", F.xxhash64("grid", F.col("point").bitwiseAND(mask))
        )
        skewed_counts = materialize(
            assigned_df.groupBy("cell").count().filter(F.col("count") > cell_points)
        )
        if skewed_counts.isEmpty():
            cell_dfs.append(assigned_df)
            break
        skewed_counts = broadcast_if_small(skewed_counts)
        cell_dfs.append(assigned_df.join(skewed_counts, "cell", "anti"))
        skewed_df = materialize(assigned_df.join(skewed_counts, "cell"))
    else:
        cell_dfs.append(_split_skewed_cells(skewed_df, cell_points))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches):
            yield _join_cells(cells, radius)

    cells = reduce(
        DataFrame.union, (df.select("cell", *_POINT_COLUMNS) for df in cell_dfs)
    )
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = cells.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell"
    )
    return partitioned_df.mapInArrow(join_partition, "a bigint, b bigint")


def _embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary, so Manhattan distance is the popcount of an XOR."""

    def encode_segment(shift: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, segment_bits))
    )


def _grid_levels(radius: int, segment_bits: int, max_grids: int) -> Iterator[list[int]]:
    """Yield the coordinate bitmasks of each level's grids, with sibling grids adjacent."""
    coord_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    fanout, masks = radius + 1, [0]
    while len(masks) * fanout <= max_grids:
        unused_by_grid = [
            [coord for coord in coord_masks if not coord & mask] for mask in masks
        ]
        if min(map(len, unused_by_grid)) < fanout:
            return
        masks = [
            reduce(operator.or_, unused[child::fanout], mask)
            for mask, unused in zip(masks, unused_by_grid)
            for child in range(fanout)
        ]
        yield masks


def _split_skewed_cells(skewed_df: DataFrame, cell_points: int) -> DataFrame:
    """Hash-partition each cell into blocks and create a new cell for each pair of blocks."""
    num_blocks = F.ceil(F.col("count") / cell_points)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other")
    replicated_df = skewed_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    block_pair = F.least(block, other_block), F.greatest(block, other_block)
    return replicated_df.withColumn("cell", F.xxhash64("cell", *block_pair))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) >= _POINTS_PER_BATCH and (
            last_start := run_starts(buffer["cell"].to_numpy())[-1]
        ):
            yield buffer[:last_start]
            buffer = buffer[last_start:]
    if buffer:
        yield buffer


def _join_cells(cells: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare points at increasing offsets, largest cells first; merge matches with union-find."""
    starts = run_starts(cells["cell"].to_numpy())
    sizes = np.diff(starts, append=len(cells))
    largest_first = np.argsort(-sizes)
    starts = starts[largest_first]
    sizes = sizes[largest_first]
    order = concat_ranges(starts, sizes)
    point, fingerprint = (
        cells[name].to_numpy()[order].view(np.uint64) for name in _POINT_COLUMNS
    )
    scan_ends = counts_to_offsets(sizes)[
        np.searchsorted(-sizes, -np.arange(1, sizes[0]))
    ]

    root = np.arange(len(order))
    pairs = []
    num_pending = 0
    for shift, scan_end in enumerate(scan_ends.tolist(), 1):
        manhattan = np.bitwise_count(point[: scan_end - shift] ^ point[shift:scan_end])
        matches = np.flatnonzero(manhattan <= radius)
        matches = matches[
            np.bitwise_count(fingerprint[matches] ^ fingerprint[matches + shift])
            <= radius
        ]
        matches = matches[root[matches] != root[matches + shift]]
        pairs.append([matches, matches + shift])
        num_pending += len(matches)
        if num_pending >= len(root) or shift == len(scan_ends):
            root = _union_components(root, *map(np.concatenate, zip(*pairs)))
            pairs = []
            num_pending = 0
    non_root = fingerprint != fingerprint[root]
    signed = fingerprint.view(np.int64)
    return pa.record_batch([signed[non_root], signed[root[non_root]]], ["a", "b"])


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
