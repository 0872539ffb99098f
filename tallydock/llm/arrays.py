"""Prefix scans and interval operations on array columns, using built-ins in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.once import let


def inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of `values` with an associative `combine` function.

    The offset doubles on each pass (Hillis-Steele scan); appending to an accumulator would take
    quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def scan(initial: Column) -> Column:
        max_level = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), initial, scan_step)

    return let(values.cast("array<bigint>"), scan)


def merge_intervals(starts: Column, max_ends: Column) -> Column:
    """Merge overlapping or adjacent intervals into `struct<start, end>` values with exclusive ends.

    `starts` must be sorted ascending, and `max_ends[i]` is the maximum end of intervals 0 through i.
    """

    def merge(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(bounds.starts, i) > F.get(bounds.reaches, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(bounds.starts, lambda _, i: has_gap_before(i)),
            F.filter(bounds.reaches, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: F.struct(
                start.cast("long").alias("start"), end.cast("long").alias("end")
            ),
        )

    return let(F.struct(starts.alias("starts"), max_ends.alias("reaches")), merge)


def total_length(intervals: Column) -> Column:
    """Return the total length of an array of disjoint intervals."""
    return F.aggregate(
        intervals, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
