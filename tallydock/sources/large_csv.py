"""Parse large CSV objects into records, using multiple tasks per object.

A line feed terminates a record only outside quotes, and a task that starts in the middle of an
object does not know its initial quote state. Spark's built-in reader therefore reads such an object
in a single task. This module uses two passes instead. The first summarises each split for both
possible initial states; chaining the summaries gives each split's actual initial state and record
offset. The second assigns a record position to every line (Ge et al., "Speculative Distributed CSV
Data Parsing", SIGMOD 2019).

The JVM encodes each line's quote state transition as one byte. Only the running state over those
bytes is computed in numpy, since a window function would shuffle the text. Text is never persisted
or sent out of the JVM, and only multiline records are shuffled. Reading headers needs neither pass.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import csv_text
from tallydock.session import limit_each_partition, register_pickle_by_value
from tallydock.storage import materialize, with_fixed_splits

register_pickle_by_value(__name__)

# Per-line bit flags: ends inside quotes when starting outside them, ends inside quotes when
# starting inside them, and is empty.
_OPENS, _STAYS_OPEN, _EMPTY = 1, 2, 4
# Each array is indexed by the split's initial state: 0 for outside quotes, 1 for inside.
_SPLIT_SUMMARY_SCHEMA = (
    "object_no bigint, start bigint, ends_inside array<boolean>, records array<bigint>, "
    "spans array<boolean>"
)

_UNLIMITED_BYTES = str(1 << 50)
# These settings stop a scan from splitting a file or combining files into one partition.
ONE_TASK_PER_OBJECT = {
    "spark.sql.files.maxPartitionBytes": _UNLIMITED_BYTES,
    "spark.sql.files.openCostInBytes": _UNLIMITED_BYTES,
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_HEADER_SCAN_LINES = 8


def read_first_records(
    spark: SparkSession, lines_df: DataFrame, separator: str
) -> DataFrame:
    """Return the `file_path` and `first_record` of each object scanned with `ONE_TASK_PER_OBJECT`.

    Only the leading lines are read. Objects whose first record extends past the line limit are
    retried with eight times the limit.
    """
    lines_df = lines_df.select("_metadata.file_path", "value")
    text = F.concat("value", F.lit("\n")).alias("text")
    indexed_line = F.struct(F.monotonically_increasing_id(), text)
    content = F.array_join(F.sort_array(F.collect_list("line")).text, "")
    is_terminated = content.rlike(
        r"\A(?:\r?\n)*+" + csv_text.terminated_line_pattern(separator)
    )
    first_record = csv_text.first_record(content, separator).alias("first_record")

    def scan_leading_lines(line_limit: int, retry_df: DataFrame | None) -> DataFrame:
        head_df = limit_each_partition(spark, lines_df, line_limit).withColumn(
            "line", indexed_line
        )
        head_df = (
            head_df if retry_df is None else head_df.join(retry_df, "file_path", "semi")
        )
        is_complete = (is_terminated | (F.count("*") < line_limit)).alias("is_whole")
        records_df = materialize(
            head_df.groupBy("file_path").agg(first_record, is_complete)
        )
        complete_df = records_df.filter("is_whole").drop("is_whole")
        truncated_df = records_df.filter("NOT is_whole")
        return (
            complete_df
            if truncated_df.isEmpty()
            else complete_df.union(scan_leading_lines(8 * line_limit, truncated_df))
        )

    return scan_leading_lines(_HEADER_SCAN_LINES, None)


def get_object_id(path_column: str) -> Column:
    """Hash the file path in `path_column` into a compact object ID."""
    return F.xxhash64(path_column).alias("object_no")


class SplitCsvReader:
    """Read CSV objects in parallel splits from a scan of their lines.

    One summary per split is collected to the driver, where Spark already keeps one entry per split
    to plan the scan.
    """

    def __init__(self, lines_df: DataFrame, separator: str):
        object_id = get_object_id("_metadata.file_path")
        split_start = F.col("_metadata.file_block_start").alias("start")
        transition = _quote_state_transition(F.col("value"), separator).alias("effect")
        self._lines = with_fixed_splits(
            lines_df.select(object_id, split_start, transition, "value")
        )

        self._entries = {}
        self._counts = Counter()
        self._has_spanning = False
        summaries_df = self._lines.drop("value").mapInArrow(
            _summarise_splits, _SPLIT_SUMMARY_SCHEMA
        )
        for object_no, splits in groupby(sorted(summaries_df.collect()), itemgetter(0)):
            in_quotes = False
            for split in splits:
                self._entries[object_no, split.start] = (
                    in_quotes,
                    self._counts[object_no],
                )
                self._counts[object_no] += split.records[in_quotes]
                self._has_spanning |= split.spans[in_quotes]
                in_quotes = split.ends_inside[in_quotes]

    def counts(self) -> DataFrame:
        """Return the number of `records`, including any header, per non-empty `object_no`."""
        object_ids, counts = (
            np.array(list(self._counts.items()), np.int64).reshape(-1, 2).T
        )
        counts_table = pa.table({"object_no": object_ids, "records": counts})
        return self._lines.sparkSession.createDataFrame(counts_table)

    def records(self) -> DataFrame:
        """Return each record's `object_no`, zero-based `position` in the object, and `text`."""
        initial_states = self._entries

        @F.arrow_udf("position bigint, continues boolean, is_open boolean")
        def assign_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for split_key, chunks in _group_by_split(
                map(pa.RecordBatch.from_struct_array, batches)
            ):
                state = _ParserState(*initial_states[split_key])
                for _, chunk in chunks:
                    field_names = ["position", "continues", "is_open"]
                    yield pa.StructArray.from_arrays(state.advance(chunk), field_names)

        # Marked nondeterministic to prevent filter pushdown: the UDF must see every line, in order.
        line_state = assign_positions.asNondeterministic()(
            F.struct("object_no", "start", "effect")
        )
        lines_df = self._lines.withColumn("place", line_state).select("*", "place.*")
        is_multiline = F.col("continues") | F.col("is_open")
        value = F.col("value")
        complete_lines_df = lines_df.filter(~is_multiline & (F.col("effect") < _EMPTY))
        single_line_df = complete_lines_df.select(
            "object_no", "position", _strip_trailing_cr(value).alias("text")
        )
        if not self._has_spanning:
            return single_line_df
        part = F.when(F.col("is_open"), F.concat(value, F.lit("\n"))).otherwise(
            _strip_trailing_cr(value)
        )
        indexed_part = F.struct(
            "start", F.monotonically_increasing_id(), part.alias("text")
        )
        grouped_parts = (
            lines_df.filter(is_multiline)
            .withColumn("part", indexed_part)
            .groupBy("object_no", "position")
        )
        return single_line_df.union(
            grouped_parts.agg(
                F.array_join(F.sort_array(F.collect_list("part")).text, "")
            )
        )


def _quote_state_transition(line: Column, separator: str) -> Column:
    def ends_in_quotes(prefix: str) -> Column:
        terminated_line = F.concat(F.lit(prefix), line, F.lit("\n"))
        return (
            ~terminated_line.rlike(r"\A" + csv_text.terminated_line_pattern(separator))
        ).cast("int")

    return (
        F.when(
            line.contains('"'),
            _OPENS * ends_in_quotes("") + _STAYS_OPEN * ends_in_quotes('"'),
        )
        .when(line.isin("", "\r"), _STAYS_OPEN + _EMPTY)
        .otherwise(_STAYS_OPEN)
        .cast("tinyint")
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


class _ParserState:
    """Track the quote state and the number of records started across lines."""

    def __init__(self, in_quotes: bool, records: int = 0):
        self.inside = in_quotes
        self.records = records
        self.spans = in_quotes

    def advance(self, lines: pa.RecordBatch) -> list[np.ndarray]:
        """Consume `lines` and return each line's record position and start and end quote states.

        A line preserves the state, toggles it, or resets it to a fixed value. The state after a
        line is therefore the value of the last reset, inverted once for each toggle since.
        """
        transitions = lines["effect"].to_numpy()
        opens = transitions & _OPENS > 0
        stays_open = transitions & _STAYS_OPEN > 0
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        ends_in_quotes = (
            np.where(last_reset < 0, self.inside, (opens ^ toggle_parity)[last_reset])
            ^ toggle_parity
        )
        starts_in_quotes = np.r_[self.inside, ends_in_quotes[:-1]]
        record_counts = self.records + np.cumsum(
            ~starts_in_quotes & (transitions & _EMPTY == 0)
        )
        self.inside, self.records = bool(ends_in_quotes[-1]), int(record_counts[-1])
        self.spans |= bool(ends_in_quotes.any())
        return [record_counts - 1, starts_in_quotes, ends_in_quotes]


def _group_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator:
    def iter_chunks() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            object_ids = batch["object_no"].to_numpy()
            split_starts = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (object_ids[1:] != object_ids[:-1])
                    | (split_starts[1:] != split_starts[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield (object_ids.item(start), split_starts.item(start)), batch[
                    start:end
                ]

    return groupby(iter_chunks(), itemgetter(0))


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (object_id, split_start), chunks in _group_by_split(batches):
        states = _ParserState(False), _ParserState(True)
        for _, chunk in chunks:
            for state in states:
                state.advance(chunk)
        summary = {
            "object_no": [object_id],
            "start": [split_start],
            "ends_inside": [[state.inside for state in states]],
            "records": [[state.records for state in states]],
            "spans": [[state.spans for state in states]],
        }
        yield pa.record_batch(summary)
