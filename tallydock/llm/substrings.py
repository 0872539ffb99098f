"""Remove duplicate substrings from a corpus, keeping the first occurrence.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Spark shuffles equal hashes
into the same bucket, where all but the earliest occurrence are marked as duplicates. Each document's
duplicate windows are then merged into maximal intervals and removed from its text.

There is one window per word, so shuffling them dominates the cost. Windows are encoded as 12-byte
records and packed many to a row, provided neighbouring documents have close ids and there are far
fewer buckets than words in a few MB of input. Duplicates within those few MB are resolved before
the shuffle, so even a passage shared by a third of all documents does not skew its bucket.

A second, independent hash selects the bucket, and the bucket count grows with the corpus. This keeps
the false positive probability per window near 1e-13 at any scale.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.llm.documents import map_texts, text_key, text_or_empty
from tallydock.llm.words import (
    Words,
    counts_to_offsets,
    from_bytes,
    hash_pairs,
    run_starts,
    iter_slices,
    to_bytes,
)
from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import truncate_lineage, materialize

WINDOW = 20
TEXT_BYTES_PER_BUCKET = 4 << 20
RECORD_BYTES_IN_MEMORY = 12 << 20

# Odd bases for the two polynomial hashes, which are computed modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# The low 16 bits of a window's doc id and start. The shared high bits are stored once per packed row.
_POSITION_DTYPE = np.dtype([("doc", "<u2"), ("start", "<u2")])
_PACKED_WINDOWS_SCHEMA = (
    "bucket bigint, doc bigint, variant bigint, start int, places binary, hashes binary"
)
_INTERVALS_SCHEMA = (
    "doc bigint, variant bigint, intervals array<struct<start:bigint, end:bigint>>"
)
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from `text` every word covered by a window that duplicates an earlier window.

    A window is earlier if it has a smaller `doc_id` or starts earlier in the same document. Windows
    are compared on the original input. Adds `n_words`, the original word count, and `removed`, the
    maximal intervals of removed word positions. Words are removed with their trailing whitespace.

    All rows are kept and other columns pass through. Null text has no words and stays null, text
    shorter than a window is unchanged, and long text is processed in full. Null ids sort last. Rows
    with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by hash. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    doc_col, variant_col, was_null_col = (
        temp_column_name(docs, name) for name in ("doc", "variant", "was_null")
    )
    docs = docs.withColumn(
        doc_col, F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    )
    rows_per_id = docs.groupBy(doc_col).count()
    duplicate_ids = broadcast_if_small(
        materialize(rows_per_id.filter("count > 1").select(doc_col))
    )
    texts = docs.select(doc_col, text_or_empty().alias("text"))
    unique_id_texts = texts.join(duplicate_ids, doc_col, "anti").select(
        doc_col, F.lit(0).cast("long"), "text"
    )
    duplicate_id_texts = (
        texts.join(duplicate_ids, doc_col, "semi")
        .distinct()
        .select(doc_col, text_key(), "text")
    )
    intervals = _find_removal_intervals(
        unique_id_texts.union(duplicate_id_texts).toDF("doc", "variant", "text"), window
    )

    annotated = (
        docs.drop("removed")
        .join(duplicate_ids.withColumn(variant_col, F.lit(True)), doc_col, "left")
        .withColumn(variant_col, F.when(F.col(variant_col), text_key()).otherwise(0))
        .join(
            intervals.toDF(doc_col, variant_col, "removed"),
            [doc_col, variant_col],
            "left",
        )
        .withColumns(
            {
                "removed": F.coalesce("removed", F.array()),
                was_null_col: F.isnull("text"),
            }
        )
    )
    deduplicated = map_texts(
        annotated,
        lambda: _remove_words,
        "text string, n_words bigint",
        F.col("removed"),
    )
    text = F.when(~F.col(was_null_col), F.col("text"))
    return deduplicated.withColumn("text", text).drop(
        doc_col, variant_col, was_null_col
    )


def _find_removal_intervals(texts: DataFrame, window: int) -> DataFrame:
    """Return the intervals to remove, one row per (`doc`, `variant`) with duplicate windows."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(text_bytes // TEXT_BYTES_PER_BUCKET, 2 * num_partitions)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _hash_and_pack_windows(
                    batch[row_slice].sort_by("doc"), window, num_buckets
                )

    def find_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            batches
            if key[0].as_py() < 0
            else _find_duplicate_windows(batches, num_buckets)
        )

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_duplicate_windows(
            _unpack_windows(pa.concat_batches(list(batches))), window
        )

    duplicates = (
        texts.mapInArrow(hash_windows, _PACKED_WINDOWS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _PACKED_WINDOWS_SCHEMA)
    )
    merged = duplicates.groupBy("bucket").applyInArrow(merge_windows, _INTERVALS_SCHEMA)
    intervals = truncate_lineage(merged)
    # The window shuffle files are larger than the corpus, so delete them before shuffling the texts.
    merged.rdd.cleanShuffleDependencies(blocking=True)
    return intervals


class _Windows(NamedTuple):
    hash: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(*(column[selection] for column in self))

    def document_bucket(self, num_buckets: int) -> np.ndarray:
        """Return bucket ids that group duplicates by document, numbered from -1 downwards."""
        doc_hashes = (self.doc ^ self.variant).view(np.uint64) * np.uint64(
            _HASH_BASES[0]
        )
        return -1 - (doc_hashes >> 24).view(np.int64) % num_buckets

    def is_repeat(self) -> np.ndarray:
        """Return a mask of the windows whose hash matches an earlier window."""
        hash_order = np.argsort(self.hash)
        counts = np.diff(run_starts(self.hash[hash_order]), append=len(hash_order))
        candidates = hash_order[np.repeat(counts > 1, counts)]
        candidates = candidates[np.lexsort(self.take(candidates)[::-1])]
        is_duplicate = np.zeros(len(hash_order), bool)
        is_duplicate[np.delete(candidates, run_starts(self.hash[candidates]))] = True
        return is_duplicate


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """For each start i, sum `values[i + k] * base ** (window - 1 - k)` over k, modulo 2 ** 64."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(pow(base, -1, 2**64)), out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * compute_powers(base)[
        window - 1 :
    ]


def _hash_and_pack_windows(
    texts: pa.RecordBatch, window: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash and pack all windows, routing in-batch duplicates directly to their document bucket."""
    words = Words(texts["text"])
    encoded = words.values.dictionary_encode()
    starts = words.window_starts(window)
    window_hashes, bucket_hashes = (
        rolling_hashes(hashes[encoded.indices.to_numpy()], window, base)[starts]
        for hashes, base in zip(hash_pairs(encoded.dictionary).T, _HASH_BASES)
    )
    text_indices = words.owner[starts]
    doc = texts["doc"].to_numpy()[text_indices]
    variant = texts["variant"].to_numpy()[text_indices]
    windows = _Windows(
        window_hashes,
        doc,
        variant,
        (starts - words.bounds[text_indices]).astype(np.int32),
    )
    bucket_ids = (bucket_hashes % np.uint64(num_buckets)).astype(np.int64)
    is_duplicate = windows.is_repeat()
    bucket_ids[is_duplicate] = windows.take(is_duplicate).document_bucket(num_buckets)
    return _pack_windows(windows, bucket_ids)


def _pack_windows(windows: _Windows, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack windows, already sorted by document, into rows. Known duplicates omit their hashes."""
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
    windows = windows.take(order)
    bucket_ids = bucket_ids[order]
    positions = np.empty(len(order), _POSITION_DTYPE)
    positions["doc"], positions["start"] = windows.doc, windows.start
    row_keys = [
        bucket_ids,
        windows.doc & ~0xFFFF,
        windows.variant,
        windows.start & ~0xFFFF,
    ]
    row_starts = run_starts(*row_keys)
    offsets = np.r_[row_starts, len(order)]
    hashes = from_bytes(
        windows.hash, np.maximum(offsets, np.searchsorted(bucket_ids, 0))
    )
    columns = [
        *(column[row_starts] for column in row_keys),
        from_bytes(positions, offsets),
        hashes,
    ]
    return pa.record_batch(
        columns, ["bucket", "doc", "variant", "start", "places", "hashes"]
    )


def _unpack_windows(packed: pa.RecordBatch) -> _Windows:
    data, offsets = to_bytes(packed["places"])
    positions = data.view(_POSITION_DTYPE)
    counts = np.diff(offsets) // _POSITION_DTYPE.itemsize
    doc, variant, start = (
        np.repeat(packed[name].to_numpy(), counts)
        for name in ("doc", "variant", "start")
    )
    hashes = to_bytes(packed["hashes"])[0].view(np.uint64)
    return _Windows(hashes, doc | positions["doc"], variant, start | positions["start"])


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicates, retaining only the earliest window per hash between batches."""
    earliest = None
    for packed in _coalesce_batches(batches):
        windows = _unpack_windows(packed)
        if earliest is not None:
            windows = _Windows(*map(np.concatenate, zip(earliest, windows)))
        is_duplicate = windows.is_repeat()
        earliest = windows.take(~is_duplicate)
        windows = windows.take(is_duplicate)
        windows = windows.take(
            np.lexsort([windows.start >> 16, windows.variant, windows.doc])
        )
        yield _pack_windows(windows, windows.document_bucket(num_buckets))


def _merge_duplicate_windows(duplicates: _Windows, window: int) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    order = np.lexsort([duplicates.start, duplicates.variant, duplicates.doc])
    doc = duplicates.doc[order]
    variant = duplicates.variant[order]
    start = duplicates.start[order]
    cumulative_gaps = np.cumsum(np.diff(start, prepend=0) > window)
    first_windows = run_starts(doc, variant, cumulative_gaps)
    endpoints = (
        start[first_windows],
        start[np.r_[first_windows[1:], len(start)] - 1] + window,
    )
    intervals = pa.StructArray.from_arrays(
        [e.astype(np.int64) for e in endpoints], ["start", "end"]
    )
    doc_starts = run_starts(doc[first_windows], variant[first_windows])
    intervals_by_doc = pa.ListArray.from_arrays(
        np.r_[doc_starts, len(first_windows)], intervals
    )
    columns = [
        doc[first_windows[doc_starts]],
        variant[first_windows[doc_starts]],
        intervals_by_doc,
    ]
    return pa.record_batch(columns, ["doc", "variant", "intervals"])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= RECORD_BYTES_IN_MEMORY:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_words(texts: pa.Array, removed: pa.Array) -> list:
    """Return the texts without the `removed` word intervals, and their original word counts."""
    data, offsets = to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_boundary = np.r_[True, ~in_word]
    after_boundary[offsets] = True
    word_starts = np.r_[np.flatnonzero(in_word & after_boundary[:-1]), len(data)]
    first_words = np.searchsorted(word_starts, offsets)

    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(removed).to_numpy()
    )
    start, end = (
        word_starts[first_words[text_indices] + endpoint.to_numpy()]
        for endpoint in removed.flatten().flatten()
    )
    end = np.minimum(end, offsets[text_indices + 1])
    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    bytes_removed = np.bincount(text_indices, end - start, len(texts)).astype(np.int64)
    return [
        from_bytes(retained_data, offsets - counts_to_offsets(bytes_removed)).cast(
            pa.string()
        ),
        np.diff(first_words),
    ]
