"""Pack documents into training sequences by best-fit decreasing, splitting only oversized ones.

Pieces are placed longest first, each into the open sequence with the smallest remaining capacity
that fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time
(Ding et al., "Fewer truncations improve language modeling", ICML 2024).

Pieces of equal length are interchangeable, so they are placed in runs and planning needs only a
length histogram. Spark computes the histogram, ranks the pieces and looks up each piece's run by
rank. The result matches a single sequential pass, regardless of corpus size or partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.llm.documents import TextFunction, map_texts, with_struct_fields
from tallydock.llm.encoding import Encoder
from tallydock.llm.words import from_bytes
from tallydock.operators.ordered import with_rank

SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`
    and `ids` (token ids as little-endian uint32). Other input columns are ignored. Null or empty
    text produces one piece containing only `eos_id`, and long text is never truncated. Rows with
    null or duplicate ids are processed like any other row.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoded = map_texts(
        docs.select("doc_id", "text"),
        lambda: _make_token_id_serializer(Encoder(tokenizer_json), eos_id),
        "ids binary",
    )
    token_bytes = TOKEN_ID_DTYPE.itemsize
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes))
    pieces = F.transform(starts, lambda start: F.substring("ids", start, piece_bytes))
    return encoded.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / token_bytes).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Ties on `length` are broken by `doc_id` and `piece`, null ids first. Duplicate rows are placed
    separately, and empty input produces empty output. Other columns pass through.
    """
    rank_col = temp_column_name(pieces, "rank")
    ranked = with_rank(
        pieces, [-F.col("length"), F.col("doc_id"), F.col("piece")], rank_col
    )
    counts = dict(ranked.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    runs = np.array(list(plan_runs(counts, capacity)), np.int64).reshape(
        -1, len(PackingRun._fields)
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        run = PackingRun(*runs[np.searchsorted(runs[:, 0], ranks, "right") - 1].T)
        sequence_idx, slot = np.divmod(ranks - run.first_rank, run.per_sequence)
        columns = [run.first_sequence + sequence_idx, run.offset + slot * run.length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return with_struct_fields(ranked, assign_positions(rank_col)).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class PackingRun(NamedTuple):
    """Consecutive equal-length pieces assigned to consecutive sequences, `per_sequence` to each."""

    first_rank: int
    length: int
    per_sequence: int
    first_sequence: int
    offset: int


def plan_runs(counts: Mapping[int, int], capacity: int) -> Iterator[PackingRun]:
    """Yield the best-fit decreasing packing runs for `counts[length]` pieces of each length.

    Each length adds at most two sequence ranges, so `capacity` alone bounds the number of runs.
    """
    open_sequences = _OpenSequences(capacity)
    rank = n_opened = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not open_sequences.can_take(length):
                n_needed = -(-remaining // (capacity // length))
                open_sequences.add(capacity, range(n_opened, n_opened + n_needed))
                n_opened += n_needed
            free_capacity, sequences = open_sequences.pop_tightest(length)
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(free_capacity // length, remaining)
            filled = sequences[: remaining // per_sequence]
            yield PackingRun(
                rank, length, per_sequence, filled.start, capacity - free_capacity
            )
            open_sequences.add(free_capacity, sequences[len(filled) :])
            open_sequences.add(free_capacity - per_sequence * length, filled)
            rank = rank + per_sequence * len(filled)
            remaining = remaining - per_sequence * len(filled)


class _OpenSequences:
    """Segment tree with a leaf per free capacity; each node stores its subtree's maximum in use."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def can_take(self, length: int) -> bool:
        return self._largest[1] >= length

    def add(self, free_capacity: int, sequences: range) -> None:
        if free_capacity and sequences:
            self._with_room[free_capacity].append(sequences)
            self._refresh(free_capacity)

    def pop_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_capacity = node - self._leaves
        sequences = self._with_room[free_capacity].pop()
        self._refresh(free_capacity)
        return free_capacity, sequences

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = free_capacity if self._with_room[free_capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _make_token_id_serializer(encoder: Encoder, eos_id: int) -> TextFunction:
    def serialize(texts: pa.Array) -> list[pa.Array]:
        id_lists = encoder(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return [from_bytes(ids, offsets + np.arange(len(offsets)))]

    return serialize
