"""Texts and their words as Arrow and numpy arrays, for the work inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 3 << 20
MEMO_BYTES = 24 << 20
SLOT_BITS = 22

_BYTE_WEIGHTS = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of the given lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every position at which one of the columns changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from `starts[i]`, for one i after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the bounds of each string in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data[bounds[i]:bounds[i + 1]]` for every i, as a binary array."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(
    strings: pa.Array, limit: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Cut `strings` into runs of at most `limit` bytes plus one string, to bound working memory."""
    starts = counts_to_offsets(pc.binary_length(strings).to_numpy() + row_bytes)[:-1]
    for first, last in pairwise([*run_starts(starts // limit).tolist(), len(strings)]):
        yield slice(first, last)


def hash_pairs(strings: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of each string, as two columns."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, values)), np.uint64
    ).reshape(-1, 2)


class Words:
    """The runs of characters between ASCII white space in some texts, none of which is null.

    Word i is `values[i]` and lies in text `owner[i]`. Text t has `counts[t]` words, which start
    at `bounds[t]`.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        self.values = parts.flatten()
        self.owner = pc.list_parent_indices(parts).to_numpy()
        filled = pc.binary_length(self.values).to_numpy() > 0
        if not filled.all():
            self.values, self.owner = self.values.filter(filled), self.owner[filled]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """The first word of every run of `length` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


class WordCache:
    """Remembers the value of each word, and starts afresh beyond `MEMO_BYTES`.

    A word's hash picks a slot that points to the last word stored under it, so a lookup hashes only
    the words asked for. A hit is confirmed by spelling: a collision costs a second computation,
    never a wrong value.
    """

    def __init__(self, slot_bits: int = SLOT_BITS):
        self._slot_bits = slot_bits
        self._slots = np.zeros(1 << slot_bits, np.int32)
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """The value of each word; `compute` must be the same function in every call.

        It is not kept: as a method of the memo's owner it would close a reference cycle, and the
        tables of finished tasks would pile up in a reused worker.
        """
        if not len(words):
            return compute(words)
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        if self._words is None or self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._words, self._values = distinct[:1], compute(distinct[:1])

        slot = _short_hashes(distinct, self._slot_bits)
        place = np.minimum(self._slots[slot], len(self._words) - 1)
        is_new = pc.not_equal(self._words.take(place), distinct).to_numpy(
            zero_copy_only=False
        )
        new = distinct.filter(is_new)
        self._slots[slot[is_new]] = place[is_new] = len(self._words) + np.arange(
            len(new)
        )
        self._words = pa.concat_arrays([self._words, new])
        self._values = pa.concat_arrays([self._values, compute(new)])
        return self._values.take(place[coded.indices.to_numpy()])


def _short_hashes(strings: pa.Array, bits: int) -> np.ndarray:
    """The top `bits` of each string's sum of bytes, each weighted by its position."""
    data, bounds = to_bytes(strings)
    position = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHTS[position.astype(np.uint8)] * data, out=sums[1:])
    return (np.diff(sums[bounds]) >> 64 - bits).view(np.int64)
