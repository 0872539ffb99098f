"""Hashed binary n-gram features over words and word shapes.

A word shape keeps punctuation and collapses runs of capitals, other letters and digits to `A`, `a`
and `9`: `Hello,` becomes `Aa,` and `SALE!!` becomes `A!!`. It also encodes whether the word repeats
the previous one. Shapes let a model detect noise in words and languages not seen during training.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.words import (
    Words,
    counts_to_offsets,
    from_bytes,
    hash_pairs,
    run_starts,
    to_bytes,
)

# Words and shapes each get half of the feature space, so rare words cannot collide with shapes.
FEATURE_BITS = 20
WORD_ORDER, SHAPE_ORDER = 2, 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_CLASSES = {
    "A": string.ascii_uppercase.encode(),
    "a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "9": string.digits.encode(),
}


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs of `texts` as two arrays."""
    words = Words(texts)
    dict_encoded = words.values.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    word_hashes = hash_pairs(pc.utf8_lower(dict_encoded.dictionary))[:, 0][codes]
    shape_hashes = hash_pairs(_word_shapes(dict_encoded.dictionary))[:, 0][codes]
    shape_hashes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )

    pair_arrays = []
    for namespace, (tokens, order) in enumerate(
        [(word_hashes, WORD_ORDER), (shape_hashes, SHAPE_ORDER)]
    ):
        row_keys = words.owner << FEATURE_BITS | namespace << FEATURE_BITS - 1
        ngrams = tokens * _HASH_MULTIPLIER
        for length in range(1, order + 1):
            if length > 1:
                ngrams = (ngrams[:-1] + tokens[length - 1 :]) * _HASH_MULTIPLIER
            pairs = row_keys[: len(ngrams)] | (ngrams >> 65 - FEATURE_BITS).view(
                np.int64
            )
            pair_arrays.append(
                _distinct(pairs[row_keys[: len(ngrams)] == row_keys[length - 1 :]])
            )
    pairs = _distinct(np.concatenate(pair_arrays))
    return pairs >> FEATURE_BITS, (pairs & 2**FEATURE_BITS - 1).astype(np.int32)


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_starts(values)]


def _word_shapes(words: pa.Array) -> pa.Array:
    byte_to_class = np.arange(256, dtype=np.uint8)
    has_class = np.zeros(256, bool)
    for symbol, members in _CHAR_CLASSES.items():
        byte_to_class[list(members)], has_class[list(members)] = ord(symbol), True
    data, offsets = to_bytes(words)
    classes = byte_to_class[data]
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = ~has_class[data[1:]] | (classes[1:] != classes[:-1])
    keep_mask[offsets] = True
    return from_bytes(
        classes[keep_mask[:-1]], counts_to_offsets(keep_mask[:-1])[offsets]
    )
