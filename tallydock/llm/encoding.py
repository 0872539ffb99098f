"""Encode text as token ids using a `tokenizers` definition, caching the results per word."""

import os
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallydock.llm.words import WordCache, Words, iter_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Latin, Greek and Cyrillic letters that remain one character after normalisation and lower-casing.
_LETTERS = "".join(
    char
    for char in map(chr, range(0x500))
    if char.isalpha()
    and len(char.lower()) == 1
    and unicodedata.is_normalized("NFC", char)
)
_PROBE_TEXT = f" A b\tc's\n\n1 2\v. ,\fd\r {_LETTERS} " + " Word".join(
    string.punctuation
)


class Encoder:
    """Encode texts as token ids without adding special tokens, truncating or padding.

    If the tokenizer ignores case and whitespace and ends a token after each run of letters, then
    `Word`, `word,` and `word.` share a cached stem, and the tokenizer model processes each stem once
    per task. This is five times as fast. A probe text checks whether this fast path applies;
    otherwise the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(char): self._as_the_model_sees(char) for char in _LETTERS.lower()
        }
        self._stems = WordCache()
        self._rests = WordCache()
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts)
            if self.works_by_word
            else self._encode_whole(texts)
        )

    def _as_the_model_sees(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_slices(texts, 1 << 16):
            batch = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in stems.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(stem.translate(self._spelling))]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each word as a stem of letters and a suffix of trailing punctuation.

        A word that does not match this pattern is treated as a suffix with an empty stem.
        """
        words = Words(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary
        after_letters = pc.utf8_ltrim(unique_words, _LETTERS)
        is_splittable = pc.equal(pc.ascii_rtrim(after_letters, string.punctuation), "")
        letters = pc.ascii_rtrim(unique_words, string.punctuation)
        stems = pc.if_else(is_splittable, pc.utf8_lower(letters), "")
        suffixes = pc.if_else(is_splittable, after_letters, unique_words)
        stem_ids = self._stems.look_up(stems, self._encode_stems)
        part_ids = pa.concat_arrays(
            [stem_ids, self._rests.look_up(suffixes, self._encode_whole)]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        ids_by_word = _concat_lists(
            interleaved, np.arange(0, len(interleaved) + 1, 2)
        ).take(dict_encoded.indices)
        return _concat_lists(ids_by_word, words.bounds)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
