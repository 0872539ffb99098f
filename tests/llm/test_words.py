import random
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallydock.llm import language, words
from tallydock.llm.documents import tokenizer_file
from tallydock.llm.encoding import Encoder
from tallydock.llm.plans import WORD_TOKENIZER
from tallydock.llm.words import WordCache
from tests.llm.corpus import generate_text


@pytest.mark.parametrize("memo_bytes", [0, 300, 1 << 20])
@pytest.mark.parametrize("slot_bits", [1, 4, 22])
def test_cache_handles_hash_collisions_and_eviction(monkeypatch, slot_bits, memo_bytes):
    monkeypatch.setattr(words, "MEMO_BYTES", memo_bytes)
    vocabulary = [
        *generate_text(0).split(),
        "",
        "\x00",
        "a",
        "a\x00",
        "日本",
        "x" * 700,
        "x" * 699 + "y",
    ]
    cache = WordCache(slot_bits)
    rng = random.Random(slot_bits)
    for size in [0, 1, 200, 0, 3, 50, 1, 200]:
        batch = rng.choices(vocabulary, k=size)
        result = cache.look_up(pa.array(batch, pa.string()), pc.utf8_reverse)
        assert result.to_pylist() == [word[::-1] for word in batch]


def test_cache_computes_each_word_once():
    computed = []

    def compute_lengths(uncached_words):
        computed.extend(uncached_words.to_pylist())
        return pc.utf8_length(uncached_words)

    cache = WordCache()
    texts = [generate_text(seed).split() for seed in (0, 1, 0, 2)]
    for text in texts:
        cache.look_up(pa.array(text), compute_lengths)
    assert sorted(computed) == sorted({word for text in texts for word in text})


def encoder():
    return Encoder(Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8"))


def scorer():
    pieces = [bytes([byte]) for byte in range(256)]
    return language._Scorer(language.LanguageModel(pieces, ["en"], np.zeros((256, 1))))


@pytest.mark.parametrize("prepare", [encoder, scorer])
def test_task_state_is_freed_without_cyclic_gc(prepare):
    batch_fn = prepare()
    batch_fn(pa.array([generate_text(0)]))
    weak_ref = weakref.ref(batch_fn)
    del batch_fn
    assert weak_ref() is None
