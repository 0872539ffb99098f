import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallydock.llm import token_counts
from tallydock.llm.token_counts import TokenCounter, compile_model, count_tokens
from tallydock.llm.transducer import MergeRules
from tests.compare import assert_rows, assert_same
from tests.llm.corpus import generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def library_count(piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    return lambda text: len(model.encode(text or ""))


@pytest.mark.parametrize("chunk_bytes", [3, 256])
def test_token_counts_match_sentencepiece(
    piece_model, library_count, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(token_counts, "STATES_IN_MEMORY", 10_000)
    rules = compile_model(Path(piece_model).read_bytes())
    rng = random.Random(chunk_bytes)
    counter = TokenCounter(rules, chunk_bytes)
    for alphabet in (rules.pieces, "ab ", " ▁\n", "-=*.", "é語😀\U0010ffff�\x00e\r;)"):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(300)
        ]
        texts += [
            "x" * prefix_length + alphabet[0] * 1500 for prefix_length in range(4)
        ]
        assert counter(pa.array(texts))[0].tolist() == list(map(library_count, texts))


def test_random_merge_rules_with_ties_match_reference_bpe():
    def count_bpe_tokens(text, scores):
        tokens = list(f" {text}")
        while scores.keys() & (pairs := [a + b for a, b in pairwise(tokens)]):
            _, best_index = min(
                (-scores[pair], i) for i, pair in enumerate(pairs) if pair in scores
            )
            tokens[best_index : best_index + 2] = [pairs[best_index]]
        return len(tokens)

    rng = random.Random(0)
    multichar_pieces = [
        "".join(chars)
        for length in range(2, 6)
        for chars in product("ab", repeat=length)
    ]
    for _ in range(60):
        scores = {
            piece: float(rng.randint(0, 8))
            for piece in [*"ab ", *rng.sample(multichar_pieces, 35)]
        }
        texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)]
        counts = TokenCounter(MergeRules(scores), 4)(pa.array(texts))[0]
        assert counts.tolist() == [count_bpe_tokens(text, scores) for text in texts]


def test_counts_tokens_for_every_row(
    documents, passed_through, piece_model, library_count
):
    rows = with_edge_case_rows(
        [generate_text(0), generate_text(1, 60_000, "de"), "b" + "a" * 300_000]
    )
    result = passed_through(count_tokens(documents(rows), piece_model))
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_same([(row.doc_id, row.n_tokens) for row in result], expected)


def test_empty_input_returns_no_rows(documents, piece_model):
    assert_rows(count_tokens(documents([]), piece_model), [])
