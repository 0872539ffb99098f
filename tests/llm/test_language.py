import tracemalloc
from collections import Counter
from math import log, prod

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tallydock.llm.lattice import PieceTrie, build_lattices
from tallydock.llm.training import sample_per_label
from tests.compare import assert_rows, assert_same
from tests.llm.corpus import SYLLABLES, generate_text, with_edge_case_rows

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
NGRAM_PROBS = {
    " ": 0.1,
    "a": 0.2,
    "b": 0.15,
    " a": 0.05,
    "ab": 0.2,
    "ba": 0.1,
    "aba": 0.2,
}


@pytest.fixture(scope="module")
def model(documents, piece_model):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [rows[0], (None, "x", "xx"), (90, None, "yy"), (91, "unlabelled", None)]
    return fit_language_model(
        documents(rows, LABELLED_DOCS_SCHEMA), piece_model, docs_per_language=15
    )


def sum_log_likelihoods(words, weights, block_bytes):
    trie = PieceTrie(piece.encode() for piece in NGRAM_PROBS)
    log_probs = np.log(list(NGRAM_PROBS.values()))
    log_likelihoods = np.zeros(len(words))
    counts = np.zeros(len(NGRAM_PROBS))
    for word_indices, lattice in build_lattices(trie, pa.array(words), block_bytes):
        np.add.at(
            log_likelihoods,
            word_indices,
            lattice.log_likelihoods(log_probs[:, None])[:, 0],
        )
        counts += lattice.expected_counts(log_probs, np.array(weights)[word_indices])
    return log_likelihoods, counts


@pytest.mark.parametrize("block_bytes", [1, 2, 5, 1000])
def test_lattice_sums_over_all_segmentations(block_bytes):
    def list_segmentations(text):
        prefixes = [piece for piece in NGRAM_PROBS if text.startswith(piece)]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [[]]
        )

    words = ["a", "abab", "bababaab", "bb"]
    weights = [1, 3, 2, 5]
    likelihoods, counts = [], Counter()
    for word, weight in zip(words, weights):
        path_probs = [
            (path, prod(map(NGRAM_PROBS.get, path)))
            for path in list_segmentations(f" {word}")
        ]
        likelihoods.append(sum(prob for _, prob in path_probs))
        for piece, prob in (
            (piece, prob) for path, prob in path_probs for piece in path
        ):
            counts[piece] += weight * prob / likelihoods[-1]
    actual_log_likelihoods, actual_counts = sum_log_likelihoods(
        words, weights, block_bytes
    )
    assert actual_log_likelihoods == pytest.approx(list(map(log, likelihoods)))
    assert actual_counts == pytest.approx([counts[piece] for piece in NGRAM_PROBS])


@pytest.mark.parametrize(
    "word", ["ab" * 3000, "abaab" * 1200], ids=["in blocks", "in parts"]
)
def test_long_word_likelihood_is_exact_with_bounded_memory(word):
    text, forward = f" {word}", [0.0]
    for end in range(1, len(text) + 1):
        suffixes = [piece for piece in NGRAM_PROBS if text.endswith(piece, 0, end)]
        forward.append(
            np.logaddexp.reduce(
                [forward[end - len(p)] + log(NGRAM_PROBS[p]) for p in suffixes]
            )
        )
    sum_log_likelihoods(["a"], [1], 200)
    tracemalloc.start()
    log_likelihoods, counts = sum_log_likelihoods(["b", word], [1, 2], 200)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert log_likelihoods[1] == pytest.approx(forward[-1], rel=1e-12)
    assert counts @ list(map(len, NGRAM_PROBS)) == pytest.approx(2 + 2 * len(text))
    assert peak_bytes < 400_000


def test_identifies_language_of_unseen_texts(documents, model):
    cases = [
        (generate_text(f"new{n}", 8, lang), lang)
        for n in range(25)
        for lang in SYLLABLES
    ]
    cases += [
        (generate_text(1, 50_000, "es"), "es"),
        (generate_text(2, 9000, "ru").replace(" ", ""), "ru"),
    ]
    cases += [(generate_text(3, 20, "de").upper(), "de")]
    predictions_df = identify_language(
        documents([(0, text, lang) for text, lang in cases], LABELLED_DOCS_SCHEMA),
        model,
    )
    assert model.languages == sorted(SYLLABLES)
    assert_rows(
        predictions_df.select("lang", "lang_pred"), [(lang, lang) for _, lang in cases]
    )


def test_only_texts_without_letters_are_undetermined(documents, passed_through, model):
    rows = with_edge_case_rows([generate_text(0), generate_text(1)])
    predictions = passed_through(identify_language(documents(rows), model))
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert row.score == 0 if row.lang_pred == "und" else 0.25 <= row.score <= 1


def test_filter_drops_documents_with_undetermined_language(
    documents, passed_through, model
):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2, lang="ru")),
    ]
    filtered_df = filter_by_language_score(
        documents([*valid_rows, (2, None), (3, "12 34")]), model
    )
    assert_same([row[:2] for row in passed_through(filtered_df)], valid_rows)


def test_handles_empty_inputs(documents, piece_model, model):
    assert_rows(identify_language(documents([]), model), [])
    empty_model = fit_language_model(documents([], LABELLED_DOCS_SCHEMA), piece_model)
    docs_df = documents([(1, "a"), (2, "")])
    assert_rows(
        identify_language(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(filter_by_language_score(docs_df, empty_model).select("doc_id"), [(1,)])


def test_sample_size_is_capped_per_label(frame):
    rows = [(n, "common") for n in range(5000)] + [(1, "rare")] * 50
    sample_df = sample_per_label(frame(rows, "doc_id bigint, label string"), 20)
    assert_rows(sample_df.groupBy("label").count(), [("common", 20), ("rare", 1)])
