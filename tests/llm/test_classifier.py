import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.classifier import fit_quality, log_count_ratios, score_quality
from tallydock.llm.ngrams import ngram_indicators
from tallydock.llm.svm import fit_linear_svm, fit_sigmoid, sigmoid
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_edge_case_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(seed, lang="en"):
    """Return synthetic text and its quality label. One text in three is deliberately corrupted."""
    words = generate_text(seed, 30 + seed % 90, lang).split()
    corruptions = {
        0: [f"{word}###" for word in words],
        3: [f"{word.upper()}!!" for word in words],
        6: [word for word in words[:5] for _ in range(12)],
    }
    return " ".join(corruptions.get(seed % 9, words)), int(seed % 9 not in corruptions)


@pytest.fixture(scope="module")
def model(documents, frame):
    texts, labels = zip(*map(example, range(180)))
    label_rows = [
        *enumerate(labels),
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (999, 0),
        (180, 0),
    ]
    return fit_quality(
        documents(with_edge_case_rows(texts)),
        frame(label_rows, LABELS_SCHEMA),
        docs_per_class=50,
    )


def test_ngram_indicators_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b c", *EDGE_CASE_TEXTS[1:], "b"]
    row_ids, feature_ids = ngram_indicators(pa.array(texts))
    for i, text in enumerate(texts):
        assert (
            feature_ids[row_ids == i].tolist()
            == ngram_indicators(pa.array([text]))[1].tolist()
        )
    # Two distinct unigrams, two distinct bigrams, and one shape n-gram of each length.
    assert (row_ids == 0).sum() == 2 + 2 + 4


def test_log_count_ratio_sign_indicates_class():
    ratios = log_count_ratios(np.array([[900, 0, 100, 0], [0, 9000, 1000, 1]]))
    assert ratios[0] < -5 and ratios[1] > 5 and abs(ratios[2]) < 0.01 and ratios[3] == 0


def test_coordinate_descent_finds_maximum_margin():
    points = [[2, 0], [4, 1], [-2, 0], [-3, -1]]
    labels = [1, 1, -1, -1]
    rows = [(np.arange(2), np.array(point, float)) for point in points]
    weights, bias = fit_linear_svm(
        rows, labels, 2, cost=100, tolerance=1e-9, max_passes=1000
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=1e-6)


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(3 * margins - 1)
    assert fit_sigmoid(margins, labels, np.ones(20_000)) == pytest.approx(
        (3, -1), abs=0.15
    )


def test_classifies_held_out_texts_including_unseen_language(documents, model):
    cases = [example(seed, lang) for seed in range(1000, 1090) for lang in ("en", "es")]
    cases.append((generate_text("long", 100_000), 1))
    scored_rows = score_quality(
        documents([(label, text) for text, label in cases]), model
    ).collect()
    assert sum((row.score >= 0.7) == row.doc_id for row in scored_rows) >= 0.98 * len(
        cases
    )


def test_every_row_gets_a_probability(documents, passed_through, model):
    rows = with_edge_case_rows([generate_text(0), generate_text(1)])
    scored_rows = passed_through(score_quality(documents(rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {r[1] or "" for r in rows}
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_smoothed_prior_with_fewer_than_two_classes(
    documents, frame, labels, score
):
    docs_df = documents([(1, "a"), (2, None)])
    constant_model = fit_quality(docs_df, frame(labels, LABELS_SCHEMA))
    assert_rows(score_quality(docs_df, constant_model).select("score"), [(score,)] * 2)
    assert_rows(score_quality(documents([]), constant_model), [])
