import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from tallydock.llm.rules import (
    apply_cutoffs,
    binomial_p_value,
    calibrate,
    compute_text_metrics,
)
from tallydock.storage import materialize
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import generate_text, with_edge_case_rows, split_words

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def measures_of(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def generate_text_with_symbols(seed, num_symbols):
    """Generate 100 synthetic words, appending `#` to the first `num_symbols` of them."""
    words = generate_text(seed, 100).split()
    return " ".join(word + "#" * (i < num_symbols) for i, word in enumerate(words))


def test_text_metrics_match_reference_implementation(documents, passed_through):
    half_repeated = " ".join(map(str, [*range(13), *range(13), *range(100, 126)]))
    texts = [
        generate_text(0, 49),
        generate_text(1, 50),
        generate_text(2, 100_000),
        "a a a",
        "a a a a",
        half_repeated,
        half_repeated[:-4],
    ]
    texts += ["x\nx\r\n \n \nx\n\nx y\n#*$%&|<>!", "a b c\nd a b\tc", "same " * 50_000]
    metrics_df = compute_text_metrics(documents(with_edge_case_rows(texts)))
    assert "Python" not in get_physical_plan(metrics_df)
    for row in passed_through(metrics_df):
        assert measures_of(row.text).items() <= row.asDict().items()


def test_p_values_match_exact_binomial_tail(frame):
    cases = [
        (0, 1),
        (0, 19),
        (1, 21),
        (0, 59),
        (3, 200),
        (20, 500),
        (21, 500),
        (130, 3000),
    ]
    p_value = binomial_p_value(F.col("k"), F.col("n"), 0.05)
    rate = Fraction(1, 20)
    for k, n, actual in (
        frame(cases, "k bigint, n bigint").withColumn("p", p_value).collect()
    ):
        expected = sum(
            comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_require_statistical_support_per_stratum(
    documents, frame, passed_through
):
    symbol_counts = {
        ("plain", 1): [0] * 150,
        ("plain", 0): [40] * 30,
        ("markup", 1): [0] * 120 + [60] * 30,
        ("markup", 0): [40] * 60,
        (None, 1): [0] * 150,
        (None, 0): [90] * 5,
        # Enough samples for one test, but not after multiple-testing correction over four strata.
        ("rare", 1): [0] * 70,
        ("rare", 0): [90] * 30,
    }
    cases = [
        (*group, num_symbols)
        for group, counts in symbol_counts.items()
        for num_symbols in counts
    ]
    rows = [
        (n, generate_text_with_symbols(n, num_symbols), lang)
        for n, (lang, _, num_symbols) in enumerate(cases)
    ]
    labels = [(n, quality) for n, (_, quality, _) in enumerate(cases)]
    metrics_df = materialize(
        compute_text_metrics(documents(rows * 2 + [(None, None, "plain")], DOCS))
    )
    cutoffs_df = calibrate(
        metrics_df, frame(labels * 2 + [(None, 1), (0, None)], LABELS), "lang"
    )

    assert_rows(
        cutoffs_df.select("stratum", "n_good"),
        [("plain", 150), ("markup", 150), (None, 150)],
    )
    actual_rows = passed_through(apply_cutoffs(metrics_df, cutoffs_df, "lang"))
    rejection_counts = Counter(
        (row.lang, *row.failed_rules) for row in actual_rows if not row.kept
    )
    assert len(actual_rows) == 2 * len(rows) + 1
    assert rejection_counts == {
        ("plain", "symbols"): 60,
        (None, "symbols"): 10,
        ("plain",): 1,
    }


def test_handles_empty_inputs(documents, frame):
    sample_rows = [(1, generate_text(1), "en"), (2, "short", "en")]
    for rows, expected in ([], []), (sample_rows, [(1, True), (2, False)]):
        metrics_df = compute_text_metrics(documents(rows, DOCS))
        actual_df = apply_cutoffs(
            metrics_df, calibrate(metrics_df, frame([], LABELS), "lang"), "lang"
        )
        assert_rows(actual_df.select("doc_id", "kept"), expected)
