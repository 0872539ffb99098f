import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallydock.llm import plans
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.test_pii import REFERENCE_PII_RULES, find_reference_spans
from tests.llm.test_simhash import compute_simhash


@pytest.fixture(scope="module")
def sample(sample_dir):
    """Return the sample documents left-joined with their labels, keyed by document ID."""
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    return {row["doc_id"]: row for row in docs.join(labels, "doc_id").to_pylist()}


def test_repeated_passages_match_reference_sql(spark, sample_dir):
    actual_df = plans.repeated_passages(spark, sample_dir)
    assert_matches_sql(actual_df, plans.REPEATED_PASSAGES_SQL, sample_dir)


def test_benchmark_leaks_match_reference_sql(spark, sample_dir):
    actual_df = plans.benchmark_leaks(spark, sample_dir)
    assert_matches_sql(actual_df, plans.BENCHMARK_LEAKS_SQL, sample_dir)


def test_pii_digest_orders_spans_by_kind_and_start(spark, sample_dir, sample):
    expected = []
    for doc_id, doc in sample.items():
        spans_by_kind = [
            [s for s in find_reference_spans(doc["text"]) if s[0] == kind]
            for kind in REFERENCE_PII_RULES
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for spans in spans_by_kind for span in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind), digest, serialized_spans))
    assert_rows(plans.personal_data(spark, sample_dir), expected)


def test_packed_sequence_count_is_near_optimal(spark, sample_dir, sample):
    pieces = plans.packed_pieces(spark, sample_dir).collect()
    assert {row.doc_id for row in pieces} == sample.keys()
    min_sequences = sum(row.length for row in pieces) / 2048
    assert (
        min_sequences
        <= len({row.sequence_id for row in pieces})
        <= 1.02 * min_sequences + 1
    )


@pytest.mark.parametrize(
    "plan, folds, held, predicted, truth",
    [
        (plans.quality_scores, 4, 2, "predicted", "quality"),
        (plans.languages, 5, 0, "lang_pred", "lang"),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, sample, plan, folds, held, predicted, truth
):
    rows = plan(spark, sample_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == held for doc_id in sample
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    pairs = [
        (row[predicted], sample[row.doc_id][truth]) for row in rows if row.held_out
    ]
    correct = [prediction == label for prediction, label in pairs if label is not None]
    assert sum(correct) >= 0.9 * len(correct) > 0


def test_token_counts_flag_long_documents(spark, sample_dir, sample):
    rows = plans.token_counts(spark, sample_dir).collect()
    assert all(row.n_bytes == len(sample[row.doc_id]["text"].encode()) for row in rows)
    assert {(row.over_limit, row.n_tokens > 4096) for row in rows} == {
        (True, True),
        (False, False),
    }


def test_rules_keep_high_quality_documents(spark, sample_dir, sample):
    rows = plans.rule_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(sample) and not any(
        row.kept and row.base_failed for row in rows
    )
    assert all(
        row.kept or row.base_failed
        for row in rows
        if sample[row.doc_id]["quality"] == 1
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, sample_dir, sample):
    shard_sizes, assignments = Counter(), set()
    for row in plans.shard_layout(spark, sample_dir).collect():
        text = sample[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shard_sizes[row.shard] += row.size
        assignments.add((text, row.shard))
    assert len(assignments) == len({doc["text"] for doc in sample.values()})
    assert (
        shard_sizes.keys() == set(range(8))
        and max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 8
    )


def test_fingerprints_are_formatted_as_hex(spark, sample_dir, sample):
    expected = [
        (doc_id, f"{compute_simhash(doc['text']) % 2**64:016x}")
        for doc_id, doc in sample.items()
    ]
    assert_rows(plans.near_duplicates(spark, sample_dir).drop("component_id"), expected)
