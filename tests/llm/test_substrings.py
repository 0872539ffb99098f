import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallydock.llm import substrings
from tallydock.llm.substrings import remove_duplicate_substrings, rolling_hashes
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_edge_case_rows, split_words


def find_removed_words(rows, window):
    def sort_key(row):
        digest = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, int.from_bytes(digest, signed=True)

    seen, removed = set(), {}
    for row in sorted(set(rows), key=sort_key):
        words, removed[row] = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[row].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_matches_brute_force(result, rows, window):
    expected = []
    for row, removed in (
        (row, removed) for removed in [find_removed_words(rows, window)] for row in rows
    ):
        words = split_words(row[1])
        starts = sorted(i for i in removed[row] if i - 1 not in removed[row])
        ends = sorted(i + 1 for i in removed[row] if i + 1 not in removed[row])
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed[row]
        ]
        expected.append((row[0], len(words), list(zip(starts, ends)), remaining_words))
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.removed)), split_words(r.text))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_rolling_hashes_match_polynomial_hash():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    windows = [values[start : start + 5].tolist() for start in range(26)]
    expected = [
        sum(x * 77 ** (4 - k) for k, x in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(values, 5, 77).tolist() == expected


def test_removes_duplicate_passages_after_first_occurrence(documents, passed_through):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 70_000)
    texts = [
        f"{generate_text(n, 30)} {passage}\n{generate_text(-n, n)}"
        for n in range(1, 30)
    ]
    texts += [
        f"{long_text} {passage} {long_text[:900]}",
        "same " * 50,
        generate_text("passage", 19),
        texts[3],
    ]
    rows = [
        *with_edge_case_rows(texts),
        (-(2**62), generate_text("passage", 25)),
        (2**40, long_text[-2000:]),
    ]
    assert_matches_brute_force(
        passed_through(remove_duplicate_substrings(documents(rows))), rows, 20
    )


@pytest.mark.parametrize("window", [1, 6])
def test_dense_overlaps_merge_into_maximal_intervals(documents, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "b\t", "A  \n"], k=length)) for length in range(40)
    ]
    rows = with_edge_case_rows(texts)
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(rows), window).collect(), rows, window
    )


def test_preserves_whitespace_in_remaining_text(documents):
    rows = [(1, "x y z"), (2, " a\n\nx  y z\tb  c\n"), (3, None)]
    deduplicated_df = remove_duplicate_substrings(documents(rows), 3).select(
        "doc_id", "text"
    )
    assert_rows(deduplicated_df, [(1, "x y z"), (2, " a\n\nb  c\n"), (3, None)])


def test_bucket_read_in_chunks_keeps_only_first_occurrence(monkeypatch):
    monkeypatch.setattr(substrings, "RECORD_BYTES_IN_MEMORY", 1)
    batches = [
        pa.record_batch({"doc": [doc], "variant": [0], "text": ["a b"]})
        for doc in (5, 2, 9)
    ]
    packed_windows = (
        substrings._hash_and_pack_windows(batch, 2, 1) for batch in batches
    )
    duplicates = pa.concat_batches(
        list(substrings._find_duplicate_windows(packed_windows, 1))
    )
    assert substrings._unpack_windows(duplicates).doc.tolist() == [5, 9]


def test_empty_input_returns_no_rows(documents):
    assert_rows(remove_duplicate_substrings(documents([])), [])
