import random
import re

import pytest

from tallydock.llm.decontamination import (
    BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, assert_same, get_physical_plan
from tests.llm.corpus import ascii_lower, generate_text, with_edge_case_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_tokens(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def leaks_of(text, items, window):
    tokens = normalize_tokens(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_tokens = normalize_tokens(item_text)
        size = min(len(item_tokens), window)
        ngrams = {
            item_tokens[start : start + size]
            for start in range(len(item_tokens) - size + 1)
            if size
        }
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return (
        len(tokens),
        list(zip(starts, ends)),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force_search(documents, frame, broadcast_bytes):
    rng = random.Random(0)

    def make_text(length):
        return "".join(rng.choices(["a ", "B, ", "c_", "É-", "é\n"], k=length))

    items = [(n, make_text(rng.randint(3, 9))) for n in range(12)]
    items += [
        (2, make_text(8)),
        (None, make_text(4)),
        (50, None),
        (51, "?!"),
        (52, "ONE"),
        items[0],
    ]
    rows = with_edge_case_rows(
        [make_text(rng.randint(0, 60)) for _ in range(80)] + [make_text(40_000)]
    )
    contamination_df = find_contamination(
        documents(rows), frame(items, ITEMS_SCHEMA), 5, broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_physical_plan(contamination_df)) == bool(
        broadcast_bytes
    )
    assert "Python" not in get_physical_plan(contamination_df)
    assert_rows(
        contamination_df.drop("text_key"),
        [(row[0], *leaks_of(row[1], items, 5)) for row in rows],
    )


def test_removes_contaminated_spans_or_documents(documents, frame, passed_through):
    item_text = generate_text("item", 14)
    rows = [
        (1, f"Before: {item_text.upper()}. After!"),
        (1, "Clean."),
        (None, item_text),
        (2, None),
    ] * 2
    docs_df = documents(rows)
    contamination_df = find_contamination(
        docs_df, frame([(7, item_text)], ITEMS_SCHEMA)
    )
    filtered_rows = [
        row[:2] for row in passed_through(drop_contaminated(docs_df, contamination_df))
    ]
    assert_same(filtered_rows, [(1, "Clean."), (2, None)] * 2)
    cleaned_rows = [
        row[:2]
        for row in passed_through(remove_contaminated_spans(docs_df, contamination_df))
    ]
    assert_same(
        cleaned_rows, [(1, "Before. After!"), (1, "Clean."), (None, ""), (2, None)] * 2
    )


def test_handles_empty_inputs(documents, frame):
    assert_rows(find_contamination(documents([]), frame([(1, "a")], ITEMS_SCHEMA)), [])
    contamination_df = find_contamination(
        documents([(1, "a b")]), frame([], ITEMS_SCHEMA)
    )
    assert_rows(contamination_df.drop("text_key"), [(1, 2, [], [])])
