import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallydock.llm.documents import tokenizer_file
from tallydock.llm.encoding import Encoder
from tallydock.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_runs,
)
from tallydock.llm.plans import WORD_TOKENIZER
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_edge_case_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def test_planned_runs_match_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 7, 16, 100])
        lengths = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 120))
        ]
        runs = list(plan_runs(Counter(lengths), capacity))
        sequence_lengths = Counter()
        for run, end in zip(
            runs, [*(run.first_rank for run in runs[1:]), len(lengths)]
        ):
            for rank in range(end - run.first_rank):
                sequence_lengths[
                    run.first_sequence + rank // run.per_sequence
                ] += run.length
        assert sorted(sequence_lengths.values()) == best_fit_decreasing(
            lengths, capacity
        )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    counts = {length: rng.randint(1, 10**12) // length for length in range(1, 2049)}
    assert len(list(plan_runs(counts, 2048))) < 10_000


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer(documents, name):
    rows = with_edge_case_rows(
        [generate_text(0), generate_text(1, 30_000), "a " * 63, "a " * 64, "x" * 5000]
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece = token_ids[start : start + 64]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    struct.pack(f"<{len(piece)}I", *piece),
                )
            )
    assert_rows(tokenize_and_split(documents(rows), tokenizer_file(name), 64), expected)


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    rng = random.Random(4)
    fragments = [
        *"aBsté   \n'.,!<|>7ßİΣЖǅ語\u0301\u00a0\u2000",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoder.works_by_word
    assert encoder(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_packing_is_contiguous_and_matches_best_fit_decreasing(
    documents, passed_through
):
    rng = random.Random(3)
    rows = [(n, 0, rng.randint(1, 50)) for n in range(400)] + [(None, 0, 7)] * 200
    sequences = defaultdict(list)
    for row in passed_through(pack(documents(rows, PIECES_SCHEMA), 50)):
        sequences[row.sequence_id].append((row.offset, row.length))
    sequence_lengths = []
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert sorted(sequence_lengths) == best_fit_decreasing([row[2] for row in rows], 50)


def test_sequences_concatenate_pieces_in_order(frame):
    rows = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbcccc"), (3, 0, 3, b"d" * 12)]
    sequences_df = assemble_sequences(
        pack(frame(rows, f"{PIECES_SCHEMA}, ids binary"), 3)
    )
    assert_rows(
        sequences_df, [(0, b"d" * 12, [3], [0]), (1, b"bbbbccccaaaa", [2, 1], [0, 2])]
    )


def test_empty_input_returns_no_pieces(documents):
    assert_rows(
        pack(tokenize_and_split(documents([]), tokenizer_file(WORD_TOKENIZER))), []
    )


def test_rejects_piece_longer_than_sequence(frame):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(frame([(1, 0, 9)], PIECES_SCHEMA), 8)
