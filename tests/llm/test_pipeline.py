import struct

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallydock.llm.documents import tokenizer_file
from tallydock.llm.packing import tokenize_and_split
from tallydock.llm.pii import find_personal_data, redact
from tallydock.llm.plans import WORD_TOKENIZER
from tallydock.llm.substrings import remove_duplicate_substrings
from tallydock.storage import materialize
from tests.compare import assert_rows, assert_same
from tests.conftest import make_arrow_table
from tests.llm.corpus import generate_text

DOCS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, "
    "score string, spans string, lang_pred string, fingerprint string, ids string"
)
QUESTION = generate_text("question", 15)


def row(doc_id, text, lang="en"):
    return doc_id, text, lang, None if text is None else len(text), *"abcde"


@pytest.fixture
def data_dir(tmp_path):
    benchmark = make_arrow_table([(1, QUESTION)], "item_id bigint, text string")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(make_arrow_table([], DOCS_SCHEMA), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output_and_preserves_clean_rows(
    spark, documents, passed_through, data_dir
):
    clean_rows = [
        row(1, generate_text(1, 3000)),
        row(2, generate_text(2, lang="de"), "de"),
        row(None, generate_text(3), None),
    ]
    # The email address is synthetic.
    pii_row, redacted_row = (
        row(4, f"{generate_text(4)} {suffix}")
        for suffix in ("ann@example.org", "<EMAIL>")
    )
    contaminated_row = row(5, f"{generate_text(5)} {QUESTION}")
    duplicate_rows = [
        row(6, generate_text(1, 3001)),
        row(None, generate_text(1, 3000)),
        clean_rows[1],
    ]
    invalid_rows = [row(7, None), row(8, ""), row(9, "12 34 ###")]
    expected_by_stage = [
        [*clean_rows, pii_row, contaminated_row, *duplicate_rows],
        [*clean_rows, pii_row, contaminated_row],
        [*clean_rows, pii_row],
        [*clean_rows, redacted_row],
    ]
    docs_df = documents([*expected_by_stage[0], *invalid_rows], DOCS_SCHEMA)
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_same(
            [output_row[:9] for output_row in passed_through(docs_df)], expected
        )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).sort("piece").collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    for doc_id, text, *_ in expected_by_stage[-1]:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        actual_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert actual_bytes == struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_operators_chain_without_intermediate_materialization(documents):
    # The email address is synthetic.
    docs_df = documents([(1, "a b c ann@example.org"), (2, "a b c d")])
    cleaned_df = redact(
        find_personal_data(remove_duplicate_substrings(docs_df, window=3))
    )
    expected_df = documents([(1, "a b c <EMAIL>"), (2, "d")])
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    assert_rows(
        tokenize_and_split(cleaned_df, tokenizer_path),
        tokenize_and_split(expected_df, tokenizer_path).collect(),
    )


def test_empty_input_returns_no_pieces(spark, data_dir):
    assert_rows(corpus_pipeline.run(spark, data_dir), [])
