"""Column expressions and transformations shared by the document operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.functions.names import temp_column_name
from tallydock.functions.once import with_computed
from tallydock.llm.words import iter_slices
from tallydock.operators.joins import broadcast_if_small

# A run of non-whitespace characters, where whitespace is space and tab through carriage return.
WORD_PATTERN = r"\S+"

# Takes a batch of texts and any extra columns for those rows; returns one array per output column.
TextFunction = Callable[..., Sequence]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """Hash the text. With `doc_id`, this identifies a document even if ids are null or duplicated."""
    return F.xxhash64(text_or_empty())


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    temp_col = temp_column_name(df, "fields")
    df = with_computed(df, temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def map_texts(
    docs: DataFrame,
    func_factory: Callable[[], TextFunction],
    schema: str,
    *extra_cols: Column
) -> DataFrame:
    """Add the columns in `schema`, computed from the full texts in batches of a few MB.

    `func_factory` is called once per non-empty task and returns the function to apply. In that
    function's input, null text becomes an empty string and invalid UTF-8 is replaced with U+FFFD.
    """
    return_type = StructType.fromDDL(schema)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for chunk in iter_slices(batch.field(0)):
                yield pa.StructArray.from_arrays(
                    func(*batch[chunk].flatten()), return_type.names
                )

    # Spark cannot run a Python UDF after inlining nested lambdas into its argument.
    docs = with_computed(docs, "text", F.col("text"))
    return with_struct_fields(
        docs, process_batches(F.struct(F.make_valid_utf8(text_or_empty()), *extra_cols))
    )


def match_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` against a materialized table of `doc_id` and `text_key`."""
    id_col = temp_column_name(docs, "doc_id")
    key_col = temp_column_name(docs, "text_key")
    doc_keys = broadcast_if_small(
        doc_keys.select("doc_id", "text_key").toDF(id_col, key_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_key() == F.col(key_col)
    )
    return docs.join(doc_keys, join_condition, how)
