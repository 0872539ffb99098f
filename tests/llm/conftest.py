import pytest
from pyspark.sql import functions as F

from tallydock.llm.documents import tokenizer_file
from tallydock.llm.plans import PIECE_MODEL
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Build multi-partition DataFrames with passthrough columns set to their own names."""

    def make_documents(rows, schema=SCHEMA):
        docs_df = frame(rows, schema).repartition(3)
        return docs_df.withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        )

    return make_documents


@pytest.fixture(scope="session")
def passed_through():
    """Collect a DataFrame and assert that the passthrough columns from `documents` are intact."""

    def collect_and_check(df):
        rows = df.collect()
        assert all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        return rows

    return collect_and_check


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_file(PIECE_MODEL)
