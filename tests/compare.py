"""Compare DataFrames with expected rows or DuckDB query results, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same(actual: Iterable, expected: Iterable) -> None:
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:5]}, unexpected {unexpected[:5]}"


def assert_rows(actual_df: DataFrame, expected: Iterable) -> None:
    assert_same(actual_df.collect(), expected)


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    actual = actual_df.toArrow()
    expected = run_duckdb(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} are not {_get_column_types(expected)}"
    assert_same(_to_tuples(actual), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, f.type.id, getattr(f.type, "value_type", f.type)) for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))
