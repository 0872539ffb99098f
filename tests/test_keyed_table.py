import pytest
from pyspark.sql import functions as F

from tallydock.sinks.keyed import KeyedTable
from tests.compare import assert_rows, get_physical_plan

SCHEMA = "key string, value string, seq bigint, hits bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["seq"], ["hits"], max_folders=3
    )


def test_new_table_is_empty(table):
    assert table.read().columns == ["key", "value", "seq", "hits"]
    assert_rows(table.read(), [])


def test_upsert_keeps_highest_sequence_row_and_breaks_ties_by_last_write(table, frame):
    table.upsert(
        frame([("a", "new", 5, 1), ("b", "z", 1, 1), ("c", "x", None, 0)], SCHEMA)
    )
    table.upsert(
        frame([("a", "old", 4, 2), ("b", "y", 1, 1), ("c", None, -9, 1)], SCHEMA)
    )
    assert_rows(
        table.read(), [("a", "new", 5, 3), ("b", "y", 1, 2), ("c", None, -9, 1)]
    )


def test_upsert_is_atomic_and_idempotent_per_label(table, frame):
    df = frame([("a", "x", 1, 1)], SCHEMA)
    with pytest.raises(Exception, match="stop"):
        table.upsert(df.union(df.withColumn("value", F.raise_error("stop"))), "batch-1")
    assert_rows(table.read(), [])
    for _ in range(2):
        table.upsert(df, "batch-1")
    assert_rows(table.read(), [("a", "x", 1, 1)])


def test_small_upserts_are_compacted_without_rewriting_large_folder(
    spark, table, frame
):
    table.upsert(
        spark.range(5000).selectExpr("string(id) AS key", "md5(string(id)) AS value")
    )
    for seq in range(5):
        table.upsert(frame([("7", str(seq), seq, 1)], SCHEMA), f"batch-{seq}")
        assert len(table.folders()) <= 3
    assert table.folders()[0].number == 1
    assert "LeftAnti" in get_physical_plan(table.read())

    table.compact()
    table.upsert(frame([("7", "again", 9, 1)], SCHEMA), "batch-0")
    assert "Exchange" not in get_physical_plan(table.read())
    assert_rows(table.read().filter("hits > 0"), [("7", "4", 4, 5)])
    assert table.read().count() == 5000
