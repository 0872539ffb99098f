import pytest
from pyspark.sql import functions as F

from tallydock.formats import FILE_FORMATS
from tallydock.sinks.catalog import append_table, replace_partitions, replace_table
from tallydock.sources.catalog import read_table, run_sql
from tests.compare import assert_rows

KEYED_SCHEMA = "day string, n bigint"


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_append_evolves_schema_and_adds_partitions(spark, frame, database, file_format):
    def append(rows, schema):
        append_table(frame(rows, schema), database, "t", ["area"], file_format)

    append([(' a,"\n', "007")], "name string, area string")
    initial_files = set(read_table(spark, database, "t").inputFiles())
    append(
        [(1, "007", "b"), (2, "x=1/2 ", None)],
        "`geo.id` bigint, area string, name string",
    )
    append([(None, 3)], "area string, `geo.id` bigint")

    table_df = read_table(spark, database, "t")
    expected = [
        ("007", ' a,"\n', None),
        ("007", "b", 1),
        ("x=1/2 ", None, 2),
        (None, None, 3),
    ]
    assert_rows(table_df.select("area", "name", "`geo.id`"), expected)
    assert initial_files < set(table_df.inputFiles())
    assert spark.sql(f"SHOW PARTITIONS {database}.t").count() == 3


def test_rejects_type_or_partition_key_change_without_modifying_table(
    spark, frame, database
):
    append_table(frame([("a", 1)], KEYED_SCHEMA), database, "t", ["day"])
    extra_column_df = frame([("a", 1, 2)], f"{KEYED_SCHEMA}, extra bigint")
    with pytest.raises(TypeError, match="n:bigint"):
        append_table(
            frame([("a", "1")], "day string, n string"), database, "t", ["day"]
        )
    with pytest.raises(ValueError, match="partition keys"):
        append_table(extra_column_df, database, "t", ["n"])
    with pytest.raises(ValueError, match="partition keys"):
        replace_table(extra_column_df, database, "t")
    assert_rows(read_table(spark, database, "t"), [(1, "a")])


def test_partition_key_filter_prunes_partitions(spark, frame, database, tmp_path):
    append_table(frame([("a", 1), ("b", 2)], KEYED_SCHEMA), database, "t", ["day"])
    (tmp_path / "database/t/day=b/broken.parquet").write_text(
        "made up: this is not Parquet"
    )
    assert_rows(read_table(spark, database, "t", "day < 'b'"), [(1, "a")])


def test_replace_table_supports_self_overwrite_and_preserves_data_on_failure(
    spark, frame, database
):
    replace_table(frame([("a", 1)], KEYED_SCHEMA), database, "t")
    replace_table(
        read_table(spark, database, "t").withColumn("n", F.col("n") + 1), database, "t"
    )
    failing_df = read_table(spark, database, "t").withColumn(
        "n", F.raise_error("stop").cast("long")
    )
    with pytest.raises(Exception, match="stop"):
        replace_table(failing_df, database, "t")
    assert_rows(read_table(spark, database, "t"), [("a", 2)])


def test_replace_partitions_preserves_other_partitions_and_recovers_dropped_table(
    spark, frame, database
):
    def replace_and_read(*rows):
        replace_partitions(frame(rows, KEYED_SCHEMA), database, "t", "day")
        return read_table(spark, database, "t").select("day", "n")

    initial_files = set(
        replace_and_read(
            ("kept", 1), ("it's 50%/x", 2), ("it's 50%/x", 3), (None, 4)
        ).inputFiles()
    )
    table_df = replace_and_read(("it's 50%/x", 5), (None, 6), ("new", 7))
    expected = [("kept", 1), ("it's 50%/x", 5), (None, 6), ("new", 7)]
    assert_rows(table_df, expected)
    assert [
        "day=kept" in path for path in initial_files & set(table_df.inputFiles())
    ] == [True]

    spark.sql(f"DROP TABLE {database}.t")
    assert_rows(replace_and_read(), expected)


def test_column_names_and_partition_values_are_not_interpreted_as_sql(spark, database):
    text = "${system:user.name} `'\\"
    df = spark.range(1).select(F.col("id").alias(text), F.lit(text).alias("day"))
    replace_partitions(df, database, "t", "day")
    table_df = read_table(spark, database, "t")
    assert table_df.columns == [text, "day"]
    assert_rows(table_df, [(0, text)])


def test_hyphen_in_database_name_raises_clear_error(spark):
    with pytest.raises(ValueError, match="retail-db"):
        read_table(spark, "retail-db", "t")


def test_run_sql_uses_given_database_and_preserves_current_database(
    spark, frame, database
):
    append_table(frame([("a", 1), ("b", 2)], KEYED_SCHEMA), database, "t")
    result_df = run_sql(
        spark, 'SELECT "ready" AS state, day FROM t WHERE n > :n', database, {"n": 1}
    )
    assert spark.catalog.currentDatabase() == "default"
    assert_rows(result_df, [("ready", "b")])
