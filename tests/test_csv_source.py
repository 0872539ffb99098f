import csv
import gzip
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock import storage
from tallydock.session import session_settings
from tallydock.sources.csv import (
    SMALL_OBJECT_SETTING,
    CsvObjects,
    load_object,
    read_csv,
    read_uniform_csv,
)
from tests.compare import assert_rows, get_physical_plan

# Treat every object as large so it is read in input splits of a few lines each.
SPLIT_READ_CONF = {
    SMALL_OBJECT_SETTING: "0",
    "spark.sql.files.maxPartitionBytes": "120",
}


@pytest.fixture(params=[{}, SPLIT_READ_CONF], ids=["whole", "in splits"])
def either_way(request, spark):
    with session_settings(spark, request.param):
        yield


def test_loads_object_by_bucket_and_key(spark, tmp_path, land):
    land(
        {
            "user/2024/05/01/users.csv": "id,name\r\n007,Ann\r\n8,店長\r\n",
            "user/2024/05/01/users.csv.old": "id,name\r\n9,Neighbour\r\n",
        }
    )
    users_df = load_object(spark, str(tmp_path), "bucket", "user/2024/05/01/users.csv")
    assert users_df.dtypes == [("id", "string"), ("name", "string")]
    assert_rows(users_df, [("007", "Ann"), ("8", "店長")])


def test_missing_object_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_object(spark, str(tmp_path), "bucket", "absent", ["id"])
    assert_rows(
        load_object(spark, str(tmp_path), "bucket", "absent", ["id"], missing_ok=True),
        [],
    )


def test_key_is_not_treated_as_glob(spark, tmp_path, land):
    land({"a[1]*": "x\nmeant\n", "a1": "x\nother\n"})
    assert_rows(load_object(spark, str(tmp_path), "bucket", "a[1]*"), [("meant",)])


def test_maps_fields_using_per_object_headers(spark, land, either_way):
    bucket = land(
        {"a": "x,y\n1,2\n3\n4,5,6\n", "deep/k=v/b.txt": '\ufeff"y",X,x\r\n\r\n7,8,""'}
    )
    df = CsvObjects(spark, bucket).table(with_origin=True)
    assert df.columns == ["object_key", "record_no", "x", "y", "X_2"]
    assert_rows(
        df,
        [
            ("a", 1, "1", "2", None),
            ("a", 2, "3", None, None),
            ("a", 3, "4", "5", None),
            ("deep/k=v/b.txt", 1, None, "7", "8"),
        ],
    )


def test_counts_and_headers_include_objects_without_records(spark, land, either_way):
    objects = CsvObjects(
        spark, land({"blank": "\n\r\n", "header": '"a\nb",c\n', "commas": "a\n,,\n \n"})
    )
    assert_rows(objects.record_counts(), [("blank", 0), ("header", 0), ("commas", 2)])
    assert_rows(
        objects.headers(), [("blank", []), ("header", ["a\nb", "c"]), ("commas", ["a"])]
    )


@pytest.mark.parametrize("separator", [";", "\t", "|", "、"])
def test_reads_custom_separator_without_header(spark, land, separator):
    bucket = land({"a": f'1,5{separator}"x{separator}y"\n2{separator}z\n'})
    df = read_csv(spark, [bucket], separator, header=False)
    assert df.columns == ["col0", "col1"]
    assert_rows(df, [("1,5", f"x{separator}y"), ("2", "z")])


def test_reads_gzip_compressed_objects(spark, land, either_way):
    assert_rows(
        read_csv(spark, land({"a.csv.gz": gzip.compress(b'x\n"1\n2"\n')})), [("1\n2",)]
    )


def test_long_quoted_field_is_not_truncated(spark, land):
    value = 'ab"\n,' * 100_000
    bucket = land({"a": 'x,y\n"' + value.replace('"', '""') + '",end\n'})
    assert_rows(read_csv(spark, bucket), [(value, "end")])


@given(seed=st.integers())
def test_parsing_matches_stdlib_csv_reader(spark, land, either_way, seed):
    # Generate random text that includes stray and unclosed quotes.
    rng = random.Random(seed)
    folder = storage.unique_name()
    fragments = [
        "a",
        "é🌿",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '""',
        ',"',
        "\n",
        "\r\n",
        "x" * 40 + "\n" * 3,
    ]
    bodies = {
        str(number): "".join(rng.choices(fragments, k=150)) + "\n"
        for number in range(4)
    }
    bucket = land({f"{folder}/{key}": "p,q,r\n" + body for key, body in bodies.items()})
    expected = [
        (
            key,
            record_no,
            len(fields),
            *[field or None for field in [*fields, "", ""][:3]],
        )
        for key, body in bodies.items()
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline=""))), 1
        )
    ]
    records_df = CsvObjects(spark, f"{bucket}/{folder}").records(["p", "q", "r"])
    assert_rows(
        records_df.select("object_key", "record_no", "field_count", "named.*"), expected
    )


def test_reads_small_and_large_objects_across_arrow_batches(spark, land):
    values = [f"{number}" + "\nmore" * (number % 30) for number in range(100)]
    bucket = land(
        {
            "large": "x\n" + "".join(f'"{value}"\n' for value in values),
            "small": "x\ns\n",
        }
    )
    settings = {
        SMALL_OBJECT_SETTING: "100",
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        expected = [
            ("large", record_no, value) for record_no, value in enumerate(values, 1)
        ]
        assert_rows(
            CsvObjects(spark, bucket).table(with_origin=True),
            [*expected, ("small", 1, "s")],
        )


def test_headers_and_records_can_span_multiple_splits(spark, land, either_way):
    column_name = "long\n" * 100
    value = "line\n" * 200
    bucket = land(
        {"late": "\n" * 900 + "x\n1\n", "tall": f'"{column_name}",x\n1,2\n3,"{value}'}
    )
    objects = CsvObjects(spark, bucket)
    assert_rows(objects.headers(), [("late", ["x"]), ("tall", [column_name, "x"])])
    assert_rows(objects.table(["x"]), [("1",), ("2",), (value,)])


def test_reads_large_object_header_without_full_scan(spark, land):
    # The gzip file is deliberately truncated halfway, so a full scan fails.
    compressed = gzip.compress(
        b'\n"a\nb",c\n' + b"".join(b"%d,x\n" % row for row in range(400_000))
    )
    objects = CsvObjects(
        spark,
        land({"cut.gz": compressed[: len(compressed) // 2], "whole.gz": compressed}),
    )
    assert_rows(
        objects.headers(), [(key, ["a\nb", "c"]) for key in ("cut.gz", "whole.gz")]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        objects.record_counts().collect()


def test_preserves_object_keys_and_skips_committer_files(
    spark, land, tmp_path, either_way
):
    keys = ["_late.csv", ".h", "_in/x 1+%41.csv", "p%2Fq"]
    committer_files = {"_SUCCESS": "", "_temporary/0/part": "x\nunfinished\n"}
    objects = CsvObjects(
        spark, land({**dict.fromkeys(keys, "x\n1\n"), **committer_files, "empty": ""})
    )
    assert_rows(objects.record_counts(), [*((key, 1) for key in keys), ("empty", 0)])
    assert_rows(load_object(spark, str(tmp_path), "bucket", "_late.csv"), [("1",)])


def test_reads_small_objects_without_shuffle_or_python_udf(spark, land):
    plan = get_physical_plan(
        CsvObjects(spark, land({"a": "x\n1\n"})).table(["x"], with_origin=True)
    )
    assert not any(operator in plan for operator in ("Exchange", "Arrow", "Python"))


def test_uniform_reader_rejects_mismatched_headers(spark, land):
    bucket = land({"one/a": 'x;y\r\n007;"a;""b"""\r\n', "two/b": "y;x\n1;2\n"})
    assert_rows(read_uniform_csv(spark, [f"{bucket}/one"], ";"), [("007", 'a;"b"')])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_uniform_csv(spark, [bucket], ";").collect()
