import csv
import gzip
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallydock import storage
from tallydock.formats import FILE_FORMATS
from tallydock.sinks import files
from tallydock.sinks.files import write_csv, write_files
from tallydock.sources.csv import read_csv
from tallydock.sources.files import read_csv_export, read_files
from tests.awkward import EDGE_CASE_STRINGS
from tests.compare import assert_rows, assert_same

PAIR_SCHEMA = "a string, b string"
VALUES = st.none() | st.text(' ,;"\\\r\n\t#a\x00\ufeff') | st.text()


def read_csv_parts(folder):
    for path in folder.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file, strict=True))


@pytest.mark.parametrize("crlf", [False, True])
@given(rows=st.lists(st.tuples(VALUES, VALUES), min_size=60))
@example(rows=[(text, text) for text in EDGE_CASE_STRINGS])
def test_csv_values_round_trip_with_each_reader(spark, frame, tmp_path, crlf, rows):
    folder = tmp_path / storage.unique_name()
    write_csv(frame(rows, PAIR_SCHEMA), str(folder), crlf=crlf)
    parts = list(read_csv_parts(folder))
    assert all(records[0] == ["a", "b"] for records in parts)
    data_rows = [record for records in parts for record in records[1:]]
    assert_same(data_rows, [(a or "", b or "") for a, b in rows])
    assert_rows(read_csv(spark, str(folder)), [(a or None, b or None) for a, b in rows])
    if not crlf:
        assert_rows(
            read_csv_export(spark, str(folder), PAIR_SCHEMA, keep_empty=True), rows
        )


@pytest.mark.parametrize("crlf", [False, True])
def test_large_output_is_split_into_files_with_headers(
    spark, tmp_path, monkeypatch, crlf
):
    monkeypatch.setattr(files, "MAX_CSV_RECORDS", 3)
    write_csv(spark.range(0, 14, numPartitions=2), str(tmp_path), crlf=crlf)
    assert sorted(
        (len(records), *records[0]) for records in read_csv_parts(tmp_path)
    ) == ([(2, "id")] * 2 + [(4, "id")] * 4)
    assert all(
        (b"\r\n" in path.read_bytes()) == crlf for path in tmp_path.glob("part-*")
    )


@pytest.mark.parametrize("crlf", [False, True])
def test_single_column_null_is_not_dropped_as_blank_line(spark, frame, tmp_path, crlf):
    write_csv(frame([("x",), (None,)], "a string"), str(tmp_path), crlf=crlf)
    assert_rows(read_csv(spark, str(tmp_path)), [("x",), (None,)])


def test_keep_empty_rejects_single_column_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="single column"):
        read_csv_export(spark, str(tmp_path), "a string", keep_empty=True)


def test_null_marker_distinguishes_null_from_empty_in_single_column(
    spark, frame, tmp_path
):
    rows = [("",), (None,)]
    write_files(frame(rows, "a string"), str(tmp_path), "csv", nullValue="<null>")
    assert_rows(
        read_files(spark, str(tmp_path), "csv", "a string", nullValue="<null>"), rows
    )


def test_write_preserves_existing_files_in_folder(frame, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    write_csv(frame([("1", "2")], PAIR_SCHEMA), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_partition_values_and_microseconds_round_trip_in_each_format(
    spark, frame, tmp_path, file_format
):
    schema = "day string, hour string, at timestamp_ntz, n bigint"
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    keys = [("2024/02/13", "07"), ("2024/02/13", "7"), ("007", "12:00"), (None, None)]
    rows = [(*key, dst_gap_timestamp, -1) for key in keys]
    write_files(frame(rows, schema), str(tmp_path), file_format, ["day", "hour"])
    assert_rows(read_files(spark, str(tmp_path), file_format, schema), rows)
    assert len(list(tmp_path.glob("day=*/hour=*/part-*"))) == len(keys)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compressed_text_round_trips_and_limits_records_per_file(
    spark, frame, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(files, "MAX_GZIP_RECORDS", 100 * len(EDGE_CASE_STRINGS))
    rows = [(text or None, "x") for text in EDGE_CASE_STRINGS] * 300
    write_files(
        frame(rows, PAIR_SCHEMA).coalesce(1),
        str(tmp_path),
        file_format,
        compress_text=True,
    )
    compressed_parts = [path.read_bytes() for path in tmp_path.glob("part-*")]
    assert len(compressed_parts) == 3
    assert all(
        4 * len(content) < len(gzip.decompress(content)) for content in compressed_parts
    )
    assert_rows(read_files(spark, str(tmp_path), file_format, PAIR_SCHEMA), rows)


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_files(spark.range(1), str(tmp_path), "xls")


def test_partitioned_write_does_not_modify_session_conf(spark, frame, tmp_path):
    original_conf = spark.conf.getAll
    writer = files.build_file_writer(frame([("x", "y")], PAIR_SCHEMA), "parquet", ["b"])
    assert spark.conf.getAll == original_conf
    writer.save(str(tmp_path / "out"))
    assert_rows(
        read_files(spark, str(tmp_path / "out"), "parquet", PAIR_SCHEMA), [("x", "y")]
    )
