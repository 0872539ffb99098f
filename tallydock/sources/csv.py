"""Read raw CSV objects, each with its own header, line endings and quoting.

Spark's CSV reader applies one header to all files by position and does not expose a record's
position in its file. This reader matches fields by name using each object's own header, and numbers
the records. All values are read as strings; empty or missing fields are null. Byte order marks and
empty lines outside quotes are ignored.
"""

import logging
from collections.abc import Sequence
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.formats import CSV_QUOTING
from tallydock.functions import csv_text
from tallydock.functions.names import discover_names, disambiguate_names
from tallydock.functions.object_keys import uri_to_object_key
from tallydock.functions.once import with_computed
from tallydock.operators.joins import broadcast_if_small
from tallydock.session import clone_session
from tallydock.sources import large_csv
from tallydock.sources.listing import list_skipped_objects

logger = logging.getLogger(__name__)

ORIGIN_COLUMNS = ("object_key", "record_no")

SMALL_OBJECT_SETTING = "spark.tallydock.csv.smallObjectBytes"
SMALL_OBJECT_BYTES = 8 << 20

_MAX_BROADCAST_HEADERS = 200_000
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


class CsvObjects:
    """A CSV reader for all files at or recursively under `paths`, regardless of extension.

    An object's key is its path relative to `root`, which defaults to `paths` if that is a string.
    Without a header, the columns are named `col0`, `col1` and so on.

    Objects of up to `spark.tallydock.csv.smallObjectBytes` are parsed whole by the task that reads
    them, with no shuffle. Larger and compressed objects are read line by line across multiple
    tasks. Both approaches produce the same result.

    Objects that Spark treats as hidden, such as `_late.csv`, are read from a temporary copy. Set
    `listed` when `paths` are files from Spark's own listing to skip the search for hidden objects.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        separator: str = ",",
        header: bool = True,
        root: str | None = None,
        listed: bool = False,
    ):
        if isinstance(paths, str):
            paths, root = [paths], root or paths
        self._spark = spark
        self._paths = paths
        self._overlooked = list_skipped_objects(spark, [] if listed else paths)
        self._separator = separator
        self._has_header = header
        self._root = root and storage.qualify_path(spark, root)
        self._small_bytes = int(
            spark.conf.get(SMALL_OBJECT_SETTING, str(SMALL_OBJECT_BYTES))
        )

    def table(
        self, columns: Sequence[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Return the records with one string column per name, dropping extra fields.

        Passing `columns` skips the column discovery scan. `with_origin` prepends `object_key` and
        `record_no`.
        """
        records_df = self.records(self.column_names() if columns is None else columns)
        return records_df.select(*(ORIGIN_COLUMNS if with_origin else ()), "named.*")

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return each record with its metadata and parsed fields.

        The output has the `object_key`, the object's `header`, the 1-based `record_no`, the raw
        `text`, the `field_count`, and a `named` struct of the fields that exactly match `columns`.
        """
        header_indices = F.array(*map(_get_header_index, columns))
        named_fields = [
            _get_field(F.col("places")[index]).alias(name)
            for index, name in enumerate(disambiguate_names(columns))
        ]
        records_df = self._numbered(places=header_indices).filter("record_no > 0")
        return self._with_fields(records_df).select(
            *ORIGIN_COLUMNS,
            "header",
            "text",
            F.size("fields").alias("field_count"),
            F.struct(*named_fields).alias("named"),
        )

    def cells(self, *id_columns: str) -> DataFrame:
        """Unpivot the records to one row per record and header column.

        The output has the origin columns, `id_columns`, `column_name` and `value`. Each header also
        produces rows with `record_no` 0 and null values, so that every column is represented.
        """
        data_text = F.when(F.col("record_no") > 0, F.col("text"))
        records_df = self._numbered().withColumn("text", data_text)
        id_fields = [
            _get_field(_get_header_index(name)).alias(name) for name in id_columns
        ]
        return (
            self._with_fields(records_df)
            .select(*ORIGIN_COLUMNS, *id_fields, "fields", "header")
            .select("*", F.posexplode("header").alias("position", "column_name"))
            .withColumn("value", _get_field(F.col("position")))
            .drop("fields", "header", "position")
        )

    def headers(self, with_path: bool = False) -> DataFrame:
        """Return one row per object with its `object_key`, `header` names and, optionally, `path`.

        Large objects are read only to the end of their first record.
        """
        objects_df = self._small_objects.select("file_path", "first_record")
        if self._has_large:
            objects_df = objects_df.union(
                self._large_objects.select("file_path", "first_record")
            )
        path_columns = (
            [uri_to_object_key(F.col("file_path"), None).alias("path")]
            if with_path
            else []
        )
        return objects_df.select(self._key(), self._header(), *path_columns)

    def column_names(self, first: Sequence[str] = ()) -> list[str]:
        """Return the names in `first`, followed by the other distinct names across all headers."""
        return list(
            dict.fromkeys([*first, *discover_names(self.headers(), F.col("header"))])
        )

    def record_counts(self) -> DataFrame:
        """Return the `record_count` for each `object_key`, excluding the header."""
        raw_count = F.size(csv_text.split_records(F.col("content"), self._separator))
        counts_df = self._small_objects.select(
            "file_path", raw_count.cast("long").alias("records")
        )
        if self._has_large:
            large_counts_df = self._large_files.join(
                self._splits.counts(), "object_no", "left"
            )
            counts_df = counts_df.union(large_counts_df.select("file_path", "records"))
        record_count = F.greatest(F.col("records") - int(self._has_header), F.lit(0))
        return counts_df.select(self._key(), record_count.alias("record_count"))

    @cached_property
    def _copies(self) -> dict[str, str]:
        """Copy hidden objects to paths visible to Spark and map each copy to its source path."""
        if not self._overlooked.hidden:
            return {}
        scratch_dir = storage.qualify_path(
            self._spark, storage.create_scratch_folder(self._spark)
        )
        copies = {}
        for index, source_path in enumerate(self._overlooked.hidden):
            copy_path = storage.join(
                scratch_dir, f"{index}{quote(PurePosixPath(source_path).suffix)}"
            )
            storage.copy(self._spark, source_path, copy_path)
            copies[copy_path] = source_path
        return copies

    def _scan(
        self,
        small: bool,
        file_format: str = "text",
        spark: SparkSession | None = None,
        **options,
    ) -> DataFrame:
        paths = [storage.escape_glob(path) for path in (*self._paths, *self._copies)]
        reader = (spark or self._spark).read
        df = reader.load(paths, file_format, recursiveFileLookup=True, **options)
        # Spark pushes this filter down to the file listing, so no file is opened by both scans.
        within_size_limit = F.col("_metadata.file_size") <= self._small_bytes
        is_small = within_size_limit & ~F.col("_metadata.file_name").rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        return df.filter(is_small if small else ~is_small)

    @cached_property
    def _small_objects(self) -> DataFrame:
        content = csv_text.strip_byte_order_mark(F.col("value")).alias("content")
        objects_df = self._scan(small=True, wholetext=True).select(
            "_metadata.file_path", content
        )
        if self._overlooked.empty:
            empty_files = pa.table(
                {"file_path": list(map(quote, self._overlooked.empty))}
            )
            objects_df = objects_df.union(
                self._spark.createDataFrame(empty_files).select("*", F.lit(""))
            )
        first_record = csv_text.first_record(F.col("content"), self._separator)
        return objects_df.withColumn("first_record", first_record)

    @cached_property
    def _large_files(self) -> DataFrame:
        files_df = self._scan(small=False, file_format="binaryFile").select(
            "_metadata.file_path"
        )
        return files_df.select("file_path", large_csv.get_object_id("file_path"))

    @cached_property
    def _has_large(self) -> bool:
        return not self._large_files.isEmpty()

    @cached_property
    def _large_objects(self) -> DataFrame:
        unsplit_session = clone_session(self._spark, large_csv.ONE_TASK_PER_OBJECT)
        lines_df = self._scan(small=False, spark=unsplit_session, lineSep="\n")
        first_records_df = large_csv.read_first_records(
            self._spark, lines_df, self._separator
        )
        return self._large_files.join(first_records_df, "file_path", "left")

    @cached_property
    def _splits(self) -> large_csv.SplitCsvReader:
        return large_csv.SplitCsvReader(
            self._scan(small=False, lineSep="\n"), self._separator
        )

    def _key(self) -> Column:
        path = uri_to_object_key(F.col("file_path"), None)
        source_uris = [
            F.when(path == copy, quote(source)) for copy, source in self._copies.items()
        ]
        return uri_to_object_key(
            F.coalesce(*source_uris, "file_path"), self._root
        ).alias("object_key")

    def _header(self) -> Column:
        names = csv_text.split_fields(F.col("first_record"), self._separator)
        if not self._has_header:
            names = F.transform(
                names, lambda _, position: F.concat(F.lit("col"), position)
            )
        return F.coalesce(names, F.array()).alias("header")

    def _numbered(self, **object_columns: Column) -> DataFrame:
        """Return each record's `text` and `record_no`, plus columns computed once per object."""

        def select_with_metadata(objects_df: DataFrame, column_name: str) -> DataFrame:
            return objects_df.select(
                self._key(), self._header(), column_name
            ).withColumns(object_columns)

        exploded_records = F.posexplode(
            csv_text.split_records(F.col("content"), self._separator)
        )
        small_objects_df = select_with_metadata(self._small_objects, "content")
        records_df = small_objects_df.select(
            "*", exploded_records.alias("position", "text")
        ).drop("content")
        if self._has_large:
            large_objects_df = broadcast_if_small(
                select_with_metadata(self._large_objects, "object_no"),
                _MAX_BROADCAST_HEADERS,
            )
            large_records_df = self._splits.records().join(
                large_objects_df, "object_no"
            )
            records_df = records_df.unionByName(large_records_df.drop("object_no"))
        record_no = F.col("position").cast("long") + int(not self._has_header)
        return records_df.withColumn("record_no", record_no).drop("position")

    def _with_fields(self, df: DataFrame) -> DataFrame:
        return with_computed(
            df, "fields", csv_text.split_fields(F.col("text"), self._separator)
        )


def _get_header_index(name: str) -> Column:
    return F.array_position("header", name).cast("int") - 1


def _get_field(position: Column) -> Column:
    # Keep this expression small so that the generated code for wide schemas can still be compiled.
    return F.nullif(F.get("fields", position), F.lit(""))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str = ",",
    header: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV objects, prefixes or both into a single DataFrame of string columns."""
    return CsvObjects(spark, paths, separator, header).table(columns)


def read_uniform_csv(
    spark: SparkSession, paths: Sequence[str], separator: str = ",", header: bool = True
) -> DataFrame:
    """Read moderately sized files with identical headers using Spark's built-in CSV reader.

    This is about three times as fast as `read_csv`. A mismatched header raises an error.
    """
    reader = spark.read.options(
        **CSV_QUOTING, enforceSchema=False, recursiveFileLookup=True
    )
    escaped_paths = [storage.escape_glob(path) for path in paths]
    return reader.csv(escaped_paths, sep=separator, header=header)


def load_object(
    spark: SparkSession,
    storage_root: str,
    bucket: str,
    key: str,
    columns: Sequence[str] | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Load the comma-separated object, or directory of objects, at `key` in `bucket`.

    `storage_root` is the prefix before the bucket name: a scheme such as `s3a://`, or a directory.
    With `missing_ok`, log a warning and return an empty DataFrame if the object does not exist.
    """
    path = storage.join(storage_root, bucket, key)
    if missing_ok and not storage.exists(spark, path):
        logger.warning("%s has not landed, so it gives no rows", path)
        return read_csv(spark, [], columns=columns)
    return read_csv(spark, [path], columns=columns)
