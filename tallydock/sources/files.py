"""Read datasets written by `tallydock.sinks.files` using an explicit schema."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydock import storage
from tallydock.formats import format_options
from tallydock.functions.names import quote_identifier


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read a directory with an explicit schema, so partition values such as `007` stay strings.

    A value or CSV header that does not match the schema raises an error.
    """
    reader = spark.read.options(
        **format_options(file_format), mode="FAILFAST", enforceSchema=False
    )
    df = reader.load(storage.escape_glob(path), file_format, schema, **options)
    return df.select(*map(quote_identifier, _as_struct(schema).names))


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str, keep_empty: bool = False
) -> DataFrame:
    """Read exported CSV. Empty strings are read as null unless `keep_empty` is set.

    The files encode null as an empty field and the empty string as `""`.
    """
    if keep_empty and len(_as_struct(schema)) == 1:
        raise ValueError(
            "a single column cannot hold an empty field, so null is written as empty"
        )
    # Spark distinguishes empty strings from nulls only if `nullValue` is set; use a unique sentinel.
    options = {"nullValue": storage.unique_name()} if keep_empty else {}
    return read_files(spark, path, "csv", schema, **options)


def list_existing_partition_dates(
    spark: SparkSession, path: str, key: str, dates: Sequence[datetime.date]
) -> list[datetime.date]:
    """Return the `dates` that have a partition directory in a dataset partitioned by `key`."""
    return [
        date
        for date in dates
        if storage.exists(spark, storage.join(path, f"{key}={date}"))
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    dates: Sequence[datetime.date],
) -> DataFrame:
    """Read `dates` from a Parquet dataset partitioned by `key`, without listing other partitions."""
    partition_dirs = [
        storage.join(path, f"{key}={date}")
        for date in list_existing_partition_dates(spark, path, key, dates)
    ]
    escaped_paths = [
        storage.escape_glob(partition_dir) for partition_dir in partition_dirs
    ]
    reader = spark.read.schema(schema)
    return (reader.option("basePath", path) if escaped_paths else reader).parquet(
        *escaped_paths
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
