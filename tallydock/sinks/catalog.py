"""Write catalog tables and keep their schemas and partitions up to date.

Tables are external and are stored in their database's directory unless a location is given.
Overwrites write to a new directory and then update the location in the catalog. Readers never see
a partial write, an interrupted job leaves the previous data in place, and previous versions remain
until retention deletes them.
"""

import logging
from collections.abc import Mapping, Sequence
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock import storage
from tallydock.commits import Commit, CommitLog
from tallydock.functions.names import column, quote_identifier
from tallydock.functions.partition_values import NULL_PARTITION
from tallydock.session import session_settings
from tallydock.sinks.files import build_file_writer, get_writer_options
from tallydock.sources.catalog import catalog_name, get_table_details, table_exists

logger = logging.getLogger(__name__)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = f"LOCATION {_format_string_literal(location)}" if location else ""
    _execute_sql(
        spark,
        f"CREATE DATABASE IF NOT EXISTS {catalog_name(database)} {location_clause}",
    )


def get_default_table_path(spark: SparkSession, database: str, table: str) -> str:
    """Return the table's default path under the database location."""
    return storage.join(
        spark.catalog.getDatabase(catalog_name(database)).locationUri, table
    )


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType | str,
    location: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an external table. Existing files at its location become part of the table."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table_name = catalog_name(database, table)
    location = storage.qualify_path(
        spark, location or get_default_table_path(spark, database, table)
    )
    location_exists = storage.exists(spark, location)
    if not location_exists:
        storage.make_folder(spark, location)
    clauses = [
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING {file_format}"
    ]
    if options := get_writer_options(file_format, len(schema) - len(partition_by)):
        clauses.append(f"OPTIONS ({_format_properties(options)})")
    if partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        )
    if properties:
        clauses.append(f"TBLPROPERTIES ({_format_properties(properties)})")
    _execute_sql(
        spark, " ".join([*clauses, f"LOCATION {_format_string_literal(location)}"])
    )
    logger.info("%s.%s lies in %s", database, table, location)
    if partition_by and location_exists:
        spark.catalog.recoverPartitions(table_name)


def register_files(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    paths: Sequence[str],
    file_format: str,
    options: Mapping[str, str],
) -> None:
    """Register the files at the fully qualified `paths` as a read-only table, in place."""
    table_name = catalog_name(database, table)
    base_dir = commonprefix(paths).rpartition("/")[0]
    # Escape twice: Hadoop unescapes once during brace expansion and again during glob matching.
    escaped_paths = (storage.escape_glob(path[len(base_dir) :]) for path in paths)
    patterns = (storage.escape_glob(path).replace(",", "\\,") for path in escaped_paths)
    location = _format_string_literal(
        f"{storage.escape_glob(base_dir)}{{{','.join(patterns)}}}"
    )
    if table_exists(spark, database, table):
        _execute_sql(spark, f"ALTER TABLE {table_name} SET LOCATION {location}")
    else:
        table_definition = f"({schema.toDDL()}) USING {file_format} OPTIONS ({_format_properties(options)})"
        _execute_sql(
            spark, f"CREATE TABLE {table_name} {table_definition} LOCATION {location}"
        )


def append_table(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    location: str | None = None,
) -> None:
    """Append `df`, creating the table or adding new columns and partitions as needed.

    Columns are matched by name, and those missing from `df` are filled with nulls. Raises an error
    if a column type, the file format or the partition keys differ from the existing table.
    """
    spark = df.sparkSession
    table_name = catalog_name(database, table)
    if table_exists(spark, database, table):
        _check_layout(spark, table_name, file_format, partition_by)
        df = _evolve_and_align_schema(df, table_name)
    else:
        create_table(
            spark, database, table, df.schema, location, file_format, partition_by
        )
    build_file_writer(df, file_format, partition_by).saveAsTable(table_name)
    spark.catalog.refreshTable(table_name)


def add_partitions(
    spark: SparkSession, database: str, table: str, key: str, values: Sequence[object]
) -> None:
    """Register a partition for each of the given values of `key`, skipping existing ones."""
    if specs := " ".join(_format_partition_spec(key, value) for value in values):
        _execute_sql(
            spark,
            f"ALTER TABLE {catalog_name(database, table)} ADD IF NOT EXISTS {specs}",
        )


def replace_table(
    df: DataFrame, database: str, table: str, location: str | None = None
) -> None:
    """Overwrite an unpartitioned Parquet table with `df`, which may read from the same table."""
    spark = df.sparkSession
    table_name = catalog_name(database, table)
    commit_log = CommitLog(
        spark, location or _get_versions_path(spark, database, table)
    )
    if table_exists(spark, database, table):
        _check_layout(spark, table_name, "parquet", [])
        version_path = storage.qualify_path(
            spark, commit_log.append(_evolve_and_align_schema(df, table_name)).folder
        )
        _execute_sql(
            spark,
            f"ALTER TABLE {table_name} SET LOCATION {_format_string_literal(version_path)}",
        )
        logger.info("%s.%s now lies in %s", database, table, version_path)
    else:
        create_table(spark, database, table, df.schema, commit_log.append(df).folder)


def replace_partitions(
    df: DataFrame, database: str, table: str, key: str, location: str | None = None
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in `df`.

    The overwrite is not atomic across partitions. If the job is interrupted partway, rerun it.
    """
    spark = df.sparkSession
    table_name = catalog_name(database, table)
    versions_path = storage.qualify_path(
        spark, location or _get_versions_path(spark, database, table)
    )
    commit_log = CommitLog(spark, versions_path)
    if table_exists(spark, database, table):
        _check_layout(spark, table_name, "parquet", [key])
        df = _evolve_and_align_schema(df, table_name)
    else:
        create_table(spark, database, table, df.schema, partition_by=[key])
        # Recover previously committed partitions from storage when the catalog starts empty.
        _set_partition_locations(spark, table_name, key, commit_log.commits())
    writer = build_file_writer(df, "parquet", [key])
    commit = commit_log.write(lambda attempt: writer.save(attempt.folder))
    _set_partition_locations(spark, table_name, key, [commit])


def _get_versions_path(spark: SparkSession, database: str, table: str) -> str:
    return get_default_table_path(spark, database, table) + ".versions"


def _set_partition_locations(
    spark: SparkSession, table_name: str, key: str, commits: list[Commit]
) -> None:
    partition_paths = {
        partition: storage.join(commit.folder, partition)
        for commit in commits
        for partition in storage.list_names(spark, commit.folder)
        if "=" in partition
    }
    if not partition_paths:
        return
    existing_partitions = {
        row[0] for row in _execute_sql(spark, f"SHOW PARTITIONS {table_name}").collect()
    }
    add_clauses = []
    for partition, path in partition_paths.items():
        value = unquote(partition.partition("=")[2])
        spec = _format_partition_spec(key, None if value == NULL_PARTITION else value)
        if partition in existing_partitions:
            _execute_sql(
                spark,
                f"ALTER TABLE {table_name} {spec} SET LOCATION {_format_string_literal(path)}",
            )
        else:
            add_clauses.append(f"{spec} LOCATION {_format_string_literal(path)}")
    if add_clauses:
        _execute_sql(spark, f"ALTER TABLE {table_name} ADD {' '.join(add_clauses)}")


def _check_layout(
    spark: SparkSession, table_name: str, file_format: str, partition_by: Sequence[str]
) -> None:
    details = get_table_details(spark, table_name)
    table_format = details["provider"].lower()
    partition_keys = details.get("partition_columns", [])
    if (table_format, partition_keys) != (file_format, list(partition_by)):
        raise ValueError(
            f"{table_name} is a {table_format} table with the partition keys {partition_keys}"
        )


def _evolve_and_align_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Add any new columns in `df` to the table and return `df` aligned to the table schema."""
    spark = df.sparkSession
    target_fields = {
        field.name.lower(): field
        for field in spark.table(table_name).schema.toNullable()
    }
    source_fields = {field.name.lower(): field for field in df.schema.toNullable()}
    for name in target_fields.keys() & source_fields.keys():
        if target_fields[name].dataType != source_fields[name].dataType:
            raise TypeError(
                f"{table_name} has {target_fields[name].simpleString()}, not {source_fields[name].simpleString()}"
            )
    new_fields = [
        field for name, field in source_fields.items() if name not in target_fields
    ]
    if new_fields:
        _execute_sql(
            spark,
            f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_fields).toDDL()})",
        )
    aligned_columns = [
        (
            column(field.name)
            if name in source_fields
            else F.lit(None).cast(field.dataType)
        ).alias(field.name)
        for name, field in target_fields.items()
    ]
    return df.select(*aligned_columns, *(column(field.name) for field in new_fields))


def _execute_sql(spark: SparkSession, statement: str) -> DataFrame:
    # Column names and partition values come from the data, so `${...}` must not be substituted.
    settings = {"spark.sql.variable.substitute": "false"} if "${" in statement else {}
    with session_settings(spark, settings):
        return spark.sql(statement)


def _format_partition_spec(key: str, value: object) -> str:
    return f"PARTITION ({quote_identifier(key)} = {'NULL' if value is None else _format_string_literal(str(value))})"


def _format_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_format_string_literal(key)} = {_format_string_literal(value)}"
        for key, value in values.items()
    )
