"""Jobs for user records and their CSV file drops."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallydock import storage
from tallydock.analytics.users import get_current_users, compute_user_history
from tallydock.commits import CommitLog
from tallydock.functions.casts import cast_text
from tallydock.functions.items import encode_item
from tallydock.operators.reconcile import count_row_occurrences
from tallydock.operators.rows import empty_as_null, json_to_rows, rows_to_json
from tallydock.runs import Job, VerificationError
from tallydock.schemas import HASH_KEY, USER_COLUMNS, USER_RECORDS
from tallydock.sinks.catalog import replace_partitions, replace_table
from tallydock.sinks.files import write_csv, write_lines
from tallydock.sinks.keyed import KeyedTable
from tallydock.sources.catalog import read_table
from tallydock.sources.csv import ORIGIN_COLUMNS, CsvObjects, load_object
from tallydock.streaming.feeds import OBJECTS_PER_BATCH, for_new_objects

_DROP_FOLDER = r"^user/([0-9]{4}/[0-9]{2}/[0-9]{2})/"
_USER_WITH_ORIGIN_SCHEMA = f"{USER_RECORDS}, object_key string, record_no bigint"


def publish_users(
    job: Job,
    database: str,
    table: str,
    storage_root: str,
    bucket: str,
    drop_date: datetime.date,
) -> DataFrame:
    """Publish users as CSV under `user/yyyy/MM/dd/` and verify that they round-trip unchanged.

    Each run writes to its own subdirectory and reports its `key`. Loaded records are also
    round-tripped through JSON. Returns each distinct record with its `source_rows` and
    `loaded_rows` counts, and raises `VerificationError` on any mismatch.
    """
    with job.run() as run:
        users_df = read_table(job.spark, database, table).select(*USER_COLUMNS)
        key = f"user/{drop_date:%Y/%m/%d}/{job.name}-{storage.unique_name()}"
        write_csv(users_df, storage.join(storage_root, bucket, key), crlf=True)

        loaded_df = load_object(job.spark, storage_root, bucket, key, USER_COLUMNS)
        parsed_df = json_to_rows(
            rows_to_json(loaded_df), "json_text", USER_COLUMNS
        ).select(*USER_COLUMNS)
        comparison_df = storage.truncate_lineage(
            count_row_occurrences(empty_as_null(users_df), parsed_df)
        )
        metrics = comparison_df.selectExpr(
            "coalesce(sum(source_rows), 0) AS source_total",
            "coalesce(sum(loaded_rows), 0) AS loaded_total",
            "count_if(source_rows != loaded_rows) AS differing_records",
        ).first()
        run.report(key=key, **metrics.asDict())
        if (
            metrics["source_total"] != metrics["loaded_total"]
            or metrics["differing_records"]
        ):
            raise VerificationError(
                f"{key} does not load back as written: {metrics.asDict()}"
            )
        return comparison_df


def compact_drops(job: Job, bucket_root: str, database: str, table: str) -> None:
    """Compact a bucket's small CSV files into a Parquet table partitioned by `drop_date`.

    The date is parsed from the `user/yyyy/MM/dd/` prefix, or is null if parsing fails. Reruns
    overwrite each date's partition.
    """
    with job.run():
        records_df = CsvObjects(job.spark, bucket_root).table(
            USER_COLUMNS, with_origin=True
        )
        folder_date = F.translate(
            F.regexp_extract("object_key", _DROP_FOLDER, 1), "/", "-"
        )
        dated_df = records_df.select(
            cast_text(folder_date, DateType()).alias("drop_date"), *USER_COLUMNS
        )
        replace_partitions(dated_df, database, table, "drop_date")


def user_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the user table maintained by `merge_user_drops`, with origin and `record_count` columns."""
    path = storage.join(location, "users")
    schema = f"{_USER_WITH_ORIGIN_SCHEMA}, record_count bigint"
    return KeyedTable(
        spark, path, schema, ["id"], order_by=ORIGIN_COLUMNS, sums=["record_count"]
    )


def records_without_id(spark: SparkSession, location: str) -> DataFrame:
    """Read the records that `merge_user_drops` quarantined for a missing `id`."""
    return _missing_id_log(spark, location).read(_USER_WITH_ORIGIN_SCHEMA)


def merge_user_drops(
    job: Job, prefix: str, location: str, objects_per_batch: int = OBJECTS_PER_BATCH
) -> None:
    """Incrementally upsert unprocessed CSV objects into the table of current users.

    Processed objects are tracked alongside the table, so no job can count an object twice.
    """
    target_table = user_table(job.spark, location)
    quarantine_log = _missing_id_log(job.spark, location)

    def upsert_batch(csv_objects: CsvObjects, batch_label: str) -> None:
        records_df = csv_objects.table(USER_COLUMNS, with_origin=True)
        quarantine_log.append(records_df.filter("id IS NULL"), batch_label)
        target_table.upsert(get_current_users(records_df), batch_label)

    with job.run():
        checkpoint_path = storage.join(location, "merged_objects")
        for_new_objects(
            job.spark, prefix, checkpoint_path, upsert_batch, objects_per_batch
        )


def build_user_history(job: Job, prefix: str, database: str, table: str) -> None:
    """Write each user's version history, built from the files under `prefix`, to a catalog table."""
    with job.run():
        records_df = CsvObjects(job.spark, prefix).table(USER_COLUMNS, with_origin=True)
        replace_table(compute_user_history(records_df), database, table)


def convert_users_to_items(job: Job, prefix: str, output_path: str) -> None:
    """Write each user's latest record as a type-tagged item; quarantine `records_without_id`."""
    with job.run() as run:
        records_df = CsvObjects(job.spark, prefix).table(USER_COLUMNS, with_origin=True)
        run.set_aside("records_without_id", records_df.filter("id IS NULL"))
        attributes = {
            HASH_KEY: F.col("id"),
            "name": F.col("name"),
            "address": F.col("address"),
        }
        write_lines(
            get_current_users(records_df).select(encode_item(attributes)), output_path
        )


def _missing_id_log(spark: SparkSession, location: str) -> CommitLog:
    return CommitLog(spark, storage.join(location, "without_id"))
