"""Jobs for the hourly visit recounts that stores submit as CSV files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallydock.analytics.readings import (
    STORE_HOUR_KEYS,
    failed_fields,
    compute_hourly_totals,
    get_valid_reports,
)
from tallydock.functions.casts import cast_text
from tallydock.operators.csv_checks import with_shape_outcome
from tallydock.operators.latest import get_latest_records
from tallydock.operators.mapping import apply_mapping, with_cast_failures
from tallydock.runs import Job
from tallydock.schemas import TYPED_VISIT_MAPPING, VISIT_COLUMNS, VISIT_MAPPING
from tallydock.sinks.catalog import replace_table
from tallydock.sinks.files import write_csv
from tallydock.sinks.keyed import KeyedTable
from tallydock.sources.catalog import read_table
from tallydock.sources.csv import ORIGIN_COLUMNS, CsvObjects


def unify_recounts(job: Job, prefix: str, output_path: str) -> None:
    """Rewrite the recount files under `prefix` as CSV with one schema, regardless of their headers."""
    with job.run():
        records_df = CsvObjects(job.spark, prefix).table(VISIT_COLUMNS)
        write_csv(apply_mapping(records_df, VISIT_MAPPING), output_path)


def load_recounts_strictly(job: Job, prefix: str, database: str, table: str) -> None:
    """Load records with the expected header and structure; quarantine others as `misshapen_records`."""
    with job.run() as run:
        records_df = CsvObjects(job.spark, prefix).records(VISIT_COLUMNS)
        checked_df = with_shape_outcome(records_df, VISIT_COLUMNS)
        run.set_aside(
            "misshapen_records", checked_df.filter("outcome != 'ok'").drop("named")
        )
        replace_table(
            checked_df.filter("outcome = 'ok'").select(*ORIGIN_COLUMNS, "named.*"),
            database,
            table,
        )


def load_typed_recounts(job: Job, prefix: str, database: str, table: str) -> None:
    """Load records, casting date, hour and count; quarantine failures as `uncastable_records`."""
    with job.run() as run:
        raw_df = CsvObjects(job.spark, prefix).records(VISIT_COLUMNS)
        checked_df = with_cast_failures(
            raw_df.select(*ORIGIN_COLUMNS, "text", "named.*"), TYPED_VISIT_MAPPING
        )
        run.set_aside("uncastable_records", checked_df.filter("size(failures) > 0"))
        typed_df = apply_mapping(
            checked_df.filter("size(failures) = 0"), TYPED_VISIT_MAPPING
        )
        replace_table(typed_df, database, table)


def hourly_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of visits per store and hour.

    Recounts take precedence over counter totals because their `ORIGIN_COLUMNS` are populated.
    """
    schema = (
        "store_code string, visit_day date, hour_no int, visits bigint, origin string, "
        "object_key string, record_no bigint"
    )
    return KeyedTable(spark, location, schema, STORE_HOUR_KEYS, order_by=ORIGIN_COLUMNS)


def store_counter_totals(job: Job, database: str, table: str, location: str) -> None:
    """Upsert hourly counter totals into the totals table without overwriting existing recounts."""
    with job.run():
        totals_df = compute_hourly_totals(read_table(job.spark, database, table))
        hourly_totals_table(job.spark, location).upsert(
            totals_df.withColumn("origin", F.lit("table"))
        )


def merge_recounts(job: Job, prefix: str, location: str) -> None:
    """Upsert the latest valid recount per store and hour; quarantine `invalid_recounts`."""
    with job.run() as run:
        raw_df = CsvObjects(job.spark, prefix).table(VISIT_COLUMNS, with_origin=True)
        visit_count = cast_text(F.col("visit_count"), LongType(), trim=True)
        records_df = raw_df.withColumns(
            {"raw_count": F.col("visit_count"), "visit_count": visit_count}
        )
        checked_df = records_df.withColumn("failed_fields", failed_fields())
        run.set_aside("invalid_recounts", checked_df.filter("failed_fields != ''"))
        valid_df = get_valid_reports(records_df).selectExpr(
            *STORE_HOUR_KEYS, *ORIGIN_COLUMNS, "visit_count AS visits"
        )
        recounts_df = get_latest_records(
            valid_df, STORE_HOUR_KEYS, ORIGIN_COLUMNS
        ).withColumn("origin", F.lit("file"))
        hourly_totals_table(job.spark, location).upsert(recounts_df)
