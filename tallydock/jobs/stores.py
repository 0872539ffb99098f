"""Jobs for the store master table and incoming store CSV files."""

from pyspark.sql import DataFrame

from tallydock import storage
from tallydock.analytics.stores import (
    upsert_stores,
    get_latest_store_entries,
    build_store_summary,
)
from tallydock.functions.partition_values import sanitize_partition_values
from tallydock.jobs.items import decode_valid_items
from tallydock.operators.rows import PREVIEW_ROWS, preview
from tallydock.operators.sampling import stratified_sample
from tallydock.runs import Job
from tallydock.schemas import STORE_COLUMNS
from tallydock.sinks.catalog import append_table, replace_table
from tallydock.sources.catalog import read_table, table_exists
from tallydock.sources.csv import ORIGIN_COLUMNS, CsvObjects
from tallydock.sources.items import scan_items

STORE_PARTITIONS = ("area", "store_type")


def preview_stores(
    job: Job, prefix: str, num_rows: int = PREVIEW_ROWS, separator: str = ","
) -> DataFrame:
    """Print and return the first store records under `prefix`, by object key and record number."""
    with job.run():
        records_df = CsvObjects(job.spark, prefix, separator).table(
            STORE_COLUMNS, with_origin=True
        )
        return preview(
            records_df.orderBy(*ORIGIN_COLUMNS).drop(*ORIGIN_COLUMNS), num_rows
        )


def load_stores(
    job: Job,
    prefix: str,
    database: str,
    table: str,
    file_format: str = "parquet",
    separator: str = ",",
) -> None:
    """Append store records, with all their columns, to a table partitioned by area and store type."""
    with job.run():
        csv_objects = CsvObjects(job.spark, prefix, separator)
        column_names = csv_objects.column_names(first=STORE_COLUMNS)
        records_df = sanitize_partition_values(
            csv_objects.table(column_names), STORE_PARTITIONS
        )
        append_table(records_df, database, table, STORE_PARTITIONS, file_format)


def merge_stores(
    job: Job, prefix: str, database: str, master_table: str, merged_table: str
) -> None:
    """Upsert incoming store files into a table with one row per store and report outcome counts.

    The first run initializes the table from the master table. Rows without a store code are
    quarantined as `entries_without_code` (master) and `records_without_code` (incoming).
    """
    with job.run() as run:
        if table_exists(job.spark, database, merged_table):
            stores_df = read_table(job.spark, database, merged_table)
        else:
            master_df = read_table(job.spark, database, master_table)
            run.set_aside(
                "entries_without_code",
                master_df.filter("coalesce(store_code, '') = ''"),
            )
            stores_df = get_latest_store_entries(master_df, *STORE_COLUMNS[1:])
        incoming_df = CsvObjects(job.spark, prefix).table(
            STORE_COLUMNS, with_origin=True
        )
        run.set_aside("records_without_code", incoming_df.filter("store_code IS NULL"))
        replace_table(upsert_stores(stores_df, incoming_df), database, merged_table)
        outcome_counts_df = (
            read_table(job.spark, database, merged_table).groupBy("outcome").count()
        )
        run.report(**dict(outcome_counts_df.collect()))


def summarise_stores(
    job: Job,
    prefix: str,
    database: str,
    visits_table: str,
    items_table: str,
    summary_table: str,
) -> None:
    """Write one summary row per store from its incoming files, visits and key-value items.

    Malformed items are quarantined as `skipped_items`.
    """
    with job.run() as run:
        incoming_df = CsvObjects(job.spark, prefix).table(
            STORE_COLUMNS, with_origin=True
        )
        reports_df = read_table(job.spark, database, visits_table)
        items_df = decode_valid_items(run, scan_items(job.spark, database, items_table))
        replace_table(
            build_store_summary(incoming_df, reports_df, items_df),
            database,
            summary_table,
        )


def sample_stores(
    job: Job,
    database: str,
    stores_table: str,
    visits_table: str,
    sample_database: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Copy all master and visit rows for a reproducible sample of stores, stratified by store type.

    Table names are preserved, so jobs can run against `sample_database` without modification.
    """
    if sample_database.lower() == database.lower():
        raise ValueError("the sample needs a database of its own")
    with job.run():
        stores_df = get_latest_store_entries(
            read_table(job.spark, database, stores_table), "store_type"
        )
        sampled_stores_df = stratified_sample(
            stores_df, "store_code", "store_type", fraction, seed
        )
        store_codes_df = storage.truncate_lineage(
            sampled_stores_df.select("store_code")
        )
        for table in (stores_table, visits_table):
            source_df = read_table(job.spark, database, table)
            sampled_df = source_df.join(
                store_codes_df, "store_code", "left_semi"
            ).select(*source_df.columns)
            replace_table(sampled_df, sample_database, table)
