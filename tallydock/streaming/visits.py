"""Streaming jobs for visit reports.

Reports can arrive days late and be resent at any time, so these jobs use no watermark, which would
drop rows. Long-lived state is kept in date-partitioned tables instead of the state store, and each
batch reads only the partitions it affects. Comparing a batch with the stored data produces nearly
one group per report, so the comparison runs in small tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.analytics.readings import (
    COUNTER_HOUR_KEYS,
    DEDUP_ORDER_COLUMNS,
    STORE_DAY_KEYS,
    is_valid,
    get_valid_reports,
)
from tallydock.analytics.stores import with_store_details
from tallydock.functions.calendar import distinct_days
from tallydock.operators.joins import BROADCAST_ROWS, get_distinct_keys, matching
from tallydock.operators.mapping import apply_mapping
from tallydock.operators.reconcile import new_rows
from tallydock.runs import Job
from tallydock.schemas import VISIT_COUNTS, VISIT_MAPPING
from tallydock.session import (
    SKEW_JOIN_SETTINGS,
    scale_shuffle_partitions,
    get_small_task_settings,
)
from tallydock.sinks.catalog import add_partitions, append_table, create_table
from tallydock.sinks.files import write_files, get_writer_options
from tallydock.sinks.keyed import KeyedTable
from tallydock.sources.catalog import catalog_name, read_table, table_exists
from tallydock.sources.files import read_partitions, list_existing_partition_dates
from tallydock.streaming.feeds import Feed, build_file_sink_writer, for_each_batch

LATE_AFTER_SECONDS = 86_400


def stream_to_csv(job: Job, feed: Feed, output: str) -> None:
    """Map incoming reports to the five export columns and append them to a CSV folder exactly once.

    Committed files are listed in the folder's `_spark_metadata` log, which Spark readers respect.
    """
    with job.run():
        mapped_df = apply_mapping(feed.read(job.spark, VISIT_COUNTS), VISIT_MAPPING)
        writer = build_file_sink_writer(
            mapped_df, job.checkpoint("export"), output, feed.every
        )
        writer.start(
            output, "csv", **get_writer_options("csv", len(VISIT_MAPPING))
        ).awaitTermination()


def stream_distinct(job: Job, feed: Feed, database: str, table: str) -> None:
    """Append deduplicated reports to a catalog table, regardless of how late duplicates arrive.

    Duplicates have the same `received_at`, so the table is partitioned by `received_day`. Retries
    are idempotent because rows already in the table are skipped.
    """

    def append_new_reports(batch_df: DataFrame, _batch_label: str) -> None:
        incoming_df = batch_df.withColumn("received_day", F.to_date("received_at"))
        # Every scan of a batch reads all its columns, so get the timestamps and days in one pass.
        with scale_shuffle_partitions(incoming_df):
            timestamps_df = get_distinct_keys(incoming_df, ["received_at"])
        days = distinct_days(timestamps_df.select(F.to_date("received_at")))
        # An interrupted attempt may have written files without registering their partition.
        add_partitions(batch_df.sparkSession, database, table, "received_day", days)
        existing_df = read_table(
            batch_df.sparkSession, database, table, F.col("received_day").isin(days)
        )
        with scale_shuffle_partitions(incoming_df, existing_df):
            matched_df = matching(
                existing_df, incoming_df, ["received_at"], wanted=timestamps_df
            )
            append_table(
                new_rows(incoming_df, matched_df), database, table, ["received_day"]
            )

    with job.run():
        if not table_exists(job.spark, database, table):
            schema = f"{VISIT_COUNTS}, received_day date"
            create_table(
                job.spark, database, table, schema, partition_by=["received_day"]
            )
        reports = feed.read(job.spark, VISIT_COUNTS)
        checkpoint = job.checkpoint("distinct")
        settings = get_small_task_settings(job.spark)
        for_each_batch(
            reports, checkpoint, append_new_reports, feed.every, settings=settings
        )
        job.spark.catalog.refreshTable(catalog_name(database, table))


def get_daily_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table maintained by `stream_daily_totals`."""
    schema = "store_code string, visit_day date, area string, visits bigint, reading_count bigint"
    folder = storage.join(location, "totals")
    return KeyedTable(
        spark, folder, schema, STORE_DAY_KEYS, sums=["visits", "reading_count"]
    )


def stream_daily_totals(
    job: Job, feed: Feed, database: str, stores_table: str, location: str
) -> None:
    """Incrementally update daily visit totals per store; corrections replace earlier counts.

    Each batch looks up the previous readings for its counters and hours in a date-partitioned log
    and adds the deltas to the totals. Only then is it appended to the log, so a retry does not
    apply the deltas twice and duplicate log entries are harmless.
    """
    totals_table = get_daily_totals_table(job.spark, location)
    log_path = storage.join(location, "reports")

    def update_totals(batch_df: DataFrame, batch_label: str) -> None:
        spark = batch_df.sparkSession
        incoming_df = storage.truncate_lineage(
            get_valid_reports(batch_df).select(*COUNTER_HOUR_KEYS, *DEDUP_ORDER_COLUMNS)
        )
        days = list_existing_partition_dates(
            spark, log_path, "visit_day", distinct_days(incoming_df.select("visit_day"))
        )
        history_df = read_partitions(
            spark, log_path, incoming_df.schema, "visit_day", days
        )
        with scale_shuffle_partitions(incoming_df, history_df):
            deltas_df = _compute_daily_deltas(
                _lookup_previous_reports(history_df, days, incoming_df), incoming_df
            )
            stores_df = read_table(spark, database, stores_table)
            totals_table.upsert(
                with_store_details(deltas_df, stores_df, "area"), batch_label
            )
        write_files(incoming_df, log_path, "parquet", ["visit_day"])

    with job.run():
        reports = feed.read(job.spark, VISIT_COUNTS)
        checkpoint = job.checkpoint("totals")
        settings = SKEW_JOIN_SETTINGS | get_small_task_settings(job.spark)
        for_each_batch(
            reports, checkpoint, update_totals, feed.every, settings=settings
        )


def _lookup_previous_reports(
    history_df: DataFrame, history_days: list, incoming_df: DataFrame
) -> DataFrame:
    """Return the logged reports for the incoming counters and hours, skipping days with no history.

    The number of lookup keys grows with the batch, so they are broadcast only up to a threshold.
    """
    (key_count,) = incoming_df.select(
        F.approx_count_distinct(F.xxhash64(*COUNTER_HOUR_KEYS))
    ).first()
    lookup_df = incoming_df.filter(F.col("visit_day").isin(history_days))
    return matching(
        history_df,
        lookup_df,
        COUNTER_HOUR_KEYS,
        may_broadcast=key_count <= BROADCAST_ROWS,
    )


def _compute_daily_deltas(previous_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the incoming reports' `visits` and `reading_count` deltas per store and day."""
    version = F.struct(*DEDUP_ORDER_COLUMNS)
    combined_df = incoming_df.unionByName(
        previous_df.withColumn("old", version), allowMissingColumns=True
    )
    hourly_df = combined_df.groupBy(*COUNTER_HOUR_KEYS).agg(
        F.max(version)["visit_count"].alias("now"),
        F.max("old")["visit_count"].alias("before"),
    )
    return hourly_df.groupBy(*STORE_DAY_KEYS).agg(
        F.expr("sum(now - coalesce(before, 0)) AS visits"),
        F.expr("count_if(before IS NULL) AS reading_count"),
    )


def get_lateness_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table maintained by `stream_lateness`."""
    metrics_schema = (
        "row_count bigint, invalid_count bigint, late_count bigint, max_delay_s bigint"
    )
    return KeyedTable(
        spark,
        location,
        f"window_start timestamp_ntz, {metrics_schema}",
        ["window_start"],
    )


def aggregate_lateness_by_hour(
    reports: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute total, invalid and late report counts and the maximum delay per hour of arrival.

    A valid report's delay is measured from the end of its visit hour, in whole seconds of local
    time.
    """
    return (
        reports.select(
            "received_at", F.when(is_valid(), _delay_seconds()).alias("delay")
        )
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("delay")).alias("invalid_count"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_count"),
            F.max("delay").alias("max_delay_s"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def stream_lateness(job: Job, feed: Feed, location: str) -> None:
    """Upsert the metrics from `aggregate_lateness_by_hour` after each batch.

    Tasks pre-aggregate their rows and the state is one row per hour, so a few shuffle partitions
    are enough.
    """
    with job.run():
        metrics_df = aggregate_lateness_by_hour(feed.read(job.spark, VISIT_COUNTS))
        upsert_metrics = get_lateness_table(job.spark, location).upsert
        stream_options = {
            "stateful": True,
            "settings": {"spark.sql.shuffle.partitions": "4"},
        }
        for_each_batch(
            metrics_df,
            job.checkpoint("lateness"),
            upsert_metrics,
            feed.every,
            **stream_options,
        )


def _delay_seconds() -> Column:
    midnight = F.col("visit_date").try_cast("date").cast("timestamp_ntz")
    seconds_since_midnight = F.floor(
        (F.col("received_at") - midnight).cast("decimal(20,6)")
    ).cast("long")
    return seconds_since_midnight - (F.col("visit_hour").try_cast("int") + 1) * 3600
