"""Streaming plans. Each replays a raw table as a stream and runs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators.mapping import target_schema
from tallydock.plans import shared_sql as sql
from tallydock.plans.sandbox import Sandbox
from tallydock.schemas import HASH_KEY, VISIT_MAPPING
from tallydock.sources.files import read_csv_export
from tallydock.streaming import items, users, visits

STREAMED_VISITS_SQL = f"SELECT {sql.EXPORTED_VISIT_COLUMNS} FROM visit_counts"


def streamed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mapped visits to CSV and return the committed output."""
    sandbox = Sandbox(spark, data_dir)
    visits.stream_to_csv(
        sandbox.job("export"), sandbox.feed("visit_counts"), sandbox.path("csv")
    )
    return read_csv_export(spark, sandbox.path("csv"), target_schema(VISIT_MAPPING))


DISTINCT_REPORTS_SQL = "SELECT DISTINCT * FROM visit_counts"


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the visits stream before writing to a catalog table."""
    sandbox = Sandbox(spark, data_dir)
    visits.stream_distinct(
        sandbox.job("distinct"),
        sandbox.feed("visit_counts"),
        sandbox.database,
        "visits",
    )
    return sandbox.table("visits").drop("received_day")


RUNNING_DAILY_TOTALS_SQL = f"""
SELECT store_code, visit_day, area, sum(visit_count)::BIGINT AS visits, count(*) AS reading_count
FROM {sql.READINGS} LEFT JOIN {sql.LATEST_STORE_ENTRIES} USING (store_code) GROUP BY ALL"""


def running_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily totals per store as reports, corrections and late rows arrive."""
    sandbox = Sandbox(spark, data_dir)
    feed = sandbox.feed("visit_counts")
    master_table = sandbox.register("store_master")
    visits.stream_daily_totals(
        sandbox.job("totals"),
        feed,
        sandbox.database,
        master_table,
        sandbox.path("daily"),
    )
    return visits.get_daily_totals_table(spark, sandbox.path("daily")).read()


LATENESS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_count, count(*) FILTER (delay > 86400) AS late_count,
    max(delay) AS max_delay_s
FROM (
    SELECT *, CASE WHEN is_valid THEN date_diff('second', visit_day + to_hours(hour_no + 1),
        date_trunc('second', received_at)) END AS delay
    FROM {sql.VALIDATED_REPORTS})
GROUP BY ALL"""


def lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late visit reports per arrival hour."""
    sandbox = Sandbox(spark, data_dir)
    visits.stream_lateness(
        sandbox.job("lateness"), sandbox.feed("visit_counts"), sandbox.path("figures")
    )
    return visits.get_lateness_table(spark, sandbox.path("figures")).read()


INGESTED_USERS_SQL = f"SELECT * EXCLUDE is_good FROM {sql.JSON_USERS} WHERE is_good"


def ingested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON lines into a catalog table, quarantining malformed lines for repair."""
    sandbox = Sandbox(spark, data_dir)
    feed = sandbox.feed("user_json")
    quarantine_path = sandbox.path("unreadable")
    users.stream_json_to_catalog(
        sandbox.job("ingest"), feed, sandbox.database, "users", quarantine_path
    )
    return sandbox.table("users")


MIRRORED_ITEMS_SQL = f"""
SELECT Id, first(item ORDER BY seq DESC NULLS LAST) AS item, max(seq) AS seq,
    count(seq) AS put_count
FROM (SELECT Id, item, seq FROM {sql.VALID_PUTS} UNION ALL SELECT item_id, item, NULL FROM kv_items)
GROUP BY Id"""


def mirrored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a mirror of the key-value table by upserting the stream of put requests."""
    sandbox = Sandbox(spark, data_dir)
    feed = sandbox.feed("kv_puts")
    snapshot_table = sandbox.register("kv_items")
    items.stream_puts(
        sandbox.job("mirror"),
        feed,
        sandbox.database,
        snapshot_table,
        sandbox.path("mirror"),
    )
    mirror_table = items.get_item_mirror_table(spark, sandbox.path("mirror"))
    return mirror_table.read().withColumnRenamed("item_id", HASH_KEY)
