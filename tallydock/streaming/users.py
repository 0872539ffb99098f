"""Streaming ingestion of user records from JSON lines."""

from urllib.parse import unquote

from tallydock.operators.rows import json_to_rows
from tallydock.runs import Job
from tallydock.schemas import USER_COLUMNS, USER_JSON
from tallydock.sinks.catalog import create_table
from tallydock.sources.catalog import catalog_name, get_table_details, table_exists
from tallydock.streaming.feeds import Feed, await_all, build_file_sink_writer


def stream_json_to_catalog(
    job: Job, feed: Feed, database: str, table: str, quarantine_path: str
) -> None:
    """Append valid records to a catalog table and quarantine the raw malformed lines for repair.

    Each output is a file sink with its own checkpoint, so both have exactly-once semantics.
    """
    spark = job.spark
    qualified_name = catalog_name(database, table)
    with job.run():
        parsed_df = json_to_rows(feed.read(spark, USER_JSON), "line_text", USER_COLUMNS)
        users_df = parsed_df.filter("is_good").select("line_id", *USER_COLUMNS)
        malformed_df = parsed_df.filter("NOT is_good").select("line_id", "line_text")
        if not table_exists(spark, database, table):
            create_table(spark, database, table, users_df.schema)
        table_path = unquote(get_table_details(spark, qualified_name)["location"])
        table_writer = build_file_sink_writer(
            users_df, job.checkpoint("users"), table_path, feed.every
        )
        quarantine_writer = build_file_sink_writer(
            malformed_df, job.checkpoint("quarantine"), quarantine_path, feed.every
        )
        await_all(
            lambda: table_writer.toTable(qualified_name, "parquet"),
            lambda: quarantine_writer.start(quarantine_path, "parquet"),
        )
        spark.catalog.refreshTable(qualified_name)
