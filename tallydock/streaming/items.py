"""Maintain a mirror of a key-value table from its stream of put requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.commits import CommitLog
from tallydock.operators.items import validate_puts
from tallydock.operators.joins import matching
from tallydock.operators.latest import get_latest_records
from tallydock.runs import Job
from tallydock.schemas import KV_ITEMS, KV_PUTS
from tallydock.sinks.keyed import KeyedTable
from tallydock.sources.items import get_hash_key, scan_items
from tallydock.streaming.feeds import Feed, for_each_batch

_MIRROR_SCHEMA = f"{KV_ITEMS}, seq bigint, put_count bigint"


def get_item_mirror_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the mirror table at `location`, with each item's latest `seq` and its `put_count`."""
    folder = storage.join(location, "items")
    return KeyedTable(
        spark, folder, _MIRROR_SCHEMA, ["item_id"], order_by=["seq"], sums=["put_count"]
    )


def refused_puts(spark: SparkSession, location: str) -> DataFrame:
    """Read the requests rejected by `stream_puts`, each with its `reason`."""
    return _get_rejected_puts_log(spark, location).read(f"{KV_PUTS}, reason string")


def stream_puts(
    job: Job, feed: Feed, database: str, snapshot_table: str, location: str
) -> None:
    """Bootstrap a mirror from a snapshot and upsert each batch of put requests into it.

    The highest `seq` wins regardless of arrival order. Each batch is deduplicated against a table
    of processed sequence numbers, so a request that is logged again is counted only once.
    """
    mirror_table = get_item_mirror_table(job.spark, location)
    rejected_log = _get_rejected_puts_log(job.spark, location)
    processed_table = KeyedTable(
        job.spark, storage.join(location, "seen"), "seq bigint", ["seq"]
    )
    hash_key = get_hash_key(job.spark, database, snapshot_table)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        processed_df = matching(
            processed_table.read(), batch_df, ["seq"], stored_by="seq"
        )
        unprocessed_df = batch_df.distinct().join(processed_df, "seq", "left_anti")
        requests_df = storage.truncate_lineage(unprocessed_df)
        valid_df, rejected_df = validate_puts(requests_df, hash_key)
        mirror_table.upsert(
            get_latest_records(
                valid_df, ["item_id"], ["seq"], {"put_count": F.count("*")}
            ),
            batch_label,
        )
        rejected_log.append(rejected_df, batch_label)
        # Mark requests as processed last, so that an interrupted batch sees the same ones on retry.
        processed_table.upsert(requests_df.sortWithinPartitions("seq"), batch_label)

    with job.run():
        snapshot_df = scan_items(job.spark, database, snapshot_table)
        mirror_table.upsert(snapshot_df.withColumn("put_count", F.lit(0)), "snapshot")
        puts_df = feed.read(job.spark, KV_PUTS)
        for_each_batch(puts_df, job.checkpoint("puts"), apply_batch, feed.every)


def _get_rejected_puts_log(spark: SparkSession, location: str) -> CommitLog:
    return CommitLog(spark, storage.join(location, "refused"))
