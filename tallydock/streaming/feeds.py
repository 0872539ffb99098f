"""File stream sources and helpers for running restartable streaming queries."""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallydock import storage
from tallydock.commits import is_commit_folder
from tallydock.session import SMALL_SPLIT_BYTES, read_in_small_splits, session_settings
from tallydock.sources.catalog import catalog_name, get_table_details
from tallydock.sources.csv import CsvObjects
from tallydock.sources.listing import list_skipped_objects

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_MIN_FILES_PER_BATCH = 4

OBJECTS_PER_BATCH = 50_000


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class Feed:
    """A landing folder for Parquet files, with its batch size and trigger interval.

    If `every` is set, for example to "1 minute", a job runs until it is stopped. Otherwise the job
    processes the available files and exits.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a stream. Larger batches use more tasks rather than larger ones."""

        def read_stream(session: SparkSession) -> DataFrame:
            reader = build_file_stream_reader(session, self.files_per_batch).schema(
                schema
            )
            return reader.parquet(storage.escape_glob(self.folder))

        return read_in_small_splits(spark, read_stream)


def replay(
    spark: SparkSession, path: str, schema: str, max_batches: int, scratch_folder: str
) -> Feed:
    """Return a feed that replays a stored Parquet table in at most `max_batches` batches.

    A table with too few files is first rewritten as smaller files in `scratch_folder`, which must
    not exist yet.
    """
    reader = spark.read.schema(schema)
    df = reader.parquet(storage.escape_glob(path))
    min_files = max_batches * _MIN_FILES_PER_BATCH
    if len(df.inputFiles()) < min_files:
        rows_per_file = math.ceil(df.count() / min_files)
        # Keep row groups small, since a row group cannot be split across tasks.
        writer = df.write.option("parquet.block.size", SMALL_SPLIT_BYTES)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(scratch_folder)
        path = scratch_folder
        df = reader.parquet(storage.escape_glob(scratch_folder))
    return Feed(path, math.ceil(len(df.inputFiles()) / max_batches))


def build_checkpointed_writer(
    stream_df: DataFrame, checkpoint: str, trigger_interval: str | None = None
) -> DataStreamWriter:
    """Build a writer that checkpoints to `checkpoint`; `trigger_interval` works as `Feed.every`."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def build_file_sink_writer(
    stream_df: DataFrame,
    checkpoint: str,
    output: str,
    trigger_interval: str | None = None,
) -> DataStreamWriter:
    """Build a checkpointed writer for a file sink that will be started on the folder `output`.

    A file sink keeps its own metadata log and silently skips batch IDs it has already committed, so
    a checkpoint that does not match that log raises an error.
    """

    def get_last_batch_id(*path_parts: str) -> int:
        names = storage.list_names(stream_df.sparkSession, storage.join(*path_parts))
        stems = (name.removesuffix(".compact") for name in names)
        return max((int(stem) for stem in stems if stem.isdigit()), default=-1)

    sink_batch_id = get_last_batch_id(output, "_spark_metadata")
    if (
        not get_last_batch_id(checkpoint, "commits")
        <= sink_batch_id
        <= get_last_batch_id(checkpoint, "offsets")
    ):
        raise RuntimeError(
            f"the progress in {checkpoint} does not belong to the output {output}"
        )
    return build_checkpointed_writer(stream_df, checkpoint, trigger_interval)


def read_table_stream(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read an append-only catalog table as a stream of the files in its folder.

    Raises an error for a table that is overwritten and so has its data in other folders, because
    the stream would miss or duplicate rows.
    """
    name = catalog_name(database, table)
    location = get_table_details(spark, name)["location"]
    uris = [storage.join(location, ""), *spark.table(name).inputFiles()]
    folder, *files = (unquote(urlsplit(uri).path) for uri in uris)
    if is_commit_folder(spark, unquote(location)) or not all(
        f.startswith(folder) for f in files
    ):
        raise ValueError(
            f"{name} is replaced, not appended to, so its new rows cannot be told"
        )
    return build_file_stream_reader(spark).table(name)


def await_all(*query_starters: Callable[[], StreamingQuery]) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    queries = []
    try:
        for start_query in query_starters:
            queries.append(start_query())
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    stateful: bool = False,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the stream, calling `handler` with each batch's new or updated rows and its label.

    A batch retried after a restart has the same label, which sinks can use as an idempotency key.
    If `stateful` is set, each batch is fully computed and cached so that the state advances even if
    a sink skips it. `settings` are applied at startup and last for the lifetime of the query.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            storage.read_text(spark, storage.join(checkpoint, "metadata"))
        )["id"]
        try:
            if stateful:
                batch_df.persist().count()
            handler(batch_df, f"{query_id}.{batch_id}")
        finally:
            batch_df.unpersist()

    writer = (
        build_checkpointed_writer(stream_df, checkpoint, trigger_interval)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with session_settings(spark, settings or {}):
        query = writer.start()
    query.awaitTermination()


def for_new_objects(
    spark: SparkSession,
    prefix: str,
    checkpoint: str,
    handler: Callable[[CsvObjects, str], None],
    objects_per_batch: int = OBJECTS_PER_BATCH,
    separator: str = ",",
    header: bool = True,
) -> None:
    """Call `handler` with each batch of unprocessed CSV objects under `prefix` and its label.

    Only the file listing is streamed, so processed objects are not reopened. `checkpoint` tracks
    objects by path, so new data needs a new key. Objects whose names start with `_` or `.` raise an
    error, because Spark's listing would skip them.
    """
    if hidden := list_skipped_objects(spark, [prefix]).hidden:
        raise ValueError(
            f"rename {hidden[0]}: it cannot be loaded incrementally under that name"
        )
    reader = build_file_stream_reader(spark, objects_per_batch).option(
        "recursiveFileLookup", True
    )
    listing_df = reader.load(
        storage.escape_glob(prefix), "binaryFile", _LISTING_SCHEMA
    ).select("path")

    def process_objects(batch_df: DataFrame, batch_label: str) -> None:
        if paths := [row["path"] for row in batch_df.collect()]:
            csv_objects = CsvObjects(
                batch_df.sparkSession, paths, separator, header, prefix, listed=True
            )
            handler(csv_objects, batch_label)

    # Cap the listing parallelism; Spark would otherwise launch one task per path.
    settings = {
        _LISTING_PARALLELISM_SETTING: str(4 * spark.sparkContext.defaultParallelism)
    }
    for_each_batch(listing_df, checkpoint, process_objects, settings=settings)
