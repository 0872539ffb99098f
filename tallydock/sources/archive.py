"""Restore objects from a line archive, a table with one row per physical line.

All output goes through Spark's text writer, so any Hadoop file system is supported. Lines are range
partitioned and sorted so that multiple tasks can write a large object. The file system then
concatenates the part files, even behind a mount table. On stores without concatenation support,
such as S3, each object is written by a single task.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.functions.object_keys import (
    object_key_to_path,
    get_parent_prefixes,
    uri_to_object_key,
)
from tallydock.operators.joins import join_lookup
from tallydock.session import ConcurrentActionRunner, map_concurrently


def restore_objects(
    archive_df: DataFrame, output_dir: str, keys_df: DataFrame | None = None
) -> None:
    """Restore every `object_key`, or only those in `keys_df`, as a new file under `output_dir`.

    Each file contains the object's `line_text` values in `line_no` order, each terminated by a line
    feed. Files are staged and appear at their final path only when complete.
    """
    spark = archive_df.sparkSession
    lines = (
        archive_df
        if keys_df is None
        else join_lookup(archive_df, keys_df, "object_key", "left_semi")
    )
    target_dir = storage.qualify_path(spark, output_dir)
    if storage.list_names(spark, target_dir):
        _check_no_existing_objects(lines, target_dir)
    staging_dir = storage.create_staging_folder(spark, target_dir)

    # A key may be too long for a directory name, so stage its part files under its digest.
    digest = F.sha2("object_key", 256).alias("digest")
    with ConcurrentActionRunner(spark) as runner:
        write_future = runner.submit(_write_parts, lines, digest, staging_dir)
        output_files = (
            _resolve_file_names(lines, archive_df).select(digest, "file_name").collect()
        )
        write_future.result()

    def commit_file(row: Row) -> None:
        parts_dir = storage.join(staging_dir, f"digest={row.digest}")
        storage.move(
            spark,
            storage.join_files(spark, parts_dir),
            storage.join(target_dir, row.file_name),
        )

    map_concurrently(spark, commit_file, output_files)


def _check_no_existing_objects(lines: DataFrame, target_dir: str) -> None:
    reader = lines.sparkSession.read.option("recursiveFileLookup", True)
    files_df = reader.load(storage.escape_glob(target_dir), "binaryFile")
    existing_keys_df = files_df.select(
        uri_to_object_key(F.col("_metadata.file_path"), target_dir)
    )
    if (
        conflict := lines.select("object_key")
        .distinct()
        .intersect(existing_keys_df)
        .first()
    ):
        raise FileExistsError(f"{target_dir} already holds {conflict['object_key']}")


def _resolve_file_names(lines: DataFrame, archive_df: DataFrame) -> DataFrame:
    all_keys_df = archive_df.select("object_key").distinct()
    prefixes_df = all_keys_df.select(
        F.explode(get_parent_prefixes(F.col("object_key"))), F.lit(True)
    ).distinct()
    keys_df = lines.select("object_key").distinct()
    flagged_df = keys_df.join(
        prefixes_df.toDF("object_key", "is_folder"), "object_key", "left"
    )
    return flagged_df.withColumn(
        "file_name", object_key_to_path(F.col("object_key"), F.col("is_folder"))
    )


def _write_parts(lines: DataFrame, digest: Column, staging_dir: str) -> None:
    spark = lines.sparkSession
    lines = lines.select("object_key", "line_no", "line_text")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if storage.can_join_files(spark, staging_dir):
        partitioned_df = lines.repartitionByRange(
            num_partitions, "object_key", "line_no"
        )
    else:
        partitioned_df = lines.repartition(num_partitions, "object_key")
    sorted_df = partitioned_df.withColumn("digest", digest).sortWithinPartitions(
        "digest", "line_no"
    )
    writer = sorted_df.select("digest", "line_text").write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("append").partitionBy("digest").text(staging_dir)
