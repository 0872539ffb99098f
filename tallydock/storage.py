"""Utilities for paths, small metadata files and shared scratch space on any Hadoop file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join(root: str, *parts: str) -> str:
    """Join path segments with slashes; `root` may be a URI."""
    return "/".join([root.removesuffix("/"), *(part.strip("/") for part in parts)])


def unique_name() -> str:
    """Generate a unique name for a file, folder or database."""
    return uuid.uuid4().hex[:20]


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would expand as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _jvm_class(spark: SparkSession, name: str):
    return _hadoop_class(spark.sparkContext, name)


# Cached because every lookup is a JVM call, and a listing makes several per file.
@lru_cache(maxsize=8)
def _hadoop_class(sc: SparkContext, name: str):
    return getattr(sc._jvm, f"org.apache.hadoop.fs.{name}")


@lru_cache(maxsize=1)
def _get_hadoop_conf(sc: SparkContext):
    return sc._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark.sparkContext)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string; a JVM call per entry is slow for a long commit log.
    paths = _jvm_class(spark, "FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    if not len(paths):
        return []
    joined_paths = (
        "," + spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    )
    return sorted(
        joined_paths.split("," + join(paths[0].getParent().toString(), ""))[1:]
    )


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the qualified path and size of every file at or under `path`, if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                yield status.getPath().toString(), status.getLen()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, failing if `target` already exists."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    _jvm_class(spark, "FileUtil").copy(
        *copy_args, False, False, _get_hadoop_conf(spark.sparkContext)
    )


def can_join_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system of `folder` supports concat, as HDFS and mounted ones do."""
    fs, hadoop_path = _resolve_raw_location(spark, folder)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_files(spark: SparkSession, folder: str) -> str:
    """Concatenate the part files in `folder` in name order and return the resulting file's path.

    The folder must belong to the current run.
    """
    part_names = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    if len(part_names) == 1:
        return join(folder, part_names[0])
    fs, hadoop_path = _resolve_raw_location(spark, folder)
    path_class = _jvm_class(spark, "Path")
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(part_names))
    for index, part_name in enumerate(sorted(part_names, key=len)):
        source_paths[index] = path_class(hadoop_path, part_name)
    merged_path = path_class(hadoop_path, "whole")
    fs.create(merged_path, False).close()
    fs.concat(merged_path, source_paths)
    return join(folder, "whole")


def _resolve_raw_location(spark: SparkSession, folder: str):
    """Resolve an existing folder to its underlying file system and path.

    Mount tables and checksum wrappers both hide concat support.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs, hadoop_path = _get_fs_and_path(spark, fs.resolvePath(hadoop_path).toString())
    is_wrapper = fs.getUri().getScheme() == "file" and "getRaw" in dir(fs)
    return fs.getRaw() if is_wrapper else fs, hadoop_path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, failing if `target` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_root(spark), "tallydock-scratch")


def create_staging_folder(spark: SparkSession, target: str) -> str:
    """Create a temporary folder inside `target` that is hidden from readers and deleted on exit."""
    return _create_temp_folder(spark, target, "_temporary")


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = join(parent, f"{prefix}-{unique_name()}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the input splits of `scan_df` so that every execution reads the same byte ranges.

    Spark otherwise recomputes the splits for each query based on the current executor count.
    """
    spark = scan_df.sparkSession
    internal_rdd = scan_df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, scan_df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    """
    spark = rows.sparkSession
    path = join(create_scratch_folder(spark), "rows")
    renamed_df = rows.toDF(*(f"c{position}" for position in range(len(rows.columns))))
    renamed_df.write.parquet(path, compression="zstd")
    return (
        spark.read.schema(renamed_df.schema)
        .parquet(escape_glob(path))
        .toDF(*rows.columns)
    )
