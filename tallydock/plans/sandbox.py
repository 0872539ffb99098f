"""Isolated storage, catalog and job state for running a job against a directory of raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallydock import storage
from tallydock.runs import Job
from tallydock.schemas import TABLES
from tallydock.sinks.catalog import create_database, create_table
from tallydock.sources.archive import restore_objects
from tallydock.sources.catalog import read_table
from tallydock.sources.csv import CsvObjects
from tallydock.streaming.feeds import Feed, replay

REPLAY_BATCHES = 3


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from `<data_dir>/<name>.parquet`."""
    return spark.read.schema(TABLES[name]).parquet(
        storage.escape_glob(_raw_path(data_dir, name))
    )


class Sandbox:
    """A scratch directory under `spark.checkpoint.dir` that lasts as long as the application.

    Nothing is ever written to `data_dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = storage.create_scratch_folder(spark)

    @cached_property
    def database(self) -> str:
        """The name of the sandbox database, which is created on first access."""
        name = f"sandbox_{storage.unique_name()}"
        create_database(self.spark, name, self.path("database"))
        return name

    def path(self, *parts: str) -> str:
        """Return a path inside the sandbox."""
        return storage.join(self.root, *parts)

    def job(self, name: str) -> Job:
        """Create a named job that stores its state in the sandbox."""
        return Job(self.spark, name, self.path("jobs"))

    def raw(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_raw_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a table from the sandbox database."""
        return read_table(self.spark, self.database, name)

    def register(self, name: str) -> str:
        """Register a raw table as an external table in the sandbox database and return its name."""
        create_table(
            self.spark,
            self.database,
            name,
            TABLES[name],
            _raw_path(self.data_dir, name),
        )
        return name

    def restore(self, archive: str, bucket: str | None = None) -> str:
        """Restore the objects in a line archive as files and return their directory."""
        output_dir = self.path(bucket or archive)
        restore_objects(self.raw(archive), output_dir)
        return output_dir

    def objects(self, archive: str) -> CsvObjects:
        """Restore a line archive and return its CSV objects."""
        return CsvObjects(self.spark, self.restore(archive))

    def feed(self, name: str) -> Feed:
        """Replay a raw table as a stream of several micro-batches."""
        path = _raw_path(self.data_dir, name)
        return replay(
            self.spark, path, TABLES[name], REPLAY_BATCHES, self.path("feeds", name)
        )


def _raw_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")
