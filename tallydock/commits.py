"""Atomic commits of write-once folders.

Each attempt writes to its own folder and then creates an empty marker file with the same name.
Readers rely only on the markers. Nothing is renamed, overwritten or deleted, so the protocol also
works on object stores, and an aborted attempt leaves only an orphaned folder that is never read.

The log listing is cached. Each commit first writes a sentinel file named after its number, so one
existence check detects new commits and the cost per micro-batch stays constant as the log grows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallydock import storage

_COMMIT_MARKER_DIR = "_commits"


def is_commit_folder(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has been committed to a log."""
    root, _, name = folder.removesuffix("/").rpartition("/")
    return storage.exists(spark, storage.join(root, _COMMIT_MARKER_DIR, name))


@dataclass(frozen=True)
class Commit:
    """A folder in a commit log. `number` starts at 1; `label` identifies the unit of work."""

    number: int
    label: str
    folder: str


class CommitLog:
    """Log of committed folders under `root`. Supports one writer at a time and multiple readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._markers = storage.join(root, _COMMIT_MARKER_DIR)
        self._known: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if self._known is None or storage.exists(
            self.spark, self._sign(len(self._known) + 1)
        ):
            names = storage.list_names(self.spark, self._markers)
            self._known = [self._named(name) for name in names if not name.isdigit()]
        return list(self._known)

    def begin(self, label: str = "") -> Commit:
        """Start an attempt at the next commit by generating a unique folder name."""
        number = len(self.commits()) + 1
        return self._named(
            f"{number:010}-{storage.unique_name()}-{label}".removesuffix("-")
        )

    def commit(self, attempt: Commit) -> None:
        """Write the commit marker that makes the attempt's folder visible to readers."""
        if len(self.commits()) + 1 != attempt.number:
            raise RuntimeError(
                f"another writer has committed to {self.root} in the meantime"
            )
        name = attempt.folder.rpartition("/")[2]
        if not storage.exists(self.spark, self._sign(attempt.number)):
            storage.write_text(self.spark, self._sign(attempt.number))
        storage.write_text(self.spark, storage.join(self._markers, name))
        self._known.append(attempt)

    def write(self, write_fn: Callable[[Commit], None], label: str = "") -> Commit:
        """Populate a new folder with `write_fn` and commit it. Writes with a label are idempotent."""
        for commit in self.commits() if label else []:
            if commit.label == label:
                return commit
        attempt = self.begin(label)
        write_fn(attempt)
        self.commit(attempt)
        return attempt

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Commit `df` as Parquet files."""
        return self.write(lambda attempt: df.write.parquet(attempt.folder), label)

    def read(self, schema: str, commits: list[Commit] | None = None) -> DataFrame:
        """Read the Parquet data in `commits`, defaulting to all commits."""
        commits = self.commits() if commits is None else commits
        folders = [storage.escape_glob(commit.folder) for commit in commits]
        return self.spark.read.schema(schema).parquet(*folders)

    def _sign(self, number: int) -> str:
        return storage.join(self._markers, str(number))

    def _named(self, name: str) -> Commit:
        number, _, rest = name.partition("-")
        return Commit(
            int(number), rest.partition("-")[2], storage.join(self.root, name)
        )
