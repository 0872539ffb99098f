"""A merge-on-read table with one row per key, whose upsert cost scales with the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock import storage
from tallydock.commits import Commit, CommitLog
from tallydock.operators.latest import get_latest_records

_COMMIT_NO = "commit_no"
_MERGED_FROM_PREFIX = "merged-from-"
_DOMINANT_SIZE_RATIO = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at `location` as one Parquet directory per upsert, merged by key on read.

    For each key, the row with the greatest `order_by` values is kept, with ties going to the latest
    upsert. The `sums` columns are instead summed across all upserts. When the directory count
    exceeds `max_folders`, the most recent ones are compacted into one. A large, older directory is
    rewritten only once the newer ones add up to at least its size.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    sums: Sequence[str] = ()
    max_folders: int = 16

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, which must have one row per key. A `label` makes the upsert idempotent."""
        conformed_df = df.to(StructType.fromDDL(self.schema))

        def write_batch(attempt: Commit) -> None:
            conformed_df.withColumn(_COMMIT_NO, F.lit(attempt.number)).write.parquet(
                attempt.folder
            )

        self._log.write(write_batch, label)
        active_commits = self.folders()
        if len(active_commits) > self.max_folders:
            self._merge(self._small_tail(active_commits))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        return self._merged(self.folders()).drop(_COMMIT_NO)

    def compact(self) -> None:
        """Compact the table into one directory so that reads need no shuffle."""
        active_commits = self.folders()
        if len(active_commits) > 1:
            self._merge(active_commits)

    def folders(self) -> list[Commit]:
        """Return the active commits. Retention may delete the directories of all other commits."""
        active_commits: list[Commit] = []
        for commit in self._log.commits():
            if commit.label.startswith(_MERGED_FROM_PREFIX):
                first_merged = int(commit.label.removeprefix(_MERGED_FROM_PREFIX))
                active_commits = [c for c in active_commits if c.number < first_merged]
            active_commits.append(commit)
        return active_commits

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.location)

    def _merged(self, commits: list[Commit]) -> DataFrame:
        if len(commits) <= 1:
            return self._rows(commits)
        base_size, *update_sizes = self._sizes(commits)
        if base_size < _DOMINANT_SIZE_RATIO * sum(update_sizes):
            return self._newest(self._rows(commits))
        # Few keys have changed. If Spark can broadcast them, unchanged rows are not shuffled.
        base_df = self._rows(commits[:1])
        updates_df = self._rows(commits[1:])
        merged_df = self._newest(
            updates_df.unionByName(base_df.join(updates_df, [*self.keys], "left_semi"))
        )
        return merged_df.unionByName(
            base_df.join(updates_df, [*self.keys], "left_anti")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        sum_exprs = {name: F.sum(name) for name in self.sums}
        return get_latest_records(
            df, self.keys, [*self.order_by, _COMMIT_NO], sum_exprs
        ).select(*df.columns)

    def _rows(self, commits: list[Commit]) -> DataFrame:
        return self._log.read(f"{self.schema}, {_COMMIT_NO} int", commits)

    def _sizes(self, commits: list[Commit]) -> list[int]:
        return [storage.get_size_bytes(self.spark, commit.folder) for commit in commits]

    def _merge(self, commits: list[Commit]) -> None:
        attempt = self._log.begin(f"{_MERGED_FROM_PREFIX}{commits[0].number}")
        self._merged(commits).write.parquet(attempt.folder)
        self._log.commit(attempt)

    def _small_tail(self, commits: list[Commit]) -> list[Commit]:
        sizes = self._sizes(commits)
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return commits[min(next(start_indices, len(commits)), len(commits) - 2) :]
