"""Job run tracking: run numbers, step checkpoints, quarantined rows and commits."""

import json
import logging
import re
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallydock import storage
from tallydock.commits import Commit, CommitLog
from tallydock.session import ConcurrentActionRunner

logger = logging.getLogger(__name__)

_REPORT_FILE = "report.json"


class VerificationError(RuntimeError):
    """Raised when a job's output fails verification. The run is not committed."""


def _validate_name(name: str, kind: str) -> str:
    if not re.fullmatch(r"[^\W_][\w.-]*", name or ""):
        raise ValueError(
            f"a {kind} of letters, digits, '.', '-' and '_' is required, not {name!r}"
        )
    return name


class Run:
    """A single attempt at a job run. Its metrics and quarantined rows are published on commit."""

    def __init__(self, job_name: str, attempt: Commit, pool: ConcurrentActionRunner):
        self.job_name = job_name
        self.attempt = attempt
        self.number = attempt.number
        self._pool = pool
        self._figures: dict[str, object] = {}
        self._set_aside: dict[str, Future[int]] = {}

    def report(self, **metrics: object) -> None:
        """Log metrics and record them on the run."""
        self._figures.update(metrics)
        logger.info("%s, run %d: %s", self.job_name, self.number, metrics)

    def set_aside(self, label: str, df: DataFrame) -> None:
        """Quarantine `df` asynchronously and record its row count under `label`."""
        label = _validate_name(label, "quarantine label")
        self._set_aside[label] = self._pool.submit(self._quarantine, label, df)

    def figures(self) -> dict[str, object]:
        """Return the reported metrics and quarantine row counts, waiting for pending writes."""
        counts = {label: future.result() for label, future in self._set_aside.items()}
        return {"run_no": self.number, **counts, **self._figures}

    def _quarantine(self, label: str, df: DataFrame) -> int:
        quarantine_dir = storage.join(self.attempt.folder, label)
        df.write.parquet(quarantine_dir)
        reader = df.sparkSession.read.schema(df.schema)
        row_count = reader.parquet(storage.escape_glob(quarantine_dir)).count()
        if row_count:
            logger.warning(
                "%s: %d %s set aside in %s",
                self.job_name,
                row_count,
                label,
                quarantine_dir,
            )
        return row_count


class Job:
    """A named job with a state directory for its run history and checkpoints.

    `state_dir` defaults to a directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, name: str, state_dir: str | None = None):
        self.spark = spark
        self.name = _validate_name(name, "job name")
        self._is_lasting = bool(
            state_dir or spark.conf.get(storage.CHECKPOINT_SETTING, None)
        )
        state_dir = state_dir or storage.join(
            storage.get_shared_root(spark), "tallydock-jobs"
        )
        self._folder = storage.join(state_dir, name)
        self._runs = CommitLog(spark, storage.join(self._folder, "runs"))

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Start the next run and commit it if the block succeeds.

        After a failure, the next attempt reuses the same run number.
        """
        with ConcurrentActionRunner(self.spark) as pool:
            run = Run(self.name, self._runs.begin(), pool)
            yield run
        self.commit(run)

    def commit(self, run: Run) -> None:
        """Write the run's metrics report and mark the run as committed."""
        report_json = json.dumps(run.figures(), default=str)
        storage.write_text(
            self.spark, storage.join(run.attempt.folder, _REPORT_FILE), report_json
        )
        self._runs.commit(run.attempt)

    def checkpoint(self, step: str) -> str:
        """Return the checkpoint directory for `step`, which persists across runs."""
        if not self._is_lasting:
            raise RuntimeError(
                f"{self.name} must keep its progress beyond this process: "
                f"give it a state folder or set {storage.CHECKPOINT_SETTING}"
            )
        return storage.join(self._folder, "steps", _validate_name(step, "step label"))

    def reports(self) -> list[dict]:
        """Return the metrics of every committed run, oldest first."""
        return [self._report(commit) for commit in self._runs.commits()]

    def last_report(self) -> dict:
        """Return the metrics of the latest committed run, or an empty dict if there is none."""
        commits = self._runs.commits()
        return self._report(commits[-1]) if commits else {}

    def quarantine(self, label: str, run_no: int | None = None) -> DataFrame:
        """Read the rows a committed run quarantined under `label`. Defaults to the latest run."""
        run_dirs = {commit.number: commit.folder for commit in self._runs.commits()}
        run_dir = run_dirs.get(len(run_dirs) if run_no is None else run_no)
        if run_dir is None:
            raise LookupError(f"job {self.name} has no such committed run")
        return self.spark.read.parquet(
            storage.escape_glob(storage.join(run_dir, label))
        )

    def _report(self, commit: Commit) -> dict:
        return json.loads(
            storage.read_text(self.spark, storage.join(commit.folder, _REPORT_FILE))
        )
