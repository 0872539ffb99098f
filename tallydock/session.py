"""SparkSession utilities for the jobs. The library also works with any caller-provided session."""

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SMALL_SPLIT_BYTES = 8 << 20

# Split skewed join partitions even if that introduces an extra shuffle downstream.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

DEFAULT_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    # Keep long-running streams from accumulating checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches and loop iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods above this size, which makes wide projections very slow.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Spark sizes tasks by compressed bytes, but narrow rows take about 20x that in a hash table.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": SMALL_SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SMALL_SPLIT_BYTES,
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_OVERRIDES_LOCK = threading.Lock()
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Pass object store endpoints in `settings` as `spark.hadoop.*` keys."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    builder = SparkSession.builder.config(conf=conf).appName(app_name)
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` without affecting the original."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session with `settings` applied."""
    return _plan_to_dataframe(
        clone_session(df.sparkSession, settings), df._jdf.logicalPlan()
    )


def get_small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return partition size limits that let tasks fit in memory, keeping lower session values."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = _SMALL_TASK_BYTES.items()
    return {
        key: str(min(limit, parse_bytes(spark.conf.get(key)))) for key, limit in limits
    }


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read_fn` with `get_small_task_settings` applied and bind the result to `spark`."""
    return _plan_to_dataframe(
        spark,
        read_fn(
            clone_session(spark, get_small_task_settings(spark))
        )._jdf.logicalPlan(),
    )


def scale_shuffle_partitions(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise shuffle partitions to at least the total partition count of `dfs`."""
    spark = dfs[0].sparkSession
    num_splits = sum(df.rdd.getNumPartitions() for df in dfs)
    num_partitions = max(num_splits, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    return session_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)})


def limit_each_partition(
    spark: SparkSession, df: DataFrame, num_rows: int
) -> DataFrame:
    """Return the first `num_rows` rows per partition, bound to `spark`. Tasks stop at the limit.

    This is the `LocalLimit` step of `limit`, which PySpark does not expose on its own.
    """
    return _plan_to_dataframe(spark, df.limit(num_rows)._jdf.logicalPlan().child())


def _plan_to_dataframe(spark: SparkSession, plan) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` and restore the previous values on exit.

    Contexts may overlap across threads; the last one to exit restores the original value.
    """
    with _OVERRIDES_LOCK:
        for key, value in settings.items():
            _OVERRIDES.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                original_value, *active_overrides = _OVERRIDES.pop((spark, key))
                active_overrides.remove(value)
                if active_overrides:
                    _OVERRIDES[spark, key] = [original_value, *active_overrides]
                    spark.conf.set(key, active_overrides[-1])
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


class ConcurrentActionRunner(ThreadPoolExecutor):
    """Runs independent Spark actions concurrently in the caller's job group and scheduler pool.

    Exiting the `with` block waits for all submitted actions to finish.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def submit(self, action: Callable[..., T], /, *args, **kwargs) -> Future[T]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def map_concurrently(
    spark: SparkSession, action: Callable[..., T], values: Iterable
) -> dict:
    """Run `action` on each value concurrently and return `{value: action(value)}`."""
    with ConcurrentActionRunner(spark) as pool:
        futures = {value: pool.submit(action, value) for value in values}
    return {value: future.result() for value, future in futures.items()}
