"""Ordered window operations that avoid sending a hot key to a single task.

The sort order is split into blocks of bounded size, and windows are partitioned by key and block.
The first row of each block, its head, carries a block summary into a second window over the key's
heads. All other rows stay partitioned by block, so no join or second scan of the input is needed.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.storage import materialize


def with_range_block(df: DataFrame, order: str, reference_df: DataFrame) -> DataFrame:
    """Add `block`, which buckets the numeric column `order` into one range per shuffle partition.

    Boundaries are quantiles of `reference_df`, a cheap-to-scan DataFrame with the same column.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [index / num_partitions for index in range(num_partitions)]
    quantiles = sorted(
        set(reference_df.approxQuantile(order, probabilities, 0.25 / num_partitions))
    ) or [0.0]
    splits = [float("-inf"), *quantiles, float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol="block").transform(df)


def with_rank(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add `output_col`, a zero-based global row number by ascending `order`, unique even for ties.

    Only the sort keys are sorted. Rows are numbered within each partition, then offset by the row
    count of earlier partitions. Both steps are materialized, so task retries see the same numbers.
    """
    row_id = temp_column_name(df, "row")
    df = materialize(df.withColumn(row_id, F.monotonically_increasing_id()))
    sort_keys = df.select(
        *(key.alias(f"key_{i}") for i, key in enumerate(order)), row_id
    )
    positions = materialize(
        sort_keys.sort(*sort_keys.columns).select(
            row_id,
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("at"),
        )
    )
    block_stats = positions.groupBy("block").agg(
        F.count("*").alias("rows"), F.min("at").alias("first")
    )
    preceding_count = F.sum("rows").over(Window.orderBy("block")) - F.col("rows")
    # Safe to broadcast: one row per shuffle partition.
    offsets = F.broadcast(
        block_stats.select("block", (preceding_count - F.col("first")).alias("shift"))
    )
    ranks = positions.join(offsets, "block").select(
        row_id, (F.col("at") + F.col("shift")).alias(output_col)
    )
    # Avoid a broadcast: the ranks grow with the input but compress so well that they look small.
    return df.drop(output_col).join(ranks.hint("shuffle_hash"), row_id).drop(row_id)


def with_previous_value(
    df: DataFrame, keys: Sequence[str], block: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` per key, ordered by `block` and then `order`."""
    block_window = Window.partitionBy(*keys, *block).orderBy(order)
    is_head = F.row_number().over(block_window) == 1
    lagged = df.select(
        "*",
        is_head.alias("_is_head"),
        F.when(is_head, F.last(value_col).over(_with_unbounded_frame(block_window)))
        .otherwise(F.lag(value_col).over(block_window))
        .alias("previous"),
    )
    prev_block_value = F.lag("previous").over(
        _block_heads_window(keys, block).orderBy(*block)
    )
    previous = F.when(F.col("_is_head"), prev_block_value).otherwise(F.col("previous"))
    return lagged.withColumn("previous", previous).drop("_is_head")


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: str,
    tracked: Sequence[str],
    stamp: str,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of equal `tracked` values for each key.

    Rows are ordered by `block` and then `order`, and comparisons are null-safe. `version_no` starts
    at 1. `valid_from` is the `stamp` of the version's first row, and `valid_to` is that of the next
    version, or null for the current one. `stamp` must not be null.
    """
    block_window = Window.partitionBy(*keys, *block).orderBy(order)
    state = F.struct(*tracked)
    prev_state = F.lag(state).over(block_window)
    # Keep each block's head and every change. Whether the head is a change is determined below.
    block_changes = (
        df.select(
            "*",
            prev_state.isNull().alias("_is_head"),
            state.eqNullSafe(prev_state).alias("_same"),
        )
        .filter("NOT _same")
        .select(
            "*",
            (F.row_number().over(block_window) - 1).alias("_change_no"),
            (F.count("*").over(_with_unbounded_frame(block_window)) - 1).alias(
                "_changes"
            ),
            F.when(
                F.col("_is_head"),
                F.last(state).over(_with_unbounded_frame(block_window)),
            ).alias("_last"),
            F.lead(stamp).over(block_window).alias("_next"),
        )
    )

    heads_window = _block_heads_window(keys, block)
    forward_window = heads_window.orderBy(*block).rowsBetween(
        Window.unboundedPreceding, 0
    )
    backward_window = heads_window.orderBy(*map(F.desc, block)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = F.col("_is_head") & state.eqNullSafe(
        F.lag("_last").over(heads_window.orderBy(*block))
    )
    running_version_count = F.sum(
        F.col("_starts").cast("long") + F.col("_changes")
    ).over(forward_window)
    first_valid_from = F.when(F.col("_starts"), F.col(stamp)).otherwise(F.col("_next"))
    linked = block_changes.withColumn("_starts", ~is_continuation).select(
        "*",
        (running_version_count - F.col("_changes")).alias("_head_version"),
        F.last(first_valid_from, ignorenulls=True)
        .over(backward_window)
        .alias("_after_block"),
    )

    version_no = F.first("_head_version").over(block_window) + F.col("_change_no")
    versions = linked.select(
        *keys,
        version_no.cast("int").alias("version_no"),
        *tracked,
        F.col(stamp).alias("valid_from"),
        F.coalesce("_next", F.first("_after_block").over(block_window)).alias(
            "valid_to"
        ),
        "_starts",
    )
    return versions.filter("_starts").drop("_starts")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _block_heads_window(keys: Sequence[str], block: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, F.when(~F.col("_is_head"), F.xxhash64(*block)))
