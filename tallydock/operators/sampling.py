"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, key: str, stratum: str, fraction: float, seed: int
) -> DataFrame:
    """Sample `fraction` of each stratum, rounded to the nearest row, with a minimum of one.

    `key` must be unique. Rows with the lowest seeded key hashes are selected, so row order does not
    matter. Rows are ranked within buckets of the hash range, so no task sorts a whole stratum.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    # Wrap the stratum in a struct to make the join null-safe.
    hashed = df.select(
        "*",
        F.struct(stratum).alias("_stratum"),
        F.shiftright(key_hash, 64 - _BUCKET_BITS).alias("_bucket"),
        key_hash.alias("_draw"),
    )
    stratum_window = Window.partitionBy("_stratum")
    sample_size = F.greatest(
        F.round(F.sum("count").over(stratum_window) * fraction), F.lit(1)
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quotas = (
        hashed.groupBy("_stratum", "_bucket")
        .count()
        .select("_stratum", "_bucket", (sample_size - preceding_count).alias("_quota"))
        .filter("_quota > 0")
    )
    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy("_draw", key)
    return (
        hashed.join(quotas, ["_stratum", "_bucket"])
        .withColumn("_rank", F.row_number().over(bucket_window))
        .filter("_rank <= _quota")
        .select(*df.columns)
    )
