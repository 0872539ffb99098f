"""Fold assignment and stratified sampling of labelled training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import materialize


def assign_fold(num_folds: int) -> Column:
    """Return the fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`. Null for null ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_per_label(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct (`doc_id`, `label`) rows per label, using a hash of the id.

    Each label is downsampled to about twice the limit before partitioning by label. This avoids
    skew, so a dominant label costs no more than a rare one.
    """
    rows = labelled.select("doc_id", "label").dropna().distinct()
    label_counts = materialize(rows.groupBy("label").agg(F.count("*").alias("total")))
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    candidates = rows.join(broadcast_if_small(label_counts), "label").filter(
        sample_key * F.col("total") < 2 * limit + 64
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    sampled = candidates.withColumn("place", row_number).filter(F.col("place") <= limit)
    return sampled.select("doc_id", "label")
