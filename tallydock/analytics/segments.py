"""Cluster stores by their hourly distribution of visits."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.analytics.readings import get_current_readings
from tallydock.storage import truncate_lineage


def compute_day_profiles(reports: DataFrame, min_readings: int = 100) -> DataFrame:
    """Return total `visits` and a `profile` of 24 hourly shares per store with enough readings."""
    visits_by_hour = F.map_from_entries(F.collect_list(F.struct("hour_no", "visits")))
    return (
        get_current_readings(reports)
        .groupBy("store_code", "hour_no")
        .agg(F.sum("visit_count").alias("visits"), F.count("*").alias("readings"))
        .groupBy("store_code")
        .agg(
            visits_by_hour.alias("by_hour"),
            F.sum("visits").alias("visits"),
            F.sum("readings").alias("readings"),
        )
        .filter((F.col("readings") >= min_readings) & (F.col("visits") > 0))
        .selectExpr(
            "store_code",
            "visits",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / visits) AS profile",
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 2, seed: int = 0
) -> DataFrame:
    """Add a zero-based `segment_no` using the best of `num_runs` k-means fits on `profile`."""
    points = truncate_lineage(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if len(points.select("profile").distinct().take(2)) < 2:
        return points.drop("features").withColumn("segment_no", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        tol=1e-7,
        maxIter=100,
        predictionCol="segment_no",
    )
    models = [kmeans.setSeed(seed + run).fit(points) for run in range(num_runs)]
    return max(models, key=_score_clustering).transform(points).drop("features")


def _score_clustering(model: KMeansModel) -> tuple[int, float]:
    summary = model.summary
    return sum(size > 0 for size in summary.clusterSizes), -summary.trainingCost


def compute_segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return `store_count` and the unweighted `mean_share` for each segment and `hour_no`."""
    return (
        assignments.select(
            "segment_no", F.posexplode("profile").alias("hour_no", "share")
        )
        .groupBy("segment_no", "hour_no")
        .agg(F.count("*").alias("store_count"), F.avg("share").alias("mean_share"))
    )
