"""Data quality checks for visit reports: store coverage, reporting gaps and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.analytics.readings import compute_hourly_totals, get_valid_reports


def compute_store_coverage(reports: DataFrame, store_master: DataFrame) -> DataFrame:
    """Return row counts and match status for each non-empty store code in either table.

    `outcome` is "unknown" if the code has no master row, "silent" if it has no reports, and
    "matched" otherwise.
    """
    report_stats = (
        reports.filter("store_code != ''")
        .groupBy("store_code")
        .agg(F.count("*").alias("reports"), F.max("received_at").alias("last_received"))
    )
    master_counts = (
        store_master.filter("store_code != ''").groupBy("store_code").count()
    )
    return report_stats.join(master_counts, "store_code", "full").selectExpr(
        "store_code",
        "coalesce(reports, 0) AS visit_rows",
        "coalesce(count, 0) AS master_rows",
        """CASE WHEN count IS NULL THEN 'unknown' WHEN reports IS NULL THEN 'silent'
                ELSE 'matched' END AS outcome""",
        "last_received",
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Return each range of missing days between a counter's valid reports."""
    reported_days = (
        get_valid_reports(reports).select("counter_id", "visit_day").distinct()
    )
    previous_day = F.lag("visit_day").over(
        Window.partitionBy("counter_id").orderBy("visit_day")
    )
    return (
        reported_days.withColumn("covered_before", previous_day)
        .selectExpr(
            "counter_id",
            "date_add(covered_before, 1) AS gap_start",
            "date_sub(visit_day, 1) AS gap_end",
            "datediff(visit_day, covered_before) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def detect_hourly_outliers(
    reports: DataFrame, mad_threshold: float = 6, min_days: int = 7
) -> DataFrame:
    """Return hourly totals more than `mad_threshold` MADs from the median for that store and hour.

    The median and the median absolute deviation (MAD) are robust to the spikes being detected. The
    MAD is floored at 1, and hours observed on fewer than `min_days` days are skipped.
    """
    store_hour_window = Window.partitionBy("store_code", "hour_no")
    abs_deviation = F.abs(F.col("visits") - F.col("median_visits"))
    return (
        compute_hourly_totals(reports)
        .withColumn("days", F.count("*").over(store_hour_window))
        .withColumn("median_visits", F.median("visits").over(store_hour_window))
        .filter(F.col("days") >= min_days)
        .withColumn("median_deviation", F.median(abs_deviation).over(store_hour_window))
        .filter(
            abs_deviation > mad_threshold * F.greatest("median_deviation", F.lit(1.0))
        )
        .drop("days")
    )


def estimate_count_quantiles(
    reports: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return each store's `row_count` and approximate `p50`, `p90` and `p99` of reported counts.

    Each estimate is an observed value with a rank error of at most `relative_error * row_count`.
    """
    quantiles = F.percentile_approx(
        "visit_count", [0.5, 0.9, 0.99], int(1 / relative_error)
    )
    return (
        reports.filter("store_code != '' AND visit_count >= 0")
        .groupBy("store_code")
        .agg(F.count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "store_code", "row_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
