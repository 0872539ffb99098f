"""Store traffic reports: daily trends, weekday and hour profiles, and area rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.analytics.readings import (
    STORE_DAY_KEYS,
    compute_hourly_totals,
    get_current_readings,
    sum_visits,
)
from tallydock.analytics.stores import with_store_details


def compute_daily_trend(reports: DataFrame) -> DataFrame:
    """Return daily `visits` per store with `peak_hour`, `week_before` and the trailing `mean_7d`.

    Peak ties go to the earliest hour. Days without readings are omitted rather than treated as 0.
    """
    store_window = Window.partitionBy("store_code").orderBy(F.unix_date("visit_day"))
    # A numeric key avoids the sort that a struct key requires. Use decimal, as a long could overflow.
    rank_key = F.col("visits").cast("decimal(19,0)") * 24 - F.col("hour_no")
    return (
        compute_hourly_totals(reports, in_blocks=True)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.sum("visits").alias("visits"),
            F.max_by("hour_no", rank_key).alias("peak_hour"),
        )
        .select(
            "*",
            F.max("visits")
            .over(store_window.rangeBetween(-7, -7))
            .alias("week_before"),
            F.avg("visits").over(store_window.rangeBetween(-6, 0)).alias("mean_7d"),
        )
    )


def compute_weekday_hour_profile(reports: DataFrame) -> DataFrame:
    """Return `day_count`, `mean_visits` and `store_share` by store, weekday (Monday = 1) and hour."""
    store_visits = F.sum("visits").over(Window.partitionBy("store_code"))
    return (
        compute_hourly_totals(reports)
        .groupBy(
            "store_code", (F.weekday("visit_day") + 1).alias("weekday_no"), "hour_no"
        )
        .agg(
            F.count("*").cast("int").alias("day_count"), F.sum("visits").alias("visits")
        )
        .withColumn("mean_visits", F.col("visits") / F.col("day_count"))
        .withColumn("store_share", F.try_divide("visits", store_visits))
        .drop("visits")
    )


def compute_area_rollup(reports: DataFrame, store_master: DataFrame) -> DataFrame:
    """Aggregate `visits` and `store_count` by week, area and store type, with subtotals.

    `level_no` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    rollup_columns = ["week_start", "area", "store_type"]
    week_start = F.date_sub("visit_day", F.weekday("visit_day")).alias("week_start")
    weekly_visits = sum_visits(get_current_readings(reports), "store_code", week_start)
    return (
        with_store_details(weekly_visits, store_master, "area", "store_type")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level_no"),
            F.sum("visits").alias("visits"),
            F.count_distinct("store_code").alias("store_count"),
        )
        .select("level_no", *rollup_columns, "visits", "store_count")
    )
