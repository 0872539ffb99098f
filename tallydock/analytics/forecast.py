"""Forecast hourly visits from each store's daily and weekly seasonality.

On the ln(1 + visits) scale, a store's total is modelled as an hourly level plus a weekday effect.
Both are medians, as in Tukey's median polish, so they are robust to counter spikes and spurious
zeros.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.analytics.readings import STORE_HOUR_KEYS


def fit_seasonal_model(hourly_totals: DataFrame) -> DataFrame:
    """Fit the model and return one row per store with `levels`, `effects` and `median_visits`."""

    def median_by(value: Column, key_col: str) -> Column:
        return F.median(value).over(Window.partitionBy("store_code", key_col))

    def collect_map(key_col: str, value_col: str) -> Column:
        # The map has at most 24 entries because all rows with the same key share one value.
        return F.map_from_entries(F.collect_set(F.struct(key_col, value_col)))

    return (
        hourly_totals.repartition("store_code")
        .withColumn("weekday", F.weekday("visit_day"))
        .withColumn("level", median_by(F.log1p("visits"), "hour_no"))
        .withColumn("effect", median_by(F.log1p("visits") - F.col("level"), "weekday"))
        .groupBy("store_code")
        .agg(
            collect_map("hour_no", "level").alias("levels"),
            collect_map("weekday", "effect").alias("effects"),
            F.median("visits").alias("median_visits"),
        )
    )


def _predicted_visits() -> Column:
    level = F.coalesce(F.try_element_at("levels", "hour_no"), F.log1p("median_visits"))
    effect = F.coalesce(F.try_element_at("effects", F.weekday("visit_day")), F.lit(0.0))
    return F.greatest(F.expm1(level + effect), F.lit(0.0)).alias("predicted")


def backtest(hourly_totals: DataFrame, split_date: datetime.date) -> DataFrame:
    """Train on the totals before `split_date` and predict those on or after it.

    Each row has the `actual` total, the `predicted` total and the store's median as a `baseline`.
    """
    is_train = F.col("visit_day") < split_date
    held_out = hourly_totals.filter(~is_train).join(
        fit_seasonal_model(hourly_totals.filter(is_train)), "store_code"
    )
    actual = F.col("visits").alias("actual")
    baseline = F.col("median_visits").alias("baseline")
    return held_out.select(*STORE_HOUR_KEYS, actual, _predicted_visits(), baseline)


def compute_forecast_errors(backtest_results: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and the baseline on the ln(1 + visits) scale."""
    errors = backtest_results.selectExpr(
        "avg(abs(log1p(predicted) - log1p(actual))) AS model_error",
        "avg(abs(log1p(baseline) - log1p(actual))) AS baseline_error",
    )
    return errors.first().asDict()


def forecast_visits(
    hourly_totals: DataFrame, start_date: datetime.date, horizon_days: int = 7
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` for each hour a store reported before then."""
    dates = F.sequence(
        F.lit(start_date), F.lit(start_date + datetime.timedelta(horizon_days - 1))
    )
    return (
        fit_seasonal_model(hourly_totals.filter(F.col("visit_day") < start_date))
        .withColumn("visit_day", F.explode(dates))
        .withColumn("hour_no", F.explode(F.map_keys("levels")))
        .select(*STORE_HOUR_KEYS, _predicted_visits())
    )
