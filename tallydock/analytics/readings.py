"""Validate and deduplicate raw door counter reports into one reading per counter and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallydock.functions.casts import cast_text
from tallydock.operators.hours import aggregate_in_blocks
from tallydock.operators.latest import get_latest_records

STORE_DAY_KEYS = ["store_code", "visit_day"]
STORE_HOUR_KEYS = ["store_code", "visit_day", "hour_no"]
# counter_id comes first because sorts compare the leading key first and a store may have many counters.
COUNTER_HOUR_KEYS = ["counter_id", "store_code", "visit_day", "hour_no"]
DEDUP_ORDER_COLUMNS = ["received_at", "visit_count"]

_HOURS = [f"{hour:02}" for hour in range(24)]


def _rules() -> dict[str, Column]:
    return {
        "store_code": F.col("store_code") != "",
        "visit_date": cast_text(F.col("visit_date"), DateType()).isNotNull(),
        "visit_hour": F.col("visit_hour").isin(_HOURS),
        "visit_count": F.col("visit_count") >= 0,
    }


def is_valid() -> Column:
    """Check that a report has a store code, a valid date, an hour 00-23 and a non-negative count.

    Values are not trimmed or repaired. Evaluates to false or null for an invalid report.
    """
    has_store, has_date, has_hour, has_count = _rules().values()
    return has_store & has_count & has_hour & has_date


def failed_fields() -> Column:
    """Return the comma-separated columns that fail validation, or an empty string if none do."""
    return F.concat_ws(
        ",", *(F.when(~rule.eqNullSafe(True), name) for name, rule in _rules().items())
    )


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the valid reports, with the date and hour cast to `visit_day` and `hour_no`."""
    typed_columns = {
        "visit_day": F.col("visit_date").try_cast("date"),
        "hour_no": F.col("visit_hour").try_cast("int"),
    }
    valid_reports = reports.filter(is_valid()).withColumns(typed_columns)
    return valid_reports.drop("visit_date", "week_name", "visit_hour")


def deduplicate_reports(typed_reports: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Keep the last received report per store, counter and hour, breaking ties by highest count."""
    versions = typed_reports.select(*COUNTER_HOUR_KEYS, *DEDUP_ORDER_COLUMNS)
    return get_latest_records(
        versions, COUNTER_HOUR_KEYS, DEDUP_ORDER_COLUMNS, in_blocks=in_blocks
    )


def get_current_readings(reports: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Validate, then deduplicate raw reports, so an invalid report never supersedes a valid one."""
    return deduplicate_reports(get_valid_reports(reports), in_blocks)


def get_readings_with_version_counts(reports: DataFrame) -> DataFrame:
    """Return the current readings, each with a `version_count` of its distinct valid reports."""
    versions = (
        get_valid_reports(reports)
        .select(*COUNTER_HOUR_KEYS, *DEDUP_ORDER_COLUMNS)
        .distinct()
    )
    readings = get_latest_records(
        versions,
        COUNTER_HOUR_KEYS,
        DEDUP_ORDER_COLUMNS,
        {"version_count": F.count("*").cast("int")},
    )
    return readings.select(
        "store_code",
        "counter_id",
        "visit_day",
        "hour_no",
        *reversed(DEDUP_ORDER_COLUMNS),
        "version_count",
    )


def sum_visits(
    readings: DataFrame, *keys: str | Column, in_blocks: bool = False
) -> DataFrame:
    """Sum readings by `keys` as `visits`. For hourly keys, `in_blocks` shuffles rows in blocks."""
    if in_blocks:
        return aggregate_in_blocks(
            readings, keys, F.sum, F.col("visit_count"), "visits"
        )
    return readings.groupBy(*keys).agg(F.sum("visit_count").alias("visits"))


def compute_hourly_totals(reports: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Return total `visits` per store, day and hour.

    A store has at most 24 rows per day regardless of its number of counters, so per-store windows
    and exact medians are safe on the result. `in_blocks` returns the same rows with less shuffle,
    but prevents pushdown of later filters on the day; see `aggregate_in_blocks`.
    """
    return sum_visits(
        get_current_readings(reports, in_blocks), *STORE_HOUR_KEYS, in_blocks=in_blocks
    )
