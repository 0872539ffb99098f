"""Plans that clean, merge, validate and analyze the hourly reports from visit counters."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock.analytics import forecast, quality, traffic
from tallydock.analytics.readings import STORE_DAY_KEYS, compute_hourly_totals
from tallydock.jobs import recounts, visits
from tallydock.operators.profile import profile_columns
from tallydock.plans import shared_sql as sql
from tallydock.plans.sandbox import Sandbox, read_raw_table
from tallydock.schemas import VISIT_COLUMNS
from tallydock.sources.csv import ORIGIN_COLUMNS

_FOURTH_WEEK_START = datetime.datetime(2024, 2, 26)


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "visit_counts")


INVALID_REPORTS_SQL = f"""
SELECT * EXCLUDE (visit_day, hour_no, is_valid), concat_ws(',',
    if(store_code <> '', NULL, 'store_code'), if(visit_day IS NULL, 'visit_date', NULL),
    if(hour_no IS NULL, 'visit_hour', NULL), if(visit_count >= 0, NULL, 'visit_count')
) AS failed_fields
FROM {sql.VALIDATED_REPORTS} WHERE NOT is_valid"""


def invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid reports to a clean table and return the quarantined invalid reports."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.job("validate")
    visits.validate_visits(
        job, sandbox.database, sandbox.register("visit_counts"), "clean_visits"
    )
    return job.quarantine("invalid_reports")


NORMALIZED_REPORTS_SQL = f"""
WITH parts AS (
    SELECT *, trim(store_code, ' ') AS code, trim(visit_date, ' ') AS day,
        nullif(regexp_extract(visit_hour, '^ *([01]?[0-9]|2[0-3])(:00)? *$', 1), '') AS hour,
        CASE WHEN regexp_full_match(day, '[0-9]{{8}}') THEN [day[1:4], day[5:6], day[7:8]]
            WHEN regexp_full_match(day, '[0-9]{{4}}((-[0-9]{{1,2}}){{2}}|(/[0-9]{{1,2}}){{2}})')
            THEN regexp_split_to_array(day, '[-/]') END AS ymd,
        ymd[1] || '-' || lpad(ymd[2], 2, '0') || '-' || lpad(ymd[3], 2, '0') AS standard
    FROM visit_counts),
known AS (SELECT store_code FROM store_master WHERE store_code IS NOT NULL),
mended AS (
    SELECT *, coalesce(lpad(hour, 2, '0'), visit_hour) AS new_hour,
        if({sql.try_cast_date("standard")} IS NULL, visit_date, standard) AS new_date,
        if(regexp_full_match(code, '[0-9]{{1,7}}') AND lpad(code, 7, '0') IN (FROM known)
            AND store_code NOT IN (FROM known), lpad(code, 7, '0'), store_code) AS new_code
    FROM parts)
SELECT new_date AS visit_date, week_name, new_hour AS visit_hour, visit_count,
    new_code AS store_code, counter_id, received_at,
    concat_ws(',', if(new_code <> mended.store_code, 'store_code', NULL),
        if(new_date <> mended.visit_date, 'visit_date', NULL),
        if(new_hour <> mended.visit_hour, 'visit_hour', NULL)) AS repaired_fields
FROM mended"""


def repaired_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize store codes, dates and hours to their canonical formats."""
    sandbox = Sandbox(spark, data_dir)
    source_tables = sandbox.register("visit_counts"), sandbox.register("store_master")
    visits.repair_visits(
        sandbox.job("repair"), sandbox.database, *source_tables, "repaired"
    )
    return sandbox.table("repaired")


IMPUTED_READINGS_SQL = f"""
SELECT store_code, counter_id, visit_day + step::INT AS visit_day, hour_no,
    visit_count + if(step = 0, 0, rise::DOUBLE * step / days) AS visits, step > 0 AS is_filled
FROM (
    SELECT *, unnest(range(if(days <= 7, days, 1))) AS step
    FROM (
        SELECT *, lead(visit_day) OVER series - visit_day AS days,
            lead(visit_count) OVER series - visit_count AS rise
        FROM {sql.READINGS}
        WINDOW series AS (PARTITION BY store_code, counter_id, hour_no ORDER BY visit_day)))"""


def imputed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps between readings up to a week apart and flag the imputed rows."""
    sandbox = Sandbox(spark, data_dir)
    visits.fill_visit_gaps(
        sandbox.job("fill"),
        sandbox.database,
        sandbox.register("visit_counts"),
        "filled",
    )
    return sandbox.table("filled")


CORRECTED_READINGS_SQL = f"""
SELECT store_code, counter_id, visit_day, hour_no, visit_count, received_at, version_count
FROM {sql.READINGS} NATURAL JOIN (
    SELECT store_code, counter_id, visit_day, hour_no,
        count(DISTINCT (received_at, visit_count))::INT AS version_count
    FROM {sql.VALIDATED_REPORTS} WHERE is_valid GROUP BY ALL)"""


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports and corrections, keeping the latest reading per counter and hour."""
    sandbox = Sandbox(spark, data_dir)
    reports_table = sandbox.register("visit_counts")
    visits.apply_corrections(
        sandbox.job("correct"), sandbox.database, reports_table, "readings"
    )
    return sandbox.table("readings")


RECOUNTED_TOTALS_SQL = f"""
WITH recounts AS (
    SELECT store_code, visit_day, visit_hour::INT AS hour_no, visits
    FROM (
        SELECT *, {sql.try_cast_date("visit_date")} AS visit_day,
            {sql.try_cast_bigint("visit_count")} AS visits
        FROM {sql.csv_table("visit_files", *VISIT_COLUMNS)})
    WHERE store_code <> '' AND visit_day IS NOT NULL AND visits >= 0
        AND regexp_full_match(visit_hour, '[01][0-9]|2[0-3]')
    {sql.qualify_latest_record("store_code", "visit_day", "visit_hour")})
SELECT store_code, visit_day, hour_no, coalesce(recounts.visits, totals.visits) AS visits,
    if(recounts.visits IS NULL, 'table', 'file') AS origin
FROM recounts FULL JOIN {sql.HOURLY_TOTALS} AS totals USING (store_code, visit_day, hour_no)"""


def recounted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly counter totals, then upsert the recounts submitted by stores."""
    sandbox = Sandbox(spark, data_dir)
    reports_table = sandbox.register("visit_counts")
    totals_path = sandbox.path("totals")
    recounts.store_counter_totals(
        sandbox.job("totals"), sandbox.database, reports_table, totals_path
    )
    recounts.merge_recounts(
        sandbox.job("recounts"), sandbox.restore("visit_files"), totals_path
    )
    return recounts.hourly_totals_table(spark, totals_path).read().drop(*ORIGIN_COLUMNS)


BACKFILLED_DAYS_SQL = f"""
SELECT store_code, visit_day, sum(visit_count)::BIGINT AS visits,
    if(max(max(received_at)) OVER (PARTITION BY visit_day) >= '{_FOURTH_WEEK_START}', 2, 1) AS load_no
FROM {sql.READINGS} GROUP BY store_code, visit_day"""


def backfilled_days(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = _FOURTH_WEEK_START
) -> DataFrame:
    """Load daily totals up to `cutoff`, then backfill only the dates affected by later reports."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.job("daily")
    reports_table = sandbox.register("visit_counts")
    visits.rebuild_days(
        job, sandbox.database, reports_table, "daily", load_no=1, received_before=cutoff
    )
    visits.rebuild_days(
        job, sandbox.database, reports_table, "daily", load_no=2, received_from=cutoff
    )
    return sandbox.table("daily").select(*STORE_DAY_KEYS, "visits", "load_no")


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
        max(length(cell))::INT AS max_length, first(cell ORDER BY times DESC, cell) AS top_value,
        nullif(max(times), 0) AS top_count
    FROM (
        SELECT {name}::VARCHAR AS cell, count({name}) OVER (PARTITION BY {name}) AS times
        FROM visit_counts)"""
    for name in VISIT_COLUMNS
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five exported columns to help define a column mapping."""
    return profile_columns(_read_reports(spark, data_dir), VISIT_COLUMNS)


STORE_COVERAGE_SQL = """
SELECT store_code, count(received_at) AS visit_rows, count(entry_no) AS master_rows,
    CASE WHEN master_rows = 0 THEN 'unknown' WHEN visit_rows = 0 THEN 'silent'
        ELSE 'matched' END AS outcome,
    max(received_at) AS last_received
FROM (FROM visit_counts UNION ALL BY NAME FROM store_master)
WHERE store_code <> '' GROUP BY store_code"""


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown store codes, stores with no reports and duplicate store master entries."""
    master_df = read_raw_table(spark, data_dir, "store_master")
    return quality.compute_store_coverage(_read_reports(spark, data_dir), master_df)


MISSING_DAYS_SQL = f"""
SELECT counter_id, visit_day + 1 AS gap_start,
    lead(visit_day) OVER (PARTITION BY counter_id ORDER BY visit_day) - 1 AS gap_end,
    (gap_end - visit_day)::INT AS gap_days
FROM (SELECT DISTINCT counter_id, visit_day FROM {sql.VALIDATED_REPORTS} WHERE is_valid)
QUALIFY gap_days > 0"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each counter's reporting gaps as date ranges, so the data can be requested again."""
    return quality.find_reporting_gaps(_read_reports(spark, data_dir))


HOURLY_OUTLIERS_SQL = f"""
SELECT *, median(abs(visits - median_visits)) OVER w AS median_deviation
FROM (
    SELECT *, median(visits) OVER w AS median_visits FROM {sql.HOURLY_TOTALS}
    WINDOW w AS (PARTITION BY store_code, hour_no) QUALIFY count(*) OVER w >= 7)
WINDOW w AS (PARTITION BY store_code, hour_no)
QUALIFY abs(visits - median_visits) > 6 * greatest(median_deviation, 1)"""


def hourly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag totals far from the store's median for that hour, such as spikes and false zeros."""
    return quality.detect_hourly_outliers(_read_reports(spark, data_dir))


def visit_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of counts per store to set validation thresholds."""
    return quality.estimate_count_quantiles(_read_reports(spark, data_dir))


DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT store_code, visit_day, sum(visits)::BIGINT AS visits,
        first(hour_no ORDER BY visits DESC, hour_no) AS peak_hour
    FROM {sql.HOURLY_TOTALS} GROUP BY ALL)
SELECT today.*, max(other.visits) FILTER (other.visit_day = today.visit_day - 7) AS week_before,
    avg(other.visits) FILTER (other.visit_day > today.visit_day - 7) AS mean_7d
FROM days AS today JOIN days AS other ON other.store_code = today.store_code
    AND other.visit_day BETWEEN today.visit_day - 7 AND today.visit_day
GROUP BY ALL"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visits per store with peak hour, 7-day lag and 7-day rolling mean."""
    return traffic.compute_daily_trend(_read_reports(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT store_code, isodow(visit_day)::INT AS weekday_no, hour_no,
    count(DISTINCT visit_day)::INT AS day_count, sum(visit_count) / day_count AS mean_visits,
    sum(visit_count) / nullif(sum(sum(visit_count)) OVER (PARTITION BY store_code), 0)
        AS store_share
FROM {sql.READINGS} GROUP BY store_code, weekday_no, hour_no"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's mean visits by weekday and hour."""
    return traffic.compute_weekday_hour_profile(_read_reports(spark, data_dir))


AREA_ROLLUP_SQL = f"""
SELECT (3 - grouping(week_start) - grouping(area) - grouping(store_type))::INT AS level_no,
    week_start, area, store_type, sum(visit_count)::BIGINT AS visits,
    count(DISTINCT store_code) AS store_count
FROM (SELECT *, date_trunc('week', visit_day)::DATE AS week_start FROM {sql.READINGS})
    LEFT JOIN {sql.LATEST_STORE_ENTRIES} USING (store_code)
GROUP BY ROLLUP (week_start, area, store_type) HAVING count(*) > 0"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly visits by area and store type, with subtotals."""
    master_df = read_raw_table(spark, data_dir, "store_master")
    return traffic.compute_area_rollup(_read_reports(spark, data_dir), master_df)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = _FOURTH_WEEK_START.date(),
) -> DataFrame:
    """Train on hourly totals before `start_date` and return the forecast alongside the actuals."""
    sandbox = Sandbox(spark, data_dir)
    reports_table = sandbox.register("visit_counts")
    visits.backtest_forecast(
        sandbox.job("forecast"), sandbox.database, reports_table, "forecast", start_date
    )
    return sandbox.table("forecast").drop("baseline")


def next_week_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2024, 3, 4),
) -> DataFrame:
    """Forecast visits per opening hour for the week from `start_date`, which has no actuals yet."""
    return forecast.forecast_visits(
        compute_hourly_totals(_read_reports(spark, data_dir)), start_date
    )


def traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their hourly visit distribution."""
    sandbox = Sandbox(spark, data_dir)
    reports_table = sandbox.register("visit_counts")
    visits.segment_stores(
        sandbox.job("segment"), sandbox.database, reports_table, "segments", "profiles"
    )
    return sandbox.table("segments")
