"""Normalize misformatted visit reports and interpolate across short counter outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallydock.analytics.readings import get_current_readings
from tallydock.functions.casts import cast_text, is_full_match
from tallydock.operators.joins import join_lookup

STORE_CODE_DIGITS = 7
MAX_OUTAGE_DAYS = 7


def repair_reports(reports: DataFrame, store_master: DataFrame) -> DataFrame:
    """Return all reports with the store code, date and hour normalized where unambiguous.

    A code is zero-padded only if the store master contains the padded value but not the raw one.
    `repaired_fields` lists the changed columns, and the `raw` struct holds the original values.
    """
    known_codes = store_master.select("store_code").dropna().distinct()
    code = F.trim("store_code")
    is_numeric = is_full_match(code, f"[0-9]{{1,{STORE_CODE_DIGITS}}}")
    df = reports.withColumn(
        "padded", F.when(is_numeric, F.lpad(code, STORE_CODE_DIGITS, "0"))
    )
    for name in ("store_code", "padded"):
        df = join_lookup(
            df, known_codes.toDF(name).withColumn(f"has_{name}", F.lit(True)), name
        )
    corrections = {
        "store_code": F.expr("if(has_padded AND has_store_code IS NULL, padded, NULL)"),
        "visit_date": _normalize_date(F.trim("visit_date")),
        "visit_hour": _normalize_hour(F.trim("visit_hour")),
    }
    repaired = df.withColumn("raw", F.struct(*corrections)).withColumns(
        {name: F.coalesce(value, name) for name, value in corrections.items()}
    )
    changed_names = (
        F.when(F.col(name) != F.col("raw")[name], name) for name in corrections
    )
    repaired_fields = F.concat_ws(",", *changed_names).alias("repaired_fields")
    return repaired.select(
        *reports.drop("repaired_fields").columns, repaired_fields, "raw"
    )


def _normalize_date(text: Column) -> Column:
    hyphenated = F.regexp_replace(
        text,
        r"\A([0-9]{4})(?:([0-9]{2})([0-9]{2})|/([0-9]{1,2})/([0-9]{1,2}))\z",
        "$1-$2$4-$3$5",
    )
    padded = F.regexp_replace(hyphenated, r"-(?=[0-9](?:-|\z))", "-0")
    return cast_text(padded, DateType()).cast("string")


def _normalize_hour(text: Column) -> Column:
    hour = F.lpad(F.substring_index(text, ":", 1), 2, "0")
    return F.when(is_full_match(text, "(?:[01]?[0-9]|2[0-3])(?::00)?"), hour)


def fill_gaps(reports: DataFrame, max_gap_days: int = MAX_OUTAGE_DAYS) -> DataFrame:
    """Return the readings plus estimates for each counter's missing days, flagged `is_filled`.

    Estimates are linearly interpolated between readings for the same store, counter and hour that
    are at most `max_gap_days` apart. Each series has one row per day, so there are no hot keys.
    """
    series_window = Window.partitionBy("counter_id", "store_code", "hour_no").orderBy(
        "visit_day"
    )
    days_to_next = F.datediff(F.lead("visit_day").over(series_window), "visit_day")
    count_delta = F.lead("visit_count").over(series_window) - F.col("visit_count")
    intervals = get_current_readings(reports).withColumns(
        {
            "days": F.when(days_to_next <= max_gap_days, days_to_next).otherwise(1),
            "rise": count_delta.cast("double"),
        }
    )
    return intervals.withColumn(
        "step", F.explode(F.expr("sequence(0, days - 1)"))
    ).selectExpr(
        "store_code",
        "counter_id",
        "date_add(visit_day, step) AS visit_day",
        "hour_no",
        "visit_count + if(step = 0, 0D, rise * step / days) AS visits",
        "step > 0 AS is_filled",
    )
