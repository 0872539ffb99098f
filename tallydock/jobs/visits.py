"""Jobs for the catalog table of hourly visit reports."""

import datetime
from collections.abc import Sequence

from pyspark.sql import functions as F

from tallydock import storage
from tallydock.analytics import forecast, readings, repairs, segments
from tallydock.analytics.stores import with_store_details
from tallydock.functions.calendar import distinct_days, local_time
from tallydock.operators.mapping import FieldMapping, apply_mapping
from tallydock.runs import Job, VerificationError
from tallydock.schemas import VISIT_MAPPING
from tallydock.sinks.catalog import replace_partitions, replace_table
from tallydock.sinks.files import write_csv, get_writer_options
from tallydock.sources.catalog import read_table
from tallydock.streaming.feeds import read_table_stream, build_file_sink_writer


def export_visits(
    job: Job,
    database: str,
    table: str,
    output_path: str,
    mapping: Sequence[FieldMapping] = VISIT_MAPPING,
    separator: str = ",",
    header: bool = True,
) -> None:
    """Export a table as CSV in one stage using a field mapping (the five visit columns by default)."""
    with job.run():
        mapped_df = apply_mapping(read_table(job.spark, database, table), mapping)
        write_csv(mapped_df, output_path, separator, header)


def export_visits_with_stores(
    job: Job, database: str, table: str, stores_table: str, output_path: str
) -> None:
    """Export the mapped visits as CSV, enriched with each store's name, area and type."""
    with job.run():
        visits_df = apply_mapping(read_table(job.spark, database, table), VISIT_MAPPING)
        master_df = read_table(job.spark, database, stores_table)
        write_csv(
            with_store_details(
                visits_df, master_df, "store_name", "area", "store_type"
            ),
            output_path,
        )


def export_new_visits(job: Job, database: str, table: str, output_path: str) -> None:
    """Export rows appended since the last run as CSV, exactly once and tagged with `run_no`.

    The checkpoint tracks data files rather than timestamps, so late-arriving rows are not missed.
    """
    with job.run() as run:
        stream_df = read_table_stream(job.spark, database, table)
        visits_df = apply_mapping(stream_df, VISIT_MAPPING).withColumn(
            "run_no", F.lit(run.number)
        )
        writer = build_file_sink_writer(
            visits_df, job.checkpoint("export"), output_path
        )
        writer.start(
            output_path, "csv", **get_writer_options("csv", len(visits_df.columns))
        ).awaitTermination()


def validate_visits(job: Job, database: str, table: str, clean_table: str) -> None:
    """Write valid reports to `clean_table`, quarantine `invalid_reports` and reconcile row counts."""
    with job.run() as run:
        reports_df = read_table(job.spark, database, table)
        checked_df = reports_df.withColumn("failed_fields", readings.failed_fields())
        run.set_aside("invalid_reports", checked_df.filter("failed_fields != ''"))
        total_count = reports_df.count()
        replace_table(reports_df.filter(readings.is_valid()), database, clean_table)
        clean_count = read_table(job.spark, database, clean_table).count()
        run.report(reports=total_count, clean_reports=clean_count)
        invalid_count = run.figures()["invalid_reports"]
        if clean_count + invalid_count != total_count:
            raise VerificationError(
                f"{clean_count} clean and {invalid_count} invalid rows are not {total_count}"
            )


def repair_visits(
    job: Job, database: str, table: str, stores_table: str, repaired_table: str
) -> None:
    """Write all reports to a new table with normalized codes, dates and hours.

    Changed rows are also saved with their `raw` values as `repaired_reports`.
    """
    if repaired_table.lower() == table.lower():
        raise ValueError("the repaired reports need a table of their own")
    with job.run() as run:
        reports_df, master_df = (
            read_table(job.spark, database, name) for name in (table, stores_table)
        )
        repaired_df = repairs.repair_reports(reports_df, master_df)
        run.set_aside("repaired_reports", repaired_df.filter("repaired_fields != ''"))
        replace_table(repaired_df.drop("raw"), database, repaired_table)


def fill_visit_gaps(job: Job, database: str, table: str, filled_table: str) -> None:
    """Write readings to a catalog table, filling short counter outages with flagged estimates."""
    with job.run():
        reports_df = read_table(job.spark, database, table)
        replace_table(repairs.fill_gaps(reports_df), database, filled_table)


def apply_corrections(job: Job, database: str, table: str, readings_table: str) -> None:
    """Write the current reading for each counter and hour to a catalog table."""
    with job.run():
        reports_df = read_table(job.spark, database, table)
        replace_table(
            readings.get_readings_with_version_counts(reports_df),
            database,
            readings_table,
        )


def rebuild_days(
    job: Job,
    database: str,
    table: str,
    daily_table: str,
    load_no: int,
    received_from: datetime.datetime | None = None,
    received_before: datetime.datetime | None = None,
) -> None:
    """Rebuild daily totals for dates with a valid report received in the given time range.

    Affected partitions are fully recomputed from all reports received before `received_before` and
    tagged with `load_no`. Other partitions are not rewritten, and loads are idempotent.
    """
    with job.run():
        reports_df = read_table(job.spark, database, table)
        if received_before:
            reports_df = reports_df.filter(
                F.col("received_at") < local_time(received_before)
            )
        if received_from:
            is_new = F.col("received_at") >= local_time(received_from)
            affected_dates_df = reports_df.filter(is_new & readings.is_valid()).select(
                "visit_date"
            )
            reports_df = reports_df.filter(
                F.col("visit_date").isin(distinct_days(affected_dates_df))
            )
        daily_df = readings.sum_visits(
            readings.get_current_readings(reports_df), *readings.STORE_DAY_KEYS
        )
        output_df = daily_df.withColumn("load_no", F.lit(load_no))
        replace_partitions(output_df, database, daily_table, "visit_day")


def backtest_forecast(
    job: Job, database: str, table: str, forecast_table: str, start_date: datetime.date
) -> None:
    """Backtest hourly forecasts from `start_date` using earlier totals, and report error metrics."""
    with job.run() as run:
        totals_df = storage.truncate_lineage(
            readings.compute_hourly_totals(read_table(job.spark, database, table))
        )
        replace_table(
            forecast.backtest(totals_df, start_date), database, forecast_table
        )
        run.report(
            **forecast.compute_forecast_errors(
                read_table(job.spark, database, forecast_table)
            )
        )


def segment_stores(
    job: Job,
    database: str,
    table: str,
    segments_table: str,
    profiles_table: str,
    num_segments: int = 4,
) -> None:
    """Write each store's traffic segment and each segment's mean intraday profile."""
    with job.run():
        profiles_df = segments.compute_day_profiles(
            read_table(job.spark, database, table)
        )
        assignments_df = segments.assign_segments(profiles_df, num_segments)
        replace_table(assignments_df.drop("profile"), database, segments_table)
        replace_table(
            segments.compute_segment_profiles(assignments_df), database, profiles_table
        )
