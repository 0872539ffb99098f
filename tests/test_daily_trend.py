"""Tests for hourly totals shuffled in multi-hour blocks and the daily trend derived from them."""

from datetime import date

import pytest

from tallydock.analytics.readings import compute_hourly_totals, get_current_readings
from tallydock.analytics.traffic import compute_daily_trend
from tallydock.schemas import VISIT_COUNTS
from tests.awkward import TABLES, report
from tests.compare import assert_rows


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("stores", [1, 20])
def test_daily_trend_shuffles_fewer_rows_than_input(spark, deliver, stores):
    reports = [
        report(f"S{counter % stores}", counter, "2024-02-14", f"{hour:02}", hour)
        for hour in range(24)
        for counter in range(20)
    ]
    trend_df = compute_daily_trend(
        spark.read.parquet(deliver(reports + reports[:1] * 500, VISIT_COUNTS))
    )
    assert 0 < count_shuffled_rows(trend_df) < len(reports) / 2


@pytest.mark.parametrize("compute", [get_current_readings, compute_hourly_totals])
def test_shuffling_in_hour_blocks_does_not_change_results(frame, compute):
    days = ("0001-01-01", "1969-12-31", "1970-01-01", "2024-03-10", "9999-12-31")
    boundary_rows = [
        report("E", None, day, f"{hour:02}", hour) for day in days for hour in range(24)
    ]
    undated_rows = [
        (*report("E", n, "1970-01-01", "08", 99)[:-1], None) for n in (None, 1)
    ]
    reports_df = frame(
        [*TABLES["visit_counts"], *boundary_rows, *boundary_rows, *undated_rows],
        VISIT_COUNTS,
    )
    blocked_df = compute(reports_df, in_blocks=True)
    baseline_df = compute(reports_df)
    assert blocked_df.dtypes == baseline_df.dtypes
    assert_rows(blocked_df, baseline_df.collect())


def test_daily_trend_handles_nulls_duplicates_ties_and_empty_input(frame):
    reports = [
        *[report("A", None, "2024-02-14", "07", 2)] * 2,
        report("A", 1, "2024-02-14", "07", 3),
        report("A", 1, "2024-02-14", "16", 5),
        (*report("A", 1, "2024-02-14", "16", 90)[:-1], None),
        report("A", 1, "2024-02-21", "23", 0),
        *(report(code, 1, "2024-02-14", "09", 1) for code in (None, "")),
    ]
    assert_rows(
        compute_daily_trend(frame(reports, VISIT_COUNTS)),
        [
            ("A", date(2024, 2, 14), 10, 7, None, 10.0),
            ("A", date(2024, 2, 21), 0, 23, 10, 0.0),
        ],
    )
    assert_rows(compute_daily_trend(frame([], VISIT_COUNTS)), [])


def test_peak_hour_is_exact_near_bigint_limit(frame):
    counts = {"00": 2**62 - 1, "23": 2**62}
    reports = [
        report("A", 1, "2024-02-14", hour, count) for hour, count in counts.items()
    ]
    trend_df = compute_daily_trend(frame(reports, VISIT_COUNTS))
    assert_rows(trend_df.select("visits", "peak_hour"), [(2**63 - 1, 23)])
