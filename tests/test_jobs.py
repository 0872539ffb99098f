"""Tests for job side effects: quarantine, commits, idempotency and restart recovery."""

import json
from datetime import date, datetime

import pytest

from tallydock.analytics.forecast import backtest
from tallydock.analytics.segments import assign_segments
from tallydock.commits import CommitLog
from tallydock.jobs import items, recounts, stores, users, visits
from tallydock.runs import Job, VerificationError
from tallydock.schemas import TABLES
from tallydock.sinks.catalog import append_table, replace_partitions, replace_table
from tallydock.sinks.files import write_csv
from tallydock.sources.catalog import read_table
from tallydock.sources.csv import read_csv
from tests import awkward
from tests.awkward import item, report
from tests.compare import assert_rows
from tests.stops import expect_interruption


@pytest.fixture
def fill(frame, database):
    """Return a helper that appends rows (edge cases by default) to a raw test table."""

    def append(name, rows=None):
        append_table(
            frame(awkward.TABLES[name] if rows is None else rows, TABLES[name]),
            database,
            name,
        )
        return name

    return append


def test_failed_export_is_not_committed(job, database, fill, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Exception):
        visits.export_visits(
            job, database, fill("visit_counts"), str(tmp_path / "a file/out")
        )
    assert job.reports() == []
    visits.export_visits(job, database, "visit_counts", str(tmp_path / "out"))
    assert job.reports() == [{"run_no": 1}]


def test_incremental_export_writes_late_rows_exactly_once_after_restart(
    spark, job, database, fill, tmp_path
):
    def export():
        visits.export_new_visits(job, database, "visit_counts", str(tmp_path / "out"))

    fill("visit_counts", [report("A", 1, "2024-02-14", "09", 1)])
    export()
    fill("visit_counts", [report("A", 1, "2020-01-01", "09", 2, "2020-01-01")] * 2)
    with expect_interruption(Job, "commit"):
        export()
    export()
    export()
    exported_df = read_csv(
        spark, str(tmp_path / "out"), columns=["visit_count", "run_no"]
    )
    assert_rows(exported_df, [("1", "1"), ("2", "2"), ("2", "2")])
    assert job.last_report() == {"run_no": 3}


def test_incremental_export_rejects_ephemeral_or_mismatched_state(
    spark, job, database, fill, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallydock.storage.CHECKPOINT_SETTING", "spark.tallydock.never.set"
    )

    def export(export_job):
        visits.export_new_visits(
            export_job, database, fill("visit_counts"), str(tmp_path / "out")
        )

    with pytest.raises(RuntimeError, match="beyond this process"):
        export(Job(spark, "without-state"))
    export(job)
    fresh_job = Job(spark, job.name, str(tmp_path / "other state"))
    with pytest.raises(RuntimeError, match="does not belong"):
        export(fresh_job)
    assert fresh_job.reports() == []


def test_incremental_export_rejects_overwritten_tables(job, frame, database, tmp_path):
    df = frame([report("A", 1, "2024-02-14", "09", 1)], TABLES["visit_counts"])
    replace_partitions(df, database, "by_day", "visit_date")
    replace_table(df, database, "whole")
    for table in ("by_day", "whole"):
        with pytest.raises(ValueError, match="is replaced"):
            visits.export_new_visits(job, database, table, str(tmp_path / "out"))
    assert job.reports() == []


def test_publish_fails_on_verification_mismatch(
    job, database, fill, tmp_path, monkeypatch
):
    def publish():
        users.publish_users(
            job, database, "user_records", str(tmp_path), "b", date(2024, 5, 1)
        )

    def write_without_leading_zeros(df, path, **options):
        write_csv(df.replace("007", "7"), path, **options)

    fill("user_records")
    for _ in range(2):
        publish()
    assert job.last_report()["key"].startswith("user/2024/05/01/")
    monkeypatch.setattr(users, "write_csv", write_without_leading_zeros)
    with pytest.raises(VerificationError, match="'differing_records': 2"):
        publish()
    assert len(job.reports()) == 2


def test_user_drop_merge_is_order_independent_and_idempotent(
    spark, job, land, tmp_path
):
    location = str(tmp_path / "current")
    users.merge_user_drops(job, land({"02/b": "id,name\n7,\n,No id\n"}), location)
    bucket = land(
        {"01/late": "id,name,address\n7,Old,a\n007,Other,b\n", "01/later": "id\n7\n"}
    )
    users.merge_user_drops(job, bucket, location, objects_per_batch=1)
    users.merge_user_drops(Job(spark, "other", str(tmp_path)), bucket, location)
    current_df = users.user_table(spark, location).read().drop("record_no")
    assert_rows(
        current_df, [("7", None, None, "02/b", 3), ("007", "Other", "b", "01/late", 1)]
    )
    assert_rows(
        users.records_without_id(spark, location), [(None, "No id", None, "02/b", 2)]
    )


def test_repeated_compaction_writes_one_file_per_date(spark, job, database, land):
    keys = ["user/2024/02/05/a", "user/2024/02/05/b", "user/manual/c"]
    bucket = land(dict.fromkeys(keys, "id\n1\n"))
    for _ in range(2):
        users.compact_drops(job, bucket, database, "drops")
    compacted_df = read_table(spark, database, "drops")
    assert_rows(compacted_df.select("drop_date"), [(date(2024, 2, 5),)] * 2 + [(None,)])
    assert len(compacted_df.inputFiles()) == 2
    assert read_csv(spark, bucket).count() == 3


def test_store_merge_is_idempotent(spark, job, database, fill, land):
    bucket = land(awkward.STORE_OBJECTS)
    master = fill("store_master")
    stores.merge_stores(job, bucket, database, master, "stores")
    first_run_rows = read_table(spark, database, "stores").drop("outcome").collect()
    stores.merge_stores(job, bucket, database, master, "stores")
    assert_rows(read_table(spark, database, "stores").drop("outcome"), first_run_rows)
    run1, run2 = job.reports()
    assert (
        run1["inserted"],
        run1["updated"],
        run1["unchanged"],
        run2["unchanged"],
    ) == (2, 1, 1, 4)
    assert (run1["entries_without_code"], run1["records_without_code"]) == (2, 1)


def test_strict_loads_quarantine_full_text_of_rejected_records(
    spark, job, database, land
):
    header = "visit_date,week_name,visit_hour,visit_count,store_code\n"
    bucket = land(
        {"a": header + '2024-02-14,,09, 7 ,001\n2024-02-14,,09,"1,204",001,more\n'}
    )
    rejected = [("a", 2, '2024-02-14,,09,"1,204",001,more')]
    recounts.load_recounts_strictly(job, bucket, database, "shaped")
    assert_rows(
        job.quarantine("misshapen_records").select("object_key", "record_no", "text"),
        rejected,
    )
    recounts.load_typed_recounts(job, bucket, database, "typed")
    assert_rows(
        job.quarantine("uncastable_records").select("object_key", "record_no", "text"),
        rejected,
    )
    assert_rows(
        read_table(spark, database, "typed"), [(date(2024, 2, 14), None, 9, 7, "001")]
    )


def test_recounts_are_idempotent_and_override_later_counter_totals(
    spark, job, database, fill, land, tmp_path
):
    location = str(tmp_path / "totals")
    table = fill(
        "visit_counts", [report("A", 1, "2024-02-14", hour, 5) for hour in ("09", "10")]
    )
    bucket = land(
        {
            "a": "store_code,visit_date,visit_hour,visit_count\nA,2024-02-14,09,0\nA,,09,x\n"
        }
    )
    for _ in range(2):
        recounts.merge_recounts(job, bucket, location)
    rejected_df = job.quarantine("invalid_recounts").select(
        "raw_count", "failed_fields"
    )
    assert_rows(rejected_df, [("x", "visit_date,visit_count")])
    recounts.store_counter_totals(job, database, table, location)
    totals_df = recounts.hourly_totals_table(spark, location).read()
    assert_rows(
        totals_df.select("hour_no", "visits", "origin"),
        [(9, 0, "file"), (10, 5, "table")],
    )


def test_validation_accounts_for_every_report(job, database, fill):
    visits.validate_visits(job, database, fill("visit_counts"), "clean")
    total = len(awkward.TABLES["visit_counts"])
    expected = {
        "run_no": 1,
        "reports": total,
        "invalid_reports": 18,
        "clean_reports": total - 18,
    }
    assert job.last_report() == expected


def test_backfill_is_idempotent_and_preserves_other_partitions(
    spark, job, database, fill
):
    cutoff = datetime(2024, 2, 26)
    table = fill(
        "visit_counts",
        [
            report("A", 1, "2024-02-01", "09", 1),
            report("A", 1, "2024-02-01", "09", -1, "2024-02-27"),
            report("A", 1, "2024-02-02", "09", 2),
            report("B", 2, "2024-02-02", "09", 3),
            report("B", 2, "2024-02-02", "09", 4, "2024-02-26"),
        ],
    )
    visits.rebuild_days(job, database, table, "daily", 1, received_before=cutoff)
    files_before = set(read_table(spark, database, "daily").inputFiles())
    for _ in range(2):
        visits.rebuild_days(job, database, table, "daily", 2, received_from=cutoff)
        daily_df = read_table(spark, database, "daily")
        assert_rows(daily_df.drop("visit_day"), [("A", 1, 1), ("A", 2, 2), ("B", 4, 2)])
    assert [
        "2024-02-01" in path for path in files_before & set(daily_df.inputFiles())
    ] == [True]


def test_forecast_does_not_leak_holdout_data(frame):
    def predict(actual):
        rows = [("A", date(2024, 2, day), 9, 10) for day in (5, 12, 19)]
        rows += [
            (store, date(2024, 2, 26), hour, actual)
            for store in "AB"
            for hour in (9, 23)
        ]
        totals_df = frame(
            rows, "store_code string, visit_day date, hour_no int, visits bigint"
        )
        return backtest(totals_df, date(2024, 2, 26)).select(
            "store_code", "hour_no", "predicted"
        )

    for actual in (0, 10**9):
        assert_rows(predict(actual), [("A", 9, 10.0), ("A", 23, 10.0)])


@pytest.mark.parametrize("shares", [[0.5], [0.1, 0.9], [0.1, 0.5, 0.500001, 0.9]])
def test_few_distinct_profiles_get_separate_segments(frame, shares):
    rows = [([share, 1 - share],) for share in shares + shares[:1] * 50]
    assigned = (
        assign_segments(frame(rows, "profile array<double>")).distinct().collect()
    )
    assert sorted(row.segment_no for row in assigned) == list(range(len(shares)))


def test_put_items_uses_table_hash_key_and_ignores_stale_puts(
    spark, job, frame, database
):
    def put(table_name, *requests):
        append_table(frame(requests, "seq bigint, item string"), database, table_name)
        items.put_items(job, database, "cards", table_name)

    new, old = (
        json.dumps({"card": {"S": "k"}, "v": {"N": str(seq)}}) for seq in (5, 4)
    )
    items.create_item_table(job, database, "cards", hash_key="card")
    put("first", (5, new), (6, item("k")))
    assert_rows(job.quarantine("refused_puts").select("seq", "reason"), [(6, "no_key")])
    put("second", (4, old), (5, new))
    assert_rows(read_table(spark, database, "cards"), [("k", new, 5)])


@pytest.mark.parametrize(
    "export",
    [items.export_items, items.export_mapped_items, items.export_items_as_json],
)
def test_item_exports_report_skipped_items(job, database, fill, tmp_path, export):
    export(job, database, fill("kv_items"), str(tmp_path / "out"))
    assert job.last_report()["skipped_items"] == 2
    assert_rows(
        job.quarantine("skipped_items").select("item_id"), [("cut",), ("untagged",)]
    )


def test_json_export_writes_one_line_per_item(spark, job, database, fill, tmp_path):
    table = fill("kv_items", [("a", item("a")), ("b", item("a"))])
    items.export_items_as_json(job, database, table, str(tmp_path / "out"))
    assert_rows(spark.read.text(str(tmp_path / "out")), [('{"Id":"a"}',)] * 2)


def test_areas_invalid_as_partition_names_round_trip(spark, job, database, land):
    areas = ["north", "北" * 100, "/" * 90, "__HIVE_DEFAULT_PARTITION__"]
    stores.load_stores(
        job, land({"a": "\n".join(["area", *areas])}), database, "stores"
    )
    assert_rows(read_table(spark, database, "stores").select("area"), zip(areas))


def test_repair_preserves_raw_values_and_is_idempotent(spark, job, database, fill):
    master = fill("store_master", [(1, "0000007"), (2, "0000008"), (3, "8")])
    reports = [
        report(" 7", 1, "2024/3/2 ", "9:00", 1),
        report("8", 1, "2024/03-02", "24", 1),
    ]
    visits.repair_visits(job, database, fill("visit_counts", reports), master, "once")
    repaired_df = job.quarantine("repaired_reports")
    expected = [("0000007", "2024-03-02", "09", " 7", "2024/3/2 ", "9:00")]
    assert_rows(
        repaired_df.select("store_code", "visit_date", "visit_hour", "raw.*"), expected
    )
    visits.repair_visits(job, database, "once", master, "twice")
    assert_rows(
        read_table(spark, database, "twice").select("repaired_fields"), [("",)] * 2
    )


def test_backtest_reports_errors_and_segmentation_writes_profiles(
    spark, job, database, fill
):
    days = [f"2024-02-{day:02}" for day in range(1, 29)]
    hours = {"09": 10, "10": 30, "11": 20, "12": 40}
    rows = [
        report("A", 1, day, hour, count)
        for day in days
        for hour, count in hours.items()
    ]
    visits.backtest_forecast(
        job, database, fill("visit_counts", rows), "test", date(2024, 2, 22)
    )
    assert job.last_report()["model_error"] < 0.01 < job.last_report()["baseline_error"]
    visits.segment_stores(job, database, "visit_counts", "segments", "profiles")
    nonzero_df = read_table(spark, database, "profiles").filter("mean_share > 0")
    assert_rows(
        nonzero_df, [(0, int(hour), 1, count / 100) for hour, count in hours.items()]
    )
