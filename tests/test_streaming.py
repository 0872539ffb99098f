"""Tests for stream recovery from failures between the sink write and the checkpoint commit."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallydock.schemas import KV_ITEMS, KV_PUTS, STORE_MASTER, USER_JSON, VISIT_COUNTS
from tallydock.session import session_settings
from tallydock.sinks.catalog import append_table
from tallydock.sinks.keyed import KeyedTable
from tallydock.sources.catalog import read_table
from tallydock.sources.csv import read_csv
from tallydock.streaming import items, users, visits
from tallydock.streaming.feeds import Feed, for_each_batch, replay
from tests.awkward import item, report
from tests.compare import assert_rows, get_physical_plan
from tests.stops import expect_interruption


def remove_last_batch_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just before it was written."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_replay_delivers_all_rows_across_multiple_batches(spark, deliver, tmp_path):
    source_dir = deliver([(number,) for number in range(100)], "id bigint")
    feed = replay(spark, source_dir, "id bigint", 3, str(tmp_path / "replay"))
    sizes = []
    stream_df = feed.read(spark, "id bigint")
    for_each_batch(
        stream_df, str(tmp_path / "progress"), lambda df, _: sizes.append(df.count())
    )
    assert len(sizes) == 3 and sum(sizes) == 100


def test_csv_export_writes_each_batch_exactly_once(spark, job, deliver, tmp_path):
    def export(count):
        feed = Feed(
            deliver([report("A", 1, "2024-02-14", "09", count)] * 2, VISIT_COUNTS)
        )
        visits.stream_to_csv(job, feed, str(tmp_path / "out"))

    export(1)
    remove_last_batch_commit(job.checkpoint("export"))
    export(2)
    exported_df = read_csv(spark, str(tmp_path / "out"), columns=["visit_count"])
    assert_rows(exported_df, [("1",), ("1",), ("2",), ("2",)])


def test_json_lines_reach_table_or_quarantine_exactly_once(
    spark, job, database, deliver, tmp_path
):
    def ingest(first_id):
        # The truncated JSON line is synthetic test data.
        feed = Feed(
            deliver([(first_id, '{"id":7}'), (first_id + 1, '{"id')], USER_JSON)
        )
        users.stream_json_to_catalog(
            job, feed, database, "users", str(tmp_path / "bad")
        )

    ingest(1)
    assert read_table(spark, database, "users").count() == 1
    for step in ("users", "quarantine"):
        remove_last_batch_commit(job.checkpoint(step))
    ingest(3)
    assert_rows(
        read_table(spark, database, "users"), [(n, "7", None, None) for n in (1, 3)]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "bad")), [(2, '{"id'), (4, '{"id')])


def test_duplicates_are_dropped_regardless_of_lateness(spark, job, database, deliver):
    def ingest(*reports):
        visits.stream_distinct(
            job, Feed(deliver(reports, VISIT_COUNTS)), database, "visits"
        )

    old, empty = (
        report(code, 1, None, None, None, "2020-01-01") for code in (None, "")
    )
    new = report("A", 1, "2024-02-14", "09", 1)
    with expect_interruption(visits, "append_table", after=True):
        ingest(old, old, new)
    spark.sql(
        f"ALTER TABLE {database}.visits DROP PARTITION (received_day = '2020-01-01')"
    )
    ingest(old, empty)
    assert_rows(
        read_table(spark, database, "visits").drop("received_day"), [old, empty, new]
    )


def test_batch_is_scanned_once_for_timestamps_and_once_for_rows(
    spark, job, database, deliver, monkeypatch
):
    original_new_rows, queries = visits.new_rows, []

    def new_rows_spy(incoming_df, existing_df):
        queries.extend(spark.streams.active)
        return original_new_rows(incoming_df, existing_df)

    monkeypatch.setattr(visits, "new_rows", new_rows_spy)
    reports = [
        report("A", 1, "2024-02-14", "09", 1, f"2024-02-2{day}") for day in range(5)
    ]
    for _ in range(2):
        visits.stream_distinct(
            job, Feed(deliver(reports, VISIT_COUNTS)), database, "visits"
        )
    assert [query.lastProgress.numInputRows for query in queries] == [10, 10]
    assert_rows(read_table(spark, database, "visits").drop("received_day"), reports)


def test_stream_distinct_handles_nulls_duplicates_and_empty_batches(
    spark, job, database, deliver
):
    def ingest(*reports):
        visits.stream_distinct(
            job, Feed(deliver(reports, VISIT_COUNTS)), database, "visits"
        )
        return read_table(spark, database, "visits").drop("received_day")

    timestamps = ("2024-03-09 23:59:59.999999", "2024-03-10 00:00", "2024-03-10 02:30")
    dated = [report(None, None, "", None, None, ts) for ts in timestamps]
    undated = (None,) * 7
    assert_rows(ingest(), [])
    assert_rows(ingest(*dated, *dated, undated, undated), [*dated, undated])
    # Reports with a null arrival timestamp are not deduplicated across batches.
    assert_rows(ingest(*dated, undated), [*dated, undated, undated])


def test_deduplication_parallelism_scales_with_input(
    spark, job, database, deliver, monkeypatch
):
    original_new_rows = visits.new_rows
    task_counts = []

    def new_rows_spy(incoming_df, existing_df):
        stream_session = incoming_df.sparkSession
        scans = incoming_df, read_table(stream_session, database, "visits")
        shuffle_partitions = int(
            stream_session.conf.get("spark.sql.shuffle.partitions")
        )
        task_counts.append(
            (*(scan.rdd.getNumPartitions() for scan in scans), shuffle_partitions)
        )
        return original_new_rows(incoming_df, existing_df)

    monkeypatch.setattr(visits, "new_rows", new_rows_spy)
    reports = [
        report("A", 1, "2024-02-14", "09", 1, f"2024-02-2{day}") for day in range(5)
    ]
    # Give each file an 8 MiB open cost and prevent idle cores from raising the partition count.
    settings = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings):
        conf_before = spark.conf.getAll
        for _ in range(2):
            for row in reports:
                source_dir = deliver([row, row], VISIT_COUNTS)
            visits.stream_distinct(job, Feed(source_dir), database, "visits")
        assert spark.conf.getAll == conf_before
    assert task_counts == [(5, 0, 5), (5, 5, 10)]
    assert_rows(read_table(spark, database, "visits").drop("received_day"), reports)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the upsert", "after the upsert"]
)
def test_daily_totals_handle_out_of_order_corrections(
    spark, job, frame, database, deliver, tmp_path, after
):
    def ingest(*reports):
        feed = Feed(deliver(reports, VISIT_COUNTS))
        visits.stream_daily_totals(
            job, feed, database, "stores", str(tmp_path / "daily")
        )
        return visits.get_daily_totals_table(spark, str(tmp_path / "daily")).read()

    def reading(counter, count, received_at):
        return report("A", counter, "2024-02-14", "09", count, received_at)

    append_table(frame([(1, "A", None, "north")], STORE_MASTER), database, "stores")
    day = ("A", date(2024, 2, 14), "north")
    assert_rows(ingest(reading(1, -1, "2024-02-14")), [])
    assert_rows(
        ingest(reading(1, 50, "2024-02-15"), reading(2, 7, "2024-02-15")),
        [(*day, 57, 2)],
    )
    with expect_interruption(KeyedTable, "upsert", after):
        ingest(reading(1, 20, "2024-03-15"))
    assert_rows(ingest(reading(2, 900, "2024-02-14")), [(*day, 27, 2)])


@pytest.fixture
def total_up(spark, job, frame, database, deliver, tmp_path):
    append_table(frame([(1, "A", None, "north")], STORE_MASTER), database, "stores")

    def ingest(*reports):
        feed = Feed(deliver(reports, VISIT_COUNTS))
        visits.stream_daily_totals(
            job, feed, database, "stores", str(tmp_path / "daily")
        )
        df = visits.get_daily_totals_table(spark, str(tmp_path / "daily")).read()
        return df.selectExpr(
            "store_code", "day(visit_day)", "area", "visits", "reading_count"
        )

    return ingest


@pytest.mark.parametrize("new_counters, broadcast", [(2, True), (20, False)])
def test_history_lookup_is_limited_to_previously_logged_days(
    spark, total_up, monkeypatch, new_counters, broadcast
):
    original_matching = visits.matching
    lookup_counts = []
    plans = []

    def matching_spy(history_df, batch_df, *args, **kwargs):
        matched_df = original_matching(history_df, batch_df, *args, **kwargs)
        lookup_counts.append(batch_df.count())
        plans.append(get_physical_plan(matched_df))
        return matched_df

    monkeypatch.setattr(visits, "matching", matching_spy)
    monkeypatch.setattr(visits, "BROADCAST_ROWS", 10)
    next_day = [
        report("A", counter, "2024-02-15", "09", 1) for counter in range(new_counters)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        total_up(report("A", 1, "2024-02-14", "09", 50))
        df = total_up(report("A", 1, "2024-02-14", "09", 20, "2024-02-16"), *next_day)
    assert lookup_counts == [0, 1]
    assert ("Broadcast" in plans[-1]) == broadcast
    assert_rows(
        df, [("A", 14, "north", 20, 1), ("A", 15, "north", new_counters, new_counters)]
    )


def test_daily_totals_handle_nulls_duplicates_and_empty_batches(total_up):
    valid, null_counter = (
        report("A", counter, "2024-02-14", "09", 5) for counter in (1, None)
    )
    undated = (*report("B", 2, "2024-02-14", "09", 90)[:-1], None)
    invalid = [report(code, 3, "2024-02-14", "09", 1) for code in (None, "")]
    expected = [("A", 14, "north", 10, 2), ("B", 14, None, 90, 1)]
    assert_rows(
        total_up(valid, valid, null_counter, null_counter, undated, *invalid), expected
    )
    assert_rows(total_up(), expected)
    dated, earlier_day = (
        report("B", 2, day, "09", 7) for day in ("2024-02-14", "2024-02-01")
    )
    # Reports with a null counter are not deduplicated across batches.
    assert_rows(
        total_up(
            valid, null_counter, dated, earlier_day, report("A", 1, None, "09", 1)
        ),
        [("A", 14, "north", 15, 3), ("B", 14, None, 7, 1), ("B", 1, None, 7, 1)],
    )


def test_lateness_metrics_count_each_row_exactly_once(spark, job, deliver, tmp_path):
    def ingest(visit_date):
        late = report("A", 1, visit_date, "00", 1, "2024-02-15 01:00:01")
        visits.stream_lateness(
            job, Feed(deliver([late], VISIT_COUNTS)), str(tmp_path / "figures")
        )

    with expect_interruption(KeyedTable, "upsert", after=True):
        ingest("2024-02-14")
    ingest("not a date")
    metrics_df = visits.get_lateness_table(spark, str(tmp_path / "figures")).read()
    assert_rows(metrics_df, [(datetime(2024, 2, 15, 1), 2, 1, 1, 86401)])


@pytest.fixture
def put(job, frame, database, deliver, tmp_path):
    append_table(frame([("k", "{}"), ("idle", "{}")], KV_ITEMS), database, "snapshot")

    def ingest(*requests):
        feed = Feed(
            deliver([(seq, None, item_json) for seq, item_json in requests], KV_PUTS)
        )
        items.stream_puts(job, feed, database, "snapshot", str(tmp_path / "mirror"))

    return ingest


def test_stream_puts_counts_each_put_once_and_keeps_highest_sequence(
    spark, put, tmp_path
):
    new, old = item("k", v={"N": "5"}), item("k")
    with expect_interruption(items.CommitLog, "append", after=True):
        put((5, new), (6, None))
    put((4, old), (5, new), (6, None))
    mirror_path = str(tmp_path / "mirror")
    assert_rows(
        items.get_item_mirror_table(spark, mirror_path).read(),
        [("k", new, 5, 2), ("idle", "{}", None, 0)],
    )
    assert_rows(items.refused_puts(spark, mirror_path), [(6, None, None, "not_object")])
