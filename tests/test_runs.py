from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.commits import CommitLog
from tallydock.runs import Job
from tallydock.session import session_settings
from tests.compare import assert_rows


@pytest.mark.parametrize("name", ["", None, "../other", "_hidden", "a b"])
def test_job_rejects_invalid_name(spark, name):
    with pytest.raises(ValueError, match="job name"):
        Job(spark, name)


def test_only_successful_runs_are_committed_and_counted(spark, job):
    with pytest.raises(KeyError), job.run() as run:
        run.set_aside("odd_rows", spark.range(5))
        raise KeyError
    assert job.reports() == []
    with pytest.raises(LookupError):
        job.quarantine("odd_rows")

    for size in (1, 2):
        with job.run() as run:
            run.set_aside("odd_rows", spark.range(size))
            run.report(size=size)
    assert job.reports() == [{"run_no": n, "odd_rows": n, "size": n} for n in (1, 2)]
    assert_rows(job.quarantine("odd_rows"), [(0,), (1,)])
    assert_rows(job.quarantine("odd_rows", run_no=1), [(0,)])


def test_failed_quarantine_write_fails_the_run(spark, job):
    with pytest.raises(Exception, match="stop"), job.run() as run:
        run.set_aside(
            "odd_rows",
            spark.range(1).withColumn("id", F.raise_error("stop").cast("int")),
        )
    assert job.last_report() == {}


def test_commit_log_rejects_conflicting_concurrent_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    first, second = log.begin(), log.begin()
    log.commit(first)
    with pytest.raises(RuntimeError, match="another writer"):
        log.commit(second)
    assert log.commits() == [first]


def test_writer_lists_commit_log_once_across_batches(spark, tmp_path, monkeypatch):
    calls, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage, "list_names", lambda *args: calls.append(args) or list_names(*args)
    )
    log = CommitLog(spark, str(tmp_path))
    for batch_id in [*range(30), 29]:
        log.write(lambda attempt: None, f"batch-{batch_id}")
    assert len(calls) == 1
    assert (
        len(log.commits()) == 30
        and CommitLog(spark, str(tmp_path)).commits() == log.commits()
    )


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert storage.create_scratch_folder(spark).startswith(
        storage.get_shared_root(spark)
    )
    yarn_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared"}, sparkContext=yarn_sc
    )
    assert storage.get_shared_root(session) == "hdfs://shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=yarn_sc))


def test_list_names_preserves_special_characters(spark, land, tmp_path):
    names = ["a,b", "x=1 ", "{店}"]
    assert storage.list_names(spark, land(dict.fromkeys(names, ""))) == names
    assert storage.list_names(spark, str(tmp_path / "absent")) == []


def test_path_join_handles_scheme_only_root():
    assert storage.join("hdfs://", "bucket", "/a/b/") == "hdfs://bucket/a/b"


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "spark.tallydock.x": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.tallydock.x", None) is None
