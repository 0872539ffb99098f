import pytest

from tallydock import storage
from tallydock.schemas import LINE_ARCHIVE
from tallydock.sources.archive import restore_objects
from tallydock.sources.csv import CsvObjects
from tests.awkward import make_archive_rows
from tests.compare import assert_rows

KEYS = [
    "a",
    "a/b",
    "a/b/c",
    "../up",
    "/rooted",
    "x//y/",
    "_hidden/.too",
    "t:1.gz",
    "%2F %00+é",
    "",
]
KEYS += ["%~2F%~00", "long/" * 80 + "key"]


@pytest.fixture(params=["mounted", "remote", "object store"])
def folder(request, tmp_path, monkeypatch):
    if request.param == "object store":
        monkeypatch.setattr(storage, "can_join_files", lambda spark, folder: False)
    remote_path = f"viewfs://store/data/{storage.unique_name()}"
    return str(tmp_path / "bucket") if request.param == "mounted" else remote_path


def test_object_restored_by_multiple_tasks_is_byte_identical(spark, frame, folder):
    content = "".join(f"{'店' * (number % 5)}{number}\r\n\n" for number in range(200))
    lines_df = frame(
        make_archive_rows({"deep/key": content, "small": "x\n"}), LINE_ARCHIVE
    )
    shifted_df = lines_df.withColumn("line_no", lines_df["line_no"] - 100)
    restore_objects(shifted_df, folder)
    assert storage.read_text(spark, f"{folder}/deep/key") == content


def test_skewed_object_on_viewfs_is_written_by_multiple_tasks(
    spark, frame, monkeypatch
):
    join_files, part_counts = storage.join_files, []

    def count_and_join(spark, parts_dir):
        part_counts.append(
            sum(
                name.startswith("part-")
                for name in storage.list_names(spark, parts_dir)
            )
        )
        return join_files(spark, parts_dir)

    monkeypatch.setattr(storage, "join_files", count_and_join)
    large_content = "".join(f"{number}\n" for number in range(300))
    objects = {
        "hot": large_content,
        **{f"small/{number}": "x\n" * 100 for number in range(3)},
    }
    bucket = f"viewfs://store/data/{storage.unique_name()}"
    restore_objects(frame(make_archive_rows(objects), LINE_ARCHIVE), bucket)
    assert max(part_counts) > 1
    assert {
        key: storage.read_text(spark, f"{bucket}/{key}") for key in objects
    } == objects


def test_edge_case_keys_round_trip_within_target_folder(spark, frame, folder):
    restore_objects(
        frame(make_archive_rows({key: "x\n1\n2\n" for key in KEYS}), LINE_ARCHIVE),
        folder,
    )
    expected = [(key, number, str(number)) for key in KEYS for number in (1, 2)]
    assert_rows(CsvObjects(spark, folder).table(with_origin=True), expected)


def test_existing_object_is_not_overwritten(frame, land, tmp_path):
    bucket = land({"a/old": "mine\n"})
    restore_objects(frame(make_archive_rows({"a/new": "x\n"}), LINE_ARCHIVE), bucket)
    with pytest.raises(FileExistsError, match="a/old"):
        restore_objects(
            frame(make_archive_rows({"a/old": "x\n"}), LINE_ARCHIVE), bucket
        )
    assert (tmp_path / "bucket/a/old").read_text() == "mine\n"
