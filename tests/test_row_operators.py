import json
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock.functions.names import discover_names, disambiguate_names
from tallydock.operators import rows
from tallydock.operators.profile import profile_columns
from tallydock.operators.reconcile import reconcile_rows
from tests.compare import assert_rows, get_physical_plan

VALID_CASTS = {
    "long": {"7": 7, " 7 ": 7, "007": 7, "+5": 5, "-9223372036854775808": -(2**63)},
    "double": {"12": 12.0, " -1.50 ": -1.5},
    "date": {"2024-02-29": date(2024, 2, 29), " 0001-01-01 ": date.min},
    "boolean": {"TRUE": True, "false": False},
}
INVALID_CAST_INPUTS = {
    "long": ["1.5", "1e3", "abc", "", "9223372036854775808", "１２", "7\n", "\t7"],
    "double": ["1e3", "1d", ".5", "5.", "NaN", "1,200"],
    "date": ["2023-02-29", "2024-3-2", "2024-03-02 10:00", "2024", "0000-01-01"],
    "boolean": ["y", "1", "falſe"],
}


def test_select_distinct_count_and_take(frame):
    source_df = frame(
        [("b", 1), ("b", 2), (None, 3), (None, 4), ("", 5)], "`a.b` string, n int"
    )
    assert_rows(rows.deduplicate_rows(source_df, ["a.b"]), [("b",), (None,), ("",)])
    first_two_df = rows.take_rows(source_df, 2, order_by=["n"])
    assert "TakeOrderedAndProject" in get_physical_plan(first_two_df)
    assert_rows(rows.select_fields(first_two_df, ["n"]), [(1,), (2,)])


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_distinct_rows_per_task_do_not_grow_with_table_size(spark, monkeypatch, count):
    monkeypatch.setattr(rows, "DISTINCT_ROWS_PER_TASK", 1000)
    result_df = rows.deduplicate_rows(spark.range(count, numPartitions=2))
    assert (
        "Aggregate"
        not in get_physical_plan(result_df).partition("Exchange hashpartitioning")[2]
    )
    per_task = Counter(
        task for (task,) in result_df.selectExpr("spark_partition_id()").collect()
    )
    assert per_task.total() == count and max(per_task.values()) < 1200


def test_frequent_rows_are_deduplicated_without_repartitioning(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(rows, "DISTINCT_ROWS_PER_TASK", 1000)
    frequent = [(None, None), ("", 1), ("a", None)]
    rare = [
        (text, number) for text in (None, "", "a", "A", "a ") for number in range(100)
    ]
    source_df = frame(frequent * 5000 + rare * 2, "`a.b` string, count int")
    original_repartition = type(source_df).repartition
    shuffled_row_counts = []

    def repartition_spy(self, *args):
        shuffled_row_counts.append(self.count())
        return original_repartition(self, *args)

    monkeypatch.setattr(type(source_df), "repartition", repartition_spy)
    result_df = rows.deduplicate_rows(source_df)
    assert shuffled_row_counts == [2 * len({*rare} - {*frequent})]
    assert result_df.schema == source_df.schema
    assert_rows(result_df, {*frequent, *rare})


def test_preview_prints_the_rows_it_returns(spark, capsys):
    assert_rows(rows.preview(spark.range(100, 200).orderBy("id"), 2), [(100,), (101,)])
    assert "|100|\n|101|\n+" in capsys.readouterr().out


@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=50))
def test_rows_round_trip_through_json(frame, values):
    json_df = rows.rows_to_json(frame(values, "a string, b string"))
    parsed = [json.loads(line) for (line,) in json_df.collect()]
    assert parsed == [
        {k: v for k, v in zip("ab", row) if v is not None} for row in values
    ]
    assert_rows(
        rows.json_to_rows(json_df, "json_text", ["a", "b"]).select("a", "b"), values
    )


def test_reconciliation_counts_duplicates(frame):
    expected_df = frame([("a",), ("b",), (None,), (None,)], "x string")
    actual_df = frame([("a",), ("a",), (None,), (None,), ("",)], "x string")
    differences = [("b", "missing", 1), ("a", "unexpected", 1), ("", "unexpected", 1)]
    assert_rows(reconcile_rows(expected_df, actual_df), differences)


def test_profile_handles_empty_input_and_all_null_columns(frame):
    assert_rows(
        profile_columns(frame([], "a int"), ["a"]),
        [("a", 0, 0, 0, 0, None, None, None)],
    )
    source_df = frame([(None, "🌿🌿"), (None, "")], "a int, b string")
    expected = [("a", 2, 2, 0, 0, None, None, None), ("b", 2, 0, 1, 2, 2, "", 1)]
    assert_rows(profile_columns(source_df, ["a", "b"]), expected)


def test_case_insensitive_name_collisions_get_numeric_suffixes():
    assert disambiguate_names(["a", "A", "a_2", "", "A"]) == [
        "a",
        "A_3",
        "a_2",
        "_",
        "A_4",
    ]


def test_discover_names_raises_when_limit_is_exceeded(frame):
    names_df = frame([(["a", "b", "c"],)], "names array<string>")
    with pytest.raises(ValueError, match="more than 2"):
        discover_names(names_df, names_df["names"], limit=2)
