"""Tests for looking up a batch of keys in a growing history table."""

import re

import pytest

from tallydock.operators.joins import build_range_filter, matching
from tallydock.storage import materialize
from tests.compare import assert_rows, get_physical_plan


def test_outlier_keys_do_not_widen_scan_range(spark, frame):
    history_df = materialize(spark.range(100_000))
    keys = [(number,) for number in (3, 40_000, *range(99_000, 99_100))]
    batch_df = frame([*keys, (None,), (3,)], "id bigint")
    assert_rows(history_df.filter(build_range_filter(batch_df, "id", ranges=3)), keys)
    matched_df = matching(history_df, batch_df, ["id"], stored_by="id")
    assert re.search(r"PushedFilters: \[[^\]]*Or\(", get_physical_plan(matched_df))
    assert_rows(matched_df, keys)


@pytest.mark.parametrize("values", [[], [7], [-(2**63), 0, 2**63 - 2, 2**63 - 1]])
def test_range_filter_covers_all_values(frame, values):
    df = frame([(value,) for value in values], "key bigint")
    assert df.filter(build_range_filter(df, "key", ranges=2)).count() == len(values)
