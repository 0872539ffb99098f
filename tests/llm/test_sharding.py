import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallydock.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows

DOC_SIZES_SCHEMA = "doc_id bigint, key bigint, size bigint"


def compute_minimax_shard_size(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        split_points = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), solve(split, remaining_shards - 1))
            for split in split_points
        )

    return solve(0, num_shards)


def generate_random_rows(seed, key_bound):
    rng = random.Random(seed)
    return [
        (n, rng.randrange(-key_bound, key_bound), int(rng.paretovariate(1.2) * 9))
        for n in range(150)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        generate_random_rows(1, 2**63),
        generate_random_rows(2, 40),
        generate_random_rows(3, 2**63) + [(None, 5, 30)] * 100,
        [(n, n, 5) for n in range(17)],
        [(1, None, None), (1, None, None), (2, 3, 0)],
    ],
    ids=["hashed keys", "dense keys", "hot group", "ties", "nulls and few groups"],
)
def test_shards_form_optimal_contiguous_partition(documents, passed_through, rows):
    sharded_df = assign_shards(
        documents(rows, DOC_SIZES_SCHEMA), F.col("key"), F.col("size"), 8, split_bits=3
    )
    actual_rows = sorted(
        passed_through(sharded_df), key=lambda row: (row.shard, row.slot)
    )
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in actual_rows:
        group_sizes[row.key or 0] += row.size or 1
        shard_sizes[row.shard] += row.size or 1
        slots_by_shard[row.shard].append(row.slot)

    assert Counter(row[:3] for row in actual_rows) == Counter(rows)
    assert [row.key or 0 for row in actual_rows] == sorted(row[1] or 0 for row in rows)
    assert len({(row.key, row.shard) for row in actual_rows}) == len(group_sizes)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert set(shard_sizes) <= set(range(8))
    assert max(shard_sizes.values()) == compute_minimax_shard_size(
        tuple(group_sizes.values()), 8
    )
    assert len(shard_sizes) == min(8, len(group_sizes))


def test_empty_input_returns_no_rows(documents):
    assert_rows(
        assign_shards(documents([], DOC_SIZES_SCHEMA), F.col("key"), F.col("size"), 8),
        [],
    )


def test_writes_rows_to_assigned_shard_partition(spark, frame, tmp_path):
    df = frame([(n, n, 1) for n in range(4)], DOC_SIZES_SCHEMA)
    write_shards(
        assign_shards(df, F.col("key"), F.col("size"), 2), str(tmp_path / "out")
    )
    second_shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=1"))
    assert_rows(second_shard_df.select("doc_id", "slot"), [(2, 0), (3, 1)])
