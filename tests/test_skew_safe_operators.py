"""Tests comparing skew-safe operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallydock.operators.components import connected_components
from tallydock.operators.hierarchy import roll_up
from tallydock.operators.joins import broadcast_if_small, join_lookup, matching
from tallydock.operators.ordered import (
    build_version_history,
    with_previous_value,
    with_range_block,
    with_rank,
)
from tallydock.operators.sampling import stratified_sample
from tallydock.session import session_settings
from tests.compare import assert_rows, assert_same, get_physical_plan

EVENT_SCHEMA = "key string, seq bigint, value string"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    keys = ["hot"] * 20 + [str(number) for number in range(40)]
    values = ["a", "a", "a", "a", "b", None]
    return sorted(
        (rng.choice(keys), seq**3 - 500, rng.choice(values)) for seq in range(900)
    )


def test_previous_value_is_carried_across_blocks(frame, events):
    df = frame(events, EVENT_SCHEMA)
    with session_settings(df.sparkSession, {"spark.sql.shuffle.partitions": "20"}):
        blocks_df = with_range_block(df, "seq", df)
    assert (
        max(Counter(row.block for row in blocks_df.collect()).values())
        <= 1.5 * len(events) / 20
    )
    expected = [
        (seq, previous[2] if previous[0] == key else None)
        for previous, (key, seq, _) in zip([(None,), *events], events)
    ]
    result_df = with_previous_value(blocks_df, ["key"], ["block"], "seq", "value")
    assert_rows(result_df.select("seq", "previous"), expected)


@pytest.mark.parametrize("block", ["0", "seq", "floor(cbrt(seq) / 12)"])
def test_version_history_is_independent_of_block_boundaries(frame, events, block):
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        starts = [next(run) for _, run in groupby(key_events, lambda event: event[2])]
        ends = [seq for _, seq, _ in starts[1:]] + [None]
        for version, ((_, seq, value), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, value, seq, end))
    df = frame(events, EVENT_SCHEMA).withColumn("block", F.expr(block))
    assert_rows(
        build_version_history(df, ["key"], ["block"], "seq", ["value"], "seq"), expected
    )


@pytest.mark.parametrize("edges_in_memory", [40, 1_000_000])
def test_connected_components_of_chains_stars_and_random_edges(
    spark, frame, edges_in_memory
):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(600, 700)) for _ in range(150)]
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))

    nodes_by_component = defaultdict(list)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels = connected_components(
            frame(edges, "a int, b int"), edges_in_memory
        ).collect()
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = {tuple(sorted(group)) for group in groups.values() if len(group) > 1}
    assert_same(map(sorted, nodes_by_component.values()), expected)


def test_graph_without_edges_has_no_components(frame):
    assert_rows(connected_components(frame([], "a string, b string")), [])


def generate_hierarchies():
    rng = random.Random(4)
    yield {node: rng.choice([None, 999, *range(200)]) for node in range(200)}
    yield {node: node - 1 for node in range(70)}
    yield {n: (n + 1) % 37 for n in range(37)} | {
        n: 40 + (n + 1) % 8 for n in range(40, 48)
    }


@pytest.mark.parametrize(
    "parents", list(generate_hierarchies()), ids=["random", "chain", "bare cycles"]
)
def test_roll_up_counts_each_node_once_per_subtree(frame, parents):
    subtrees, roots = defaultdict(list), {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        roots[node] = None if parents[path[-1]] in parents else path[-1]
        for ancestor in path:
            subtrees[ancestor].append(node)
    nodes = [(node, parent, node) for node, parent in parents.items()]
    expected = [
        (node, roots[node], len(tree), sum(tree)) for node, tree in subtrees.items()
    ]
    assert_rows(roll_up(frame(nodes, "node int, parent int, weight bigint")), expected)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    df = spark.range(50_000).selectExpr(
        "id",
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 30 THEN NULL ELSE 'hot' END AS kind",
    )

    def sample(source_df, seed):
        return set(stratified_sample(source_df, "id", "kind", 0.1, seed).collect())

    sampled_rows = sample(df, 1)
    assert Counter(row.kind for row in sampled_rows) == {
        "rare": 1,
        None: 3,
        "hot": 4997,
    }
    assert sample(df.repartition(5), 1) == sampled_rows
    assert 400 < len(sample(df, 2) & sampled_rows) < 600


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    lookup_df = spark.range(500).groupBy((F.col("id") % 100).alias("key")).count()
    with session_settings(spark, settings):
        joined_df = join_lookup(df, lookup_df, "key")
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_ranks_are_consecutive_when_most_rows_tie(frame):
    values = [None, *range(50), *[50] * 500, *range(51, 100)]
    df = frame(
        [(value, "kept") for value in values], "`a.b` int, _row string"
    ).repartition(5)
    ranked_df = with_rank(df, [F.col("`a.b`")], "rank")
    assert_rows(ranked_df, [(value, "kept", rank) for rank, value in enumerate(values)])


def test_only_small_tables_get_broadcast_hint(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for size in (10, 11):
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(size), 10), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (size == 10)


def test_matching_filters_history_by_batch_keys_without_shuffle(spark):
    matched_df = matching(spark.range(1000), spark.range(998, 1005), ["id"])
    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert_rows(matched_df, [(998,), (999,)])
