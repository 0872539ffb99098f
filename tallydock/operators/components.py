"""Connected components by iterative graph contraction.

Each iteration assigns every node a leader from its own component and replaces each edge's endpoints
with their leaders. Leaders are chosen by a fresh random rank, so the graph shrinks by a constant
factor per iteration for any topology, and an n-node chain takes about log n iterations (Bögeholz et
al., "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.session import register_pickle_by_value
from tallydock.storage import truncate_lineage

register_pickle_by_value(__name__)

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    `edges` must have two columns of the same type. Each task buffers about `edges_in_memory` edges.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_maps = []
    while not edges.isEmpty():
        leaders = truncate_lineage(
            _find_leaders(edges, len(leader_maps), edges_in_memory)
        )
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.toDF(endpoint, "leader"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)
        leader_maps.append(leaders)

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return truncate_lineage(ordered.distinct())


def _find_leaders(edges: DataFrame, iteration: int, edges_in_memory: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable through the edges buffered in its task."""
    ranked = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .hint("rebalance", "node")
        .sortWithinPartitions("node")
        .withColumn("rank", F.xxhash64(F.lit(iteration), "node"))
        .withColumn("other_rank", F.xxhash64(F.lit(iteration), "other"))
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= edges_in_memory:
                yield _find_local_leaders(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _find_local_leaders(pa.concat_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    candidates = ranked.mapInArrow(
        find_candidates, f"node {node_type}, rank bigint, leader {node_type}"
    )
    lowest_ranked = F.min(F.struct("rank", "leader"))
    return candidates.groupBy("node").agg(lowest_ranked["leader"].alias("leader"))


def _find_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays([edges["node"], edges["other"]]).dictionary_encode()
    codes = nodes.indices.to_numpy()
    ranks = np.empty(len(nodes.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["rank"], edges["other_rank"]])
    rank_order = np.argsort(ranks)
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)

    root = np.arange(len(ranks))
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]

    unique_src = np.unique(src)
    leaders = rank_order[root[unique_src]]
    columns = [
        nodes.dictionary.take(rank_order[unique_src]),
        ranks[leaders],
        nodes.dictionary.take(leaders),
    ]
    return pa.record_batch(columns, names=["node", "rank", "leader"])
