"""Aggregate over a parent-child hierarchy of any depth, which may contain cycles.

Pointer doubling keeps one row per node. After k iterations, `up` is the ancestor 2^k levels above
the node, and its totals cover all nodes fewer than 2^k levels below it. A depth of d takes about
log2(d) iterations, and the transitive closure is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.storage import truncate_lineage


def roll_up(nodes: DataFrame) -> DataFrame:
    """Compute `root`, `branch_size` and `branch_weight` from `node`, `parent` and `weight` rows.

    A parent missing from `nodes` is treated as null. A branch is a node and all its descendants,
    each counted once. `root` is null for nodes that are in a cycle or lead into one.
    """
    nodes = truncate_lineage(nodes.select("node", "parent", "weight"))
    valid_parents = nodes.selectExpr("node AS parent", "node AS up")
    state = truncate_lineage(
        nodes.join(valid_parents, "parent", "left").selectExpr(
            "node",
            "weight",
            "up",
            "node AS top",
            "node AS lowest",
            "1L AS size",
            "weight AS total",
        )
    )
    prev_reached_count = None
    while True:
        state = truncate_lineage(_pointer_doubling_step(state))
        active_count, reached_count, relabelled_count = state.selectExpr(
            "count(up)",
            "count_if(is_reached)",
            "count_if(is_reached AND is_relabelled)",
        ).first()
        if not active_count:
            return _select_result(state)
        # Once the set of pointer targets stops shrinking, it contains exactly the cycle nodes.
        if reached_count == prev_reached_count and not relabelled_count:
            return _select_result(_with_cycle_totals(state))
        prev_reached_count = reached_count


def _pointer_doubling_step(state: DataFrame) -> DataFrame:
    """Double the distance of each `up` pointer and propagate totals to ancestors.

    On the path from a node to its `up` (exclusive), `top` is the highest ancestor and `lowest` is
    the minimum node ID.
    """
    ancestors = state.selectExpr("node AS up", "struct(up, top, lowest) AS above")
    advanced = state.join(ancestors, "up", "left").selectExpr(
        "node",
        "size",
        "total",
        """struct(
            weight,
            above.up AS up,
            coalesce(above.top, top) AS top,
            least(above.lowest, lowest) AS lowest,
            above.lowest < lowest AS is_relabelled
        ) AS own""",
    )
    contributions = state.filter("up IS NOT NULL").selectExpr(
        "up AS node", "size", "total"
    )
    return (
        advanced.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("size").alias("size"),
            F.sum("total").alias("total"),
            (F.count("*") > 1).alias("is_reached"),
            F.max("own").alias("own"),
        )
        .select("node", "size", "total", "is_reached", "own.*")
    )


def _with_cycle_totals(state: DataFrame) -> DataFrame:
    """Replace the totals of cycle nodes, which pointer doubling overcounts, with component totals."""
    cycle_nodes = state.filter("is_reached")
    totals = (
        state.select("up", "weight")
        .join(cycle_nodes.selectExpr("node AS up", "lowest"), "up")
        .groupBy("lowest")
        .agg(F.count("*").alias("size"), F.sum("weight").alias("total"))
    )
    corrected = join_lookup(cycle_nodes.drop("size", "total"), totals, "lowest")
    return state.filter("NOT is_reached").unionByName(corrected)


def _select_result(state: DataFrame) -> DataFrame:
    return state.selectExpr(
        "node",
        "if(up IS NULL, top, NULL) AS root",
        "size AS branch_size",
        "total AS branch_weight",
    )
