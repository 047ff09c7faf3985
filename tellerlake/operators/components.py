"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration assigns every node a leader, the node with the lowest hash within two hops, and contracts the graph to
those leaders. A star of any size collapses in one iteration, a chain takes O(log n), and converged components drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.skew import ROWS_PER_SALT, HotKeys, salted_join
from tellerlake.sources.scratch import Store, materialize, workspace


def find_connected_components(
    edges: DataFrame, store: Store | None = None, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the smallest reachable node) and `component_size`.

    `edges` must have two columns of the same type. Direction, duplicates, self-loops and null endpoints are ignored.
    The result is backed by one table, materialized with `store` if given. All other intermediate tables are deleted
    before returning.
    """
    with workspace(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(_normalize_edges(edges.toDF("node", "other")))
        leader_mappings: list[DataFrame] = []
        while not edges.isEmpty():
            leaders, hot_nodes = _choose_leaders(
                edges, len(leader_mappings), checkpoint, rows_per_salt
            )
            leader_mappings.append(leaders)
            edges = checkpoint(_contract_edges(edges, leaders, hot_nodes))

        roots = (leader_mappings.pop() if leader_mappings else edges).toDF(
            "node", "root"
        )
        for leaders in reversed(leader_mappings):
            hot_leaders = HotKeys.count(leaders, "leader", rows_per_salt)
            joined = salted_join(
                leaders, roots.toDF("leader", "root"), "leader", hot_leaders
            )
            roots = joined.selectExpr("node", "coalesce(root, leader) AS root")
        roots = store(roots) if store else materialize(roots, "roots")

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(
        roots, components, "root", HotKeys.count(roots, "root", rows_per_salt)
    ).drop("root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_edges.distinct()


def _choose_leaders(
    edges: DataFrame, seed: int, store: Store, rows_per_salt: int
) -> tuple[DataFrame, HotKeys]:
    """Return each node's `leader` and the high-degree nodes that need salting."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    min_hash_leader = F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader")
    min_hash_endpoint = F.expr(
        f"if(xxhash64(node, {seed}) <= xxhash64(other, {seed}), node, other)"
    )

    one_hop = store(
        symmetric_edges.withColumn("leader", min_hash_endpoint)
        .groupBy("node")
        .agg(min_hash_leader, F.count("*").alias("degree"))
    )
    hot_nodes = HotKeys.from_sizes(one_hop.drop("leader"), rows_per_salt)
    two_hops = (
        salted_join(symmetric_edges, one_hop, "node", hot_nodes, "inner")
        .groupBy("other")
        .agg(min_hash_leader)
    )
    return store(two_hops.toDF("node", "leader")), hot_nodes


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their leaders. Each pass maps one endpoint, then swaps the two."""
    for _ in range(2):
        edges = (
            salted_join(edges, leaders, "node", hot_nodes, "inner")
            .select("other", "leader")
            .toDF("node", "other")
        )
    return _normalize_edges(edges)
