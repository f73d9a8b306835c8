"""Traverse linked lists and hierarchies, such as 'next page' or 'parent category', to any depth.

Both operators use pointer doubling, so a chain of n links takes about log2(n) iterations of joins.
Each iteration is materialized to keep query plans short and to survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup, union_all
from martsmith.sources.folders import materialize, materialize_measuring


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, max_nodes: int = 0
) -> DataFrame:
    """Return the nodes reachable from each start node as ``start``, ``node`` and a zero-based ``step``.

    ``start_nodes`` has a ``start`` column. ``edges`` has ``node`` and ``next``, with at most one row per node.
    Traversal stops at a node with no outgoing edge, before revisiting a node, or after ``max_nodes`` (0: no limit).
    """
    visited = start_nodes.selectExpr("start", "start AS node", "0L AS step").distinct()
    jumps, stride = edges.select("node", "next"), 1
    while True:
        # Invariant: ``visited`` holds the first ``stride`` nodes of each chain, and each jump spans ``stride`` edges.
        next_nodes = lookup(visited, jumps, "node", "inner").selectExpr(
            "start", "next", f"step + {stride}"
        )
        extended = (
            visited.union(next_nodes)
            .groupBy("start", "node")
            .agg(F.expr("min(step) AS step"))
        )
        visited, [last_step] = materialize_measuring(extended, "max(step)")
        stride *= 2
        if last_step != stride - 1 or 0 < max_nodes <= stride:
            return visited.filter(F.col("step") < max_nodes) if max_nodes else visited
        jumps = materialize(
            lookup(
                jumps.toDF("node", "via"), jumps.toDF("via", "next"), "via", "inner"
            ).drop("via")
        )


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Resolve a hierarchy of ``node``, ``parent`` and ``label``.

    Returns each ``node`` with its ``root`` and its ``path``, the labels from the root down to the node. A
    root is a node whose parent is null or doesn't exist. Both are null if the node's ancestors form a cycle.
    """
    pending = nodes.selectExpr(
        "node", "parent AS above", "node AS root", "array(label) AS path"
    )
    resolved = [pending.filter("above IS NULL")]
    pending = pending.filter("above IS NOT NULL")
    previous_pending_count = None
    while True:
        ancestors = union_all([pending, *resolved]).toDF(
            "above", "their_above", "their_root", "their_path"
        )
        extended = lookup(pending, ancestors, "above").selectExpr(
            "node",
            "their_above AS above",
            "coalesce(their_root, root) AS root",
            "coalesce(concat(their_path, path), path) AS path",
        )
        extended, [pending_count] = materialize_measuring(extended, "count(above)")
        resolved.append(extended.filter("above IS NULL"))
        pending = extended.filter("above IS NOT NULL")
        # Each iteration resolves at least the shallowest pending node that has a root, so no progress means a cycle.
        if pending_count in (0, previous_pending_count):
            return (
                union_all(resolved)
                .drop("above")
                .unionByName(pending.select("node"), allowMissingColumns=True)
            )
        previous_pending_count = pending_count
