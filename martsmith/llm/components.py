"""Distributed connected components for graphs that need not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup
from martsmith.sources.folders import materialize


def _get_min_neighbours(edges_df: DataFrame, key_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(key_col)).agg(
        F.min("component").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(
        edges_df, _get_min_neighbours(edges_df, "component"), "component"
    )
    return joined_df.selectExpr("node", "coalesce(smallest, component) AS component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df, "node"), "node", "inner")
    return joined_df.selectExpr(
        "if(component = smallest, node, component) AS node", "smallest AS component"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, component, 0) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable through the edges (``a``, ``b``).

    The smallest node of each component has no output row. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. This alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    O(log^2 n) iterations for a component of size n. A high-degree node's edges are never collected in a single
    task, and every iteration is materialized.
    """
    edges_df = pairs_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    edges_df = materialize(_small_star(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of a small graph with edges (a, b) by their smallest reachable node."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels
