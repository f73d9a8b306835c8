"""Verify candidate pairs in skewed buckets without creating a row per pair or using a single task per bucket.

Oversized buckets are grouped by a shared member, their ``anchor``. Each group is hash-partitioned into bounded
blocks, and a task compares two blocks at a time as matrices. Members whose edges to one another are already known
are marked ``settled``. Settled blocks are never compared with each other, so the cost of a group of
near-duplicates is linear in its size.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.components import local_components
from martsmith.operators.joins import lookup

EDGE_SUMMARY_SCHEMA = "a long, b long, n_links long"

_COLUMNS_PER_BATCH = 4096


class Tile(NamedTuple):
    """Two blocks from one anchor group. ``pairs`` is a boolean mask of the pairs this tile must compare."""

    left: pa.RecordBatch
    right: pa.RecordBatch
    pairs: np.ndarray


def _build_tile(members: pa.Table) -> Tile:
    [batch] = members.combine_chunks().to_batches()
    left, right = (
        batch.filter(pc.equal(batch["block"], batch[side])) for side in ("low", "high")
    )
    pairs = np.ones((len(left), len(right)), bool)
    return Tile(
        left, right, np.triu(pairs, 1) if batch["low"][0] == batch["high"][0] else pairs
    )


def map_tiles(
    members: DataFrame,
    payloads: DataFrame,
    kernel: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on tiles that cover each pair in an anchor group once, unless both members are ``settled``.

    ``members`` has ``anchor``, ``node``, ``settled`` and ``share``, the fraction of a block the member occupies.
    The kernel receives ``anchor`` and the columns of ``payloads``, which has one row per ``node``.
    """
    block_counts = members.groupBy("anchor").agg(
        F.expr(
            "ceil(sum(if(settled, 0, CAST(share AS decimal(18, 6))))) AS loose_blocks"
        ),
        F.expr(
            "ceil(sum(if(settled, CAST(share AS decimal(18, 6)), 0))) AS settled_blocks"
        ),
    )
    block_assignments = lookup(
        members, block_counts.filter("loose_blocks > 0"), "anchor", "inner"
    ).selectExpr(
        "anchor",
        "node",
        "int(if(settled, loose_blocks + pmod(hash(node), settled_blocks), pmod(hash(node), loose_blocks))) AS block",
        "int(if(settled, loose_blocks, loose_blocks + settled_blocks)) AS partners",
    )
    replicated = (
        lookup(block_assignments, payloads, "node", "inner")
        .selectExpr(
            "* EXCEPT (partners)", "explode(sequence(0, partners - 1)) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    return replicated.groupBy("anchor", "low", "high").applyInArrow(
        lambda rows: kernel(_build_tile(rows)), schema
    )


def count_pairwise_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the intersection size of each left list with each right list. Lists must not contain duplicates."""
    left_values = left.flatten().unique()
    common = left_values.filter(pc.is_in(left_values, right.flatten()))

    def make_incidence_slicer(lists: pa.Array) -> Callable[[int], np.ndarray]:
        rows = pc.list_parent_indices(lists).to_numpy()
        columns = pc.index_in(lists.flatten(), common).fill_null(-1).to_numpy()

        def build_slice(start: int) -> np.ndarray:
            matrix = np.zeros(
                (len(lists), min(_COLUMNS_PER_BATCH, len(common) - start)), np.float32
            )
            in_slice = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
            matrix[rows[in_slice], columns[in_slice] - start] = 1
            return matrix

        return build_slice

    slice_left = make_incidence_slicer(left)
    slice_right = make_incidence_slicer(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        counts += (slice_left(start) @ slice_right(start).T).astype(np.int64)
    return counts


def summarize_edges(tile: Tile, adjacency: np.ndarray) -> pa.Table:
    """Return a row per non-isolated node ``a`` of a tile: its degree and the smallest node ``b`` in its component."""
    nodes, node_indices = np.unique(
        np.concatenate([tile.left["node"], tile.right["node"]]), return_inverse=True
    )
    rows, columns = np.nonzero(adjacency)
    a = node_indices[rows]
    b = node_indices[len(tile.left) + columns]
    degree = np.bincount(np.concatenate([a, b]), minlength=len(nodes))
    return pa.table(
        {"a": nodes, "b": nodes[local_components(len(nodes), a, b)], "n_links": degree}
    ).filter(degree > 0)
