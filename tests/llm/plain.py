"""Naive reference implementations and helpers shared by the operator tests."""

import re
from itertools import combinations

import pyarrow.parquet as pq


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_unique_text(prefix, count):
    """Return a text of ``count`` distinct words. Texts with different prefixes share no words."""
    return " ".join(f"{prefix}_{i}" for i in range(count))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text, width):
    lowered = [word.encode().lower() for word in words(text)]
    return {
        tuple(lowered[start : start + width])
        for start in range(max(len(lowered) - width + 1, bool(lowered)))
    }


def find_jaccard_pairs(sets, threshold_pct):
    """Return the Jaccard similarity of each pair of overlapping sets at or above the percentage threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= threshold_pct * union
    }
