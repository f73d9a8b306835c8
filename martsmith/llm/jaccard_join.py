"""Jaccard similarity self-join on document shingle sets, using adaptive multi-match prefix filtering.

Given a global shingle order, at most n - ceil(threshold * n) of a set's n shingles (its *slack*) can be missing
from a similar set. Two similar sets therefore share m shingles among the first slack + m of each, for any m up to
their overlap. A larger m means longer prefixes to join, but far fewer pairs to verify (Wang, Li and Feng, 2012).

1. Deduplicate identical sets. A first pass, in hash order and with a large m, prunes sets whose prefix has
   too few shingles that occur in any other prefix.
2. Sort each remaining set by ascending shingle frequency and choose the m with the lowest estimated cost.
3. Prune a set from any posting list in which even the best candidate couldn't match it.
4. Self-join short posting lists and verify only the pairs that co-occur in enough of them.
5. Verify long posting lists against an anchor instead of self-joining them, and compare unresolved pairs in ``tiles``.

Every filter is lossless. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.components import connected_components
from martsmith.llm.shingles import shingle_set
from martsmith.llm.tiles import (
    EDGE_SUMMARY_SCHEMA,
    Tile,
    summarize_edges,
    map_tiles,
    count_pairwise_overlaps,
)
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import lookup
from martsmith.operators.steps import broadcast_if_small, materialize_and_clean_up
from martsmith.sources.folders import materialize

# Cost model: the cost of verifying one shingle relative to joining one posting, and the probability that a
# dissimilar candidate still passes the filter when one more prefix match is required.
_COST_PER_VERIFIED_SHINGLE = 0.1
_SURVIVAL_PER_MATCH = 0.25


@dataclass(frozen=True)
class Jaccard:
    """Documents match when their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings affect performance but never the result: the maximum m, the maximum posting list length
    for a self-join, and the block capacity in sets and in shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    short_list: int = 8
    block_sets: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: str) -> str:
        """Return a SQL expression for the minimum overlap between a set of this size and any similar set."""
        numerator, denominator = self.ratio
        return f"(({numerator}L * {size} + {denominator - 1}) div {denominator})"

    def reached(self, overlap, size, other_size):
        """Check whether the overlap meets the threshold for these set sizes. Exact for both columns and arrays."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


class SimilarPairs(NamedTuple):
    """Similar ``pairs`` of representatives (``a`` < ``b``, ``jaccard``); ``members`` maps documents to representatives."""

    pairs: DataFrame
    members: DataFrame


def _prepare_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    texts = docs.select(
        F.col(doc_id).cast("long").alias("node"),
        F.col(text).cast("string").alias("text"),
    )
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _first_pass_min_matches(jaccard: Jaccard, size: str) -> str:
    return f"least({size} - {jaccard.least_overlap(size)} + 1, {jaccard.least_overlap(size)})"


def _build_sketches(texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Compute the size, digest and hash-ordered prefix of each row's shingle set."""
    prefix_length = f"size - {jaccard.least_overlap('size')} + {_first_pass_min_matches(jaccard, 'size')}"
    sets = texts.select(
        "node",
        "text_hash",
        shingle_set(F.col("text"), jaccard.shingle_words).alias("set"),
    )
    with_size = sets.selectExpr(
        "node", "text_hash", "set.*", "bigint(size(set.shingles)) AS size"
    )
    prefix_expr = f"slice(shingles, 1, int({prefix_length})) AS prefix"
    return with_size.selectExpr(
        "* EXCEPT (shingles)", f"{prefix_length} AS length", prefix_expr
    )


def _assign_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per document, with ``representative`` set to the smallest id that has the same non-empty set."""
    docs = sketches.drop("prefix")
    deduplicated = first_per_key(docs.filter("node IS NOT NULL"), ["node"], "text_hash")
    representatives = (
        deduplicated.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("representative"))
    )
    members = lookup(deduplicated, representatives, "digest").withColumn(
        "representative", F.coalesce("representative", "node")
    )
    return members.unionByName(docs.filter("node IS NULL"), allowMissingColumns=True)


def _filter_candidates(
    members: DataFrame, sketches: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the representatives that remain after first-pass prefix filtering."""
    postings = sketches.select(
        F.xxhash64("digest").alias("owner"), F.explode("prefix").alias("shingle")
    )
    owner_bounds = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unshared_counts = (
        owner_bounds.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    sets = members.filter("node = representative AND size > 0").withColumn(
        "owner", F.xxhash64("digest")
    )
    smallest_set_min_matches = _first_pass_min_matches(
        jaccard, jaccard.least_overlap("size")
    )
    candidates = lookup(sets, unshared_counts, "owner").filter(
        f"length - coalesce(unshared, 0) >= {smallest_set_min_matches}"
    )
    return candidates.select("node", "text_hash")


def _build_adaptive_prefixes(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Compute each set's shared ``shingles`` (rarest first), lowest-cost m (``matches``) and ``prefix``.

    Shingles unique to one set would sort first. They are omitted, which only shortens the prefix.
    """
    with_size = sets.selectExpr("*", "bigint(size(shingles)) AS size")
    postings = with_size.selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    ranked = (
        lookup(postings, shared_shingles, "shingle", "inner")
        .groupBy("node", "size")
        .agg(F.expr("sort_array(collect_list(struct(others, shingle))) AS ranked"))
        .selectExpr(
            "*", f"int(size(ranked) - {jaccard.least_overlap('size')}) AS slack"
        )
        .filter("slack >= 0")
    )
    join_cost = (
        "aggregate(slice(ranked, 1, slack + m), 0L, (met, entry) -> met + entry.others)"
    )
    total_cost = f"{join_cost} * (1 + size * {_COST_PER_VERIFIED_SHINGLE}D * pow({_SURVIVAL_PER_MATCH}, m - 1))"
    m_values = f"sequence(1, int(least({jaccard.max_matches}, {jaccard.least_overlap('size')})))"
    with_best_m = ranked.selectExpr(
        "*",
        f"array_min(transform({m_values}, m -> struct({total_cost}, m AS m))).m AS matches",
    )
    prefix_expr = "slice(ranked.shingle, 1, slack + matches) AS prefix"
    return with_best_m.selectExpr(
        "node", "size", "matches", "ranked.shingle AS shingles", prefix_expr
    )


def _build_postings(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Build prefix postings that could yield a match. ``anchor`` is the most central set of a long list, else null.

    The position of any of a set's first m matches gives an upper bound on its overlap. ``surplus`` is how far that
    bound exceeds the overlap required with an equal-sized set, and two sets can match only if their surpluses sum to
    at least 0. This prunes pages that share a template but differ too much to match, without comparing them.
    """
    numerator, denominator = jaccard.ratio
    surplus_expr = f"{numerator + denominator}L * least(shared - place + matches - 1, shared) - {2 * numerator}L * size AS surplus"
    postings = (
        sets.selectExpr("*", "size(shingles) AS shared")
        .selectExpr(
            "node",
            "size",
            "matches",
            "shared",
            "posexplode(prefix) AS (place, shingle)",
        )
        .selectExpr("*", surplus_expr)
    )
    list_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS length"),
        F.expr("max(surplus) AS best_surplus"),
        F.expr("max(struct(shared / size, xxhash64(node), node)).node AS central"),
    )
    filtered_postings = lookup(
        postings,
        list_stats.filter("length > 1"),
        "shingle",
        "inner",
        where="surplus + best_surplus >= 0",
    )
    anchor_expr = f"if(length > {jaccard.short_list}, central, NULL) AS anchor"
    return filtered_postings.selectExpr(
        "shingle",
        anchor_expr,
        "node",
        "size",
        "matches",
        "bigint(shared - place) AS rest",
    )


def _build_index(
    texts: DataFrame, jaccard: Jaccard
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the document-to-representative mapping, the candidate sets and their postings."""
    sketches = materialize(_build_sketches(texts, jaccard))
    members = materialize(_assign_representatives(sketches))
    candidates = materialize(_filter_candidates(members, sketches, jaccard))
    candidate_texts = lookup(
        texts, broadcast_if_small(candidates), ["node", "text_hash"], "left_semi"
    )
    shingles = shingle_set(F.col("text"), jaccard.shingle_words)["shingles"]
    full_sets = materialize(
        first_per_key(candidate_texts, ["node"], "text_hash").select(
            "node", shingles.alias("shingles")
        )
    )
    sets = materialize(_build_adaptive_prefixes(full_sets, jaccard))
    return members, sets, materialize(_build_postings(sets, jaccard))


def _find_short_list_candidates(postings: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Find pairs that co-occur in enough short posting lists, counting only matches that pass the positional filter."""
    short_postings = postings.filter("anchor IS NULL")
    min_matches = F.least("x.matches", "y.matches")
    max_overlap = F.least(
        F.least("x.rest", "y.rest") + min_matches - 1, F.col("x.size"), F.col("y.size")
    )
    prefix_matches = (
        short_postings.alias("x")
        .join(short_postings.alias("y"), "shingle")
        .filter(
            (F.col("x.node") < F.col("y.node"))
            & jaccard.reached(max_overlap, F.col("x.size"), F.col("y.size"))
        )
        .select(
            F.col("x.node").alias("a"),
            F.col("y.node").alias("b"),
            min_matches.alias("needed"),
        )
    )
    return (
        prefix_matches.groupBy("a", "b", "needed")
        .count()
        .filter("count >= needed")
        .select("a", "b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Add each pair's exact ``jaccard`` similarity and a ``linked`` flag for whether it meets the threshold."""
    for side in "ba":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"shingles AS {side}_shingles"
        )
        pairs = lookup(pairs, side_sets, side, "inner")
    with_overlap = pairs.selectExpr(
        "* EXCEPT (a_shingles, b_shingles)",
        "bigint(size(array_intersect(a_shingles, b_shingles))) AS overlap",
    )
    is_similar = jaccard.reached(F.col("overlap"), F.col("a_size"), F.col("b_size"))
    return with_overlap.withColumns(
        {
            "linked": is_similar,
            "jaccard": F.expr("overlap / (a_size + b_size - overlap)"),
        }
    )


def _compute_overlaps(tile: Tile, jaccard: Jaccard) -> np.ndarray:
    """Return a tile's overlaps, with 0 for dissimilar pairs. Only sets that pass the prefix filter are fully compared."""
    left, right, pair_mask = tile
    min_matches = np.minimum.outer(
        left["matches"].to_numpy(), right["matches"].to_numpy()
    )
    is_candidate = pair_mask & (
        count_pairwise_overlaps(left["prefix"], right["prefix"]) >= min_matches
    )
    row_mask = is_candidate.any(1)
    column_mask = is_candidate.any(0)
    overlaps = np.zeros(pair_mask.shape, np.int64)
    overlaps[np.ix_(row_mask, column_mask)] = count_pairwise_overlaps(
        left["shingles"].filter(row_mask), right["shingles"].filter(column_mask)
    )
    is_similar = jaccard.reached(
        overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
    )
    return overlaps * (is_candidate & is_similar)


def _compute_tile_edges(jaccard: Jaccard, tile: Tile) -> pa.Table:
    return summarize_edges(tile, _compute_overlaps(tile, jaccard) > 0)


def _compute_tile_pairs(jaccard: Jaccard, tile: Tile) -> pa.Table:
    overlaps = _compute_overlaps(tile, jaccard)
    rows, columns = np.nonzero(overlaps)
    a = tile.left["node"].to_numpy()[rows]
    b = tile.right["node"].to_numpy()[columns]
    union_sizes = (
        tile.left["size"].to_numpy()[rows]
        + tile.right["size"].to_numpy()[columns]
        - overlaps[rows, columns]
    )
    return pa.table(
        {
            "a": np.minimum(a, b),
            "b": np.maximum(a, b),
            "jaccard": overlaps[rows, columns] / union_sizes,
        }
    )


def _get_dense_groups(postings: DataFrame, jaccard: Jaccard) -> DataFrame:
    share_expr = (
        f"least(1, 1 / {jaccard.block_sets} + size / {jaccard.block_shingles}) AS share"
    )
    return (
        postings.filter("anchor IS NOT NULL")
        .selectExpr("anchor", "node", share_expr)
        .distinct()
    )


def find_similar_pairs(
    docs: DataFrame,
    jaccard: Jaccard = Jaccard(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, along with each document's ``n_shingles`` and ``representative``.

    A group of n near-duplicates has up to n * (n - 1) / 2 pairs; ``find_similarity_groups`` avoids enumerating them.
    See that function for how nulls, empty texts and duplicate ids are handled.
    """
    members, sets, postings = _build_index(_prepare_texts(docs, doc_id, text), jaccard)
    short_list_pairs = _verify_pairs(
        _find_short_list_candidates(postings, jaccard), sets, jaccard
    ).filter("linked")
    dense_groups = _get_dense_groups(postings, jaccard).withColumn(
        "settled", F.lit(False)
    )
    tile_pairs = map_tiles(
        dense_groups,
        sets,
        partial(_compute_tile_pairs, jaccard),
        "a long, b long, jaccard double",
    )
    return SimilarPairs(
        short_list_pairs.select("a", "b", "jaccard").union(tile_pairs).distinct(),
        members.select(
            F.col("node").alias(doc_id),
            F.col("size").alias("n_shingles"),
            "representative",
        ),
    )


def _build_spanning_edges(
    sets: DataFrame, postings: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Build enough edges to preserve connected components. Sets that match their anchor need no edges between them."""
    anchor_pairs = _get_dense_groups(postings, jaccard).selectExpr(
        "anchor AS a", "node AS b", "share"
    )
    pairs = anchor_pairs.unionByName(
        _find_short_list_candidates(postings, jaccard), allowMissingColumns=True
    )
    verified = materialize(
        _verify_pairs(pairs, sets, jaccard).select("a", "b", "share", "linked")
    )
    dense_groups = verified.filter("share IS NOT NULL").selectExpr(
        "a AS anchor", "b AS node", "share", "linked AS settled"
    )
    tile_edges = materialize(
        map_tiles(
            dense_groups,
            sets,
            partial(_compute_tile_edges, jaccard),
            EDGE_SUMMARY_SCHEMA,
        )
    )
    return verified.filter("linked").select("a", "b").union(tile_edges.select("a", "b"))


def find_similarity_groups(
    docs: DataFrame,
    jaccard: Jaccard = Jaccard(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer id, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Full texts are compared regardless of length, and the threshold is inclusive. A text that is null or has no
    words has no shingles and never matches. Rows with the same id produce a single result; if their texts differ,
    the one with the smallest hash is used. Each row with a null id is returned with a null component and never
    matches. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        members, sets, postings = _build_index(
            _prepare_texts(docs, doc_id, text), jaccard
        )
        components = connected_components(
            _build_spanning_edges(sets, postings, jaccard)
        )
        return lookup(
            members,
            components.withColumnRenamed("node", "representative"),
            "representative",
        ).select(
            F.col("node").alias(doc_id),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "representative").alias("component_id"),
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    jaccard: Jaccard = Jaccard(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row with the smallest id per ``find_similarity_groups`` group, plus all rows with a null id."""
    groups = find_similarity_groups(docs, jaccard, doc_id, text).toDF(
        "node", "n_shingles", "component"
    )
    keyed_docs = docs.filter(F.isnotnull(doc_id)).select(
        F.struct("*").alias("row"),
        F.col(doc_id).cast("long").alias("node"),
        F.xxhash64(F.col(text).cast("string")).alias("text_hash"),
    )
    deduplicated = first_per_key(keyed_docs, ["node"], "text_hash").join(
        groups.filter("node <> component"), "node", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull(doc_id)))
