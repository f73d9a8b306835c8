"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its random projections. Only ids and hashes are shuffled, a few
tables at a time, so shuffle disk usage doesn't grow with the number of tables. Small buckets produce candidate
pairs. A longer hash, the *sketch*, filters out chance collisions, and the rest are verified by exact cosine similarity.
Dense buckets are verified in ``tiles``. There, vectors within half the threshold angle of the same anchor form a
*core*: by the triangle inequality they all match each other, so their edges are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import build_list_array, lengths_to_offsets, slice_by_size
from martsmith.llm.components import connected_components
from martsmith.llm.tiles import (
    EDGE_SUMMARY_SCHEMA,
    Tile,
    summarize_edges,
    map_tiles,
    count_pairwise_overlaps,
)
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import lookup, union_all
from martsmith.operators.steps import materialize_and_clean_up
from martsmith.sources.folders import materialize

_VALUES_PER_BATCH = 1 << 16
_ROUNDING_MARGIN = 1e-9
_SKETCH_BITS, _SKETCH_SHARE_OF_MISSES = 63, 0.05


@dataclass(frozen=True)
class CosineHashing:
    """Cosine LSH settings. Two vectors match when their cosine similarity is at least ``threshold``.

    Regardless of dataset size, the false negative rate is at most ``miss_rate`` for pairs exactly at the threshold,
    and much lower for more similar pairs. The settings after ``seed`` are for performance tuning only.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    seed: int = 0
    small_bucket: int = 8
    block_vectors: int = 512
    tables_at_once: int = 16

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    def layout(self, count: int) -> tuple[int, int]:
        """Return (tables, bits) for ``count`` vectors, sized to meet the miss rate and keep most buckets singletons."""
        bits = count.bit_length() + 4
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(
                math.log(self.miss_rate * (1 - _SKETCH_SHARE_OF_MISSES))
                / math.log1p(-collision_prob)
            ),
            bits,
        )

    @property
    def sketch_distance(self) -> int:
        """Maximum Hamming distance between candidate sketches, given the sketch filter's share of the miss rate."""
        flip_prob = math.acos(self.threshold) / math.pi
        tail_prob = 0.0
        for distance in range(_SKETCH_BITS, 0, -1):
            tail_prob += (
                math.comb(_SKETCH_BITS, distance)
                * flip_prob**distance
                * (1 - flip_prob) ** (_SKETCH_BITS - distance)
            )
            if tail_prob > self.miss_rate * _SKETCH_SHARE_OF_MISSES:
                return distance
        return 0

    @property
    def core_cosine(self) -> float:
        return math.cos(math.acos(self.threshold) / 2) + _ROUNDING_MARGIN


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as a flat float64 array, along with their start offsets."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets), lengths)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values * values, offsets)), lengths),
        offsets,
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    return _normalize_vectors(vectors)[0].reshape(len(vectors), -1)


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        lengths, cosines = pc.list_value_length(left), []
        for left_chunk, right_chunk in zip(
            slice_by_size(left, lengths, _VALUES_PER_BATCH),
            slice_by_size(right, lengths, _VALUES_PER_BATCH),
        ):
            values, offsets = _normalize_vectors(left_chunk)
            cosines.append(
                np.add.reduceat(values * _normalize_vectors(right_chunk)[0], offsets)
            )
        return pa.array(np.concatenate(cosines))

    return cosine_udf.asNondeterministic()(left_col, right_col)


def _hash_to_buckets(vector_col: str, tables: range, bits: int, seed: int) -> Column:
    """Compute a vector's bucket key in each hash table: the table index followed by one bit per hyperplane."""

    def generate_hyperplanes(dims: int) -> np.ndarray:
        rngs = (np.random.default_rng([seed, dims, bits, table]) for table in tables)
        return np.hstack([rng.standard_normal((dims, bits)) for rng in rngs])

    @F.arrow_udf("array<long>")
    def buckets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_hyperplanes = cache(generate_hyperplanes)
        n_tables = len(tables)
        for batch in batches:
            for vectors in slice_by_size(
                batch, pc.add(pc.list_value_length(batch), n_tables), _VALUES_PER_BATCH
            ):
                lengths = pc.list_value_length(vectors).to_numpy()
                keys = np.empty((len(vectors), n_tables), np.int64)
                for dims in np.unique(lengths).tolist():
                    sign_bits = (
                        _to_normalized_matrix(vectors.filter(lengths == dims))
                        @ get_hyperplanes(dims)
                        > 0
                    )
                    keys[lengths == dims] = sign_bits.reshape(-1, n_tables, bits) @ (
                        1 << np.arange(bits)
                    )
                yield build_list_array(
                    (keys + (np.array(tables) << bits)).ravel(),
                    np.full(len(vectors), n_tables),
                )

    return buckets_udf(vector_col)


def _find_shared_buckets(
    points: DataFrame, tables: range, bits: int, hashing: CosineHashing
) -> DataFrame:
    """Return members of buckets with multiple vectors. ``anchor`` is a random member for dense buckets, else null."""
    hashed = materialize(
        points.select(
            "node",
            "dims",
            _hash_to_buckets("vector", tables, bits, hashing.seed).alias("buckets"),
        )
    )
    entries = hashed.selectExpr("node", "dims", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("dims", "bucket").agg(
        F.expr("count(*) AS size"), F.expr("min_by(node, xxhash64(node)) AS drawn")
    )
    anchor_expr = f"if(size > {hashing.small_bucket}, drawn, NULL) AS anchor"
    return lookup(
        entries,
        bucket_stats.filter("size > 1").selectExpr("dims", "bucket", anchor_expr),
        ["dims", "bucket"],
        "inner",
    )


def _find_lsh_collisions(points: DataFrame, hashing: CosineHashing) -> DataFrame:
    """Find shared buckets in all tables. Each batch of tables is materialized and cleaned up before the next."""
    n_tables, bits = hashing.layout(points.count())
    table_batches = [
        range(n_tables)[start:][: hashing.tables_at_once]
        for start in range(0, n_tables, hashing.tables_at_once)
    ]
    jobs = (
        partial(_find_shared_buckets, points, table_batch, bits, hashing)
        for table_batch in table_batches
    )
    return union_all(
        [materialize_and_clean_up(points.sparkSession, job) for job in jobs]
    )


def _assign_dense_groups(
    collisions: DataFrame, points: DataFrame, hashing: CosineHashing
) -> DataFrame:
    """Collect ``anchors`` for each vector in a dense group, and pick one as its ``core`` if any is close enough."""
    members = (
        collisions.filter("anchor IS NOT NULL").select("anchor", "node").distinct()
    )
    with_vectors = lookup(members, points.select("node", "vector"), "node", "inner")
    with_anchor_vectors = lookup(
        with_vectors,
        points.selectExpr("node AS anchor", "vector AS centre"),
        "anchor",
        "inner",
    )
    flagged = with_anchor_vectors.select(
        "anchor",
        "node",
        (_cosine_similarity("vector", "centre") >= hashing.core_cosine).alias("close"),
    )
    return flagged.groupBy("node").agg(
        F.expr("collect_list(anchor) AS anchors"),
        F.expr("min_by(anchor, if(close, xxhash64(anchor), NULL)) AS core"),
    )


def _find_small_bucket_pairs(
    collisions: DataFrame, points: DataFrame, hashing: CosineHashing
) -> DataFrame:
    """Return candidate pairs that share a small bucket and pass the sketch Hamming distance filter."""
    members = lookup(
        collisions.filter("anchor IS NULL"),
        points.select("node", "sketch"),
        "node",
        "inner",
    )
    pairs = members.alias("x").join(members.alias("y"), ["dims", "bucket"])
    candidates = pairs.filter(
        f"x.node < y.node AND bit_count(x.sketch ^ y.sketch) <= {hashing.sketch_distance}"
    )
    return candidates.selectExpr("x.node AS a", "y.node AS b").distinct()


def _build_pair_edges(
    pairs: DataFrame, assigned_points: DataFrame, threshold: float
) -> DataFrame:
    """Build edges in both directions for pairs that meet the threshold and share no dense group."""
    for side in "ab":
        side_vectors = assigned_points.selectExpr(
            f"node AS {side}", f"vector AS {side}_vector", f"anchors AS {side}_anchors"
        )
        pairs = lookup(pairs, side_vectors, side, "inner")
    candidates = pairs.filter("arrays_overlap(a_anchors, b_anchors) IS NOT TRUE")
    matches = candidates.select(
        "a", "b", _cosine_similarity("a_vector", "b_vector").alias("cosine")
    ).filter(F.col("cosine") >= threshold)
    return matches.selectExpr("stack(2, a, b, b, a) AS (a, b)", "1L AS n_links")


def _build_core_edges(assignments: DataFrame) -> DataFrame:
    core_members = assignments.filter("core IS NOT NULL")
    with_core_size = lookup(
        core_members, core_members.groupBy("core").count(), "core", "inner"
    )
    return with_core_size.selectExpr("node AS a", "core AS b", "count - 1 AS n_links")


def _get_lower_anchors(block: pa.RecordBatch) -> pa.Array:
    """Return each member's anchor ids below this group's, so a pair counts only under its smallest shared anchor."""
    anchors = block["anchors"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(block["anchors"]).to_numpy()
    is_lower = anchors < block["anchor"][0].as_py()
    return build_list_array(
        anchors[is_lower], np.bincount(row_indices[is_lower], minlength=len(block))
    )


def _compute_tile_edges(threshold: float, tile: Tile) -> pa.Table:
    left, right, pair_mask = tile
    edge_mask = pair_mask & (
        _to_normalized_matrix(left["vector"]) @ _to_normalized_matrix(right["vector"]).T
        >= threshold
    )
    edge_mask &= (
        count_pairwise_overlaps(_get_lower_anchors(left), _get_lower_anchors(right))
        == 0
    )
    edge_mask &= count_pairwise_overlaps(left["cores"], right["cores"]) == 0
    return summarize_edges(tile, edge_mask)


def _build_dense_group_edges(
    assignments: DataFrame, assigned_points: DataFrame, hashing: CosineHashing
) -> DataFrame:
    """Build edges within dense groups, excluding intra-core edges. Each group's largest core is marked ``settled``."""
    members = assignments.selectExpr("explode(anchors) AS anchor", "node", "core")
    core_sizes = members.filter("core IS NOT NULL").groupBy("anchor", "core").count()
    largest_cores = core_sizes.groupBy("anchor").agg(
        F.expr("max(struct(count, core)).core AS largest")
    )
    dense_groups = lookup(members, largest_cores, "anchor").selectExpr(
        "anchor",
        "node",
        "(core = largest) IS TRUE AS settled",
        f"1 / {hashing.block_vectors} AS share",
    )
    payloads = assigned_points.filter("anchors IS NOT NULL").selectExpr(
        "* EXCEPT (core)", "array_compact(array(core)) AS cores"
    )
    return map_tiles(
        dense_groups,
        payloads,
        partial(_compute_tile_edges, hashing.threshold),
        EDGE_SUMMARY_SCHEMA,
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    hashing: CosineHashing = CosineHashing(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (its component's smallest id) and ``kept`` flag.

    ``n_links`` counts direct matches with other vectors, including exact duplicates. The smallest id in each
    connected component is ``kept``. Pairs below the threshold or with different dimensions never match, nor do
    vectors that are null, empty or zero, or contain null or non-finite values. Rows with the same id all get the
    result for that id's valid vector with the smallest hash. Rows with a null id have no matches, get a null
    component and are kept. Other columns are ignored.
    """
    is_float32 = df.select(embedding).dtypes[0][1] == "array<float>"
    vector = F.col(embedding).cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(
        F.col(vec_id).cast("long").alias("node"), vector.alias("vector")
    )
    is_valid = "node IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"

    def build_results() -> DataFrame:
        sketch = _hash_to_buckets("vector", range(1), _SKETCH_BITS, hashing.seed)[0]
        deduplicated = first_per_key(
            vectors.filter(is_valid), ["node"], "xxhash64(vector)"
        )
        points = materialize(
            deduplicated.withColumns({"dims": F.size("vector"), "sketch": sketch})
        )
        collisions = _find_lsh_collisions(points, hashing)
        assignments = materialize(_assign_dense_groups(collisions, points, hashing))
        assigned_points = lookup(points.select("node", "vector"), assignments, "node")
        pair_edges = _build_pair_edges(
            _find_small_bucket_pairs(collisions, points, hashing),
            assigned_points,
            hashing.threshold,
        )
        edges = materialize(
            union_all(
                [
                    pair_edges,
                    _build_core_edges(assignments),
                    _build_dense_group_edges(assignments, assigned_points, hashing),
                ]
            )
        )
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        return lookup(
            lookup(vectors, degrees, "node"), connected_components(edges), "node"
        ).select(
            F.col("node").alias(vec_id),
            F.expr("coalesce(n_links, 0L) AS n_links"),
            F.expr("coalesce(component, node) AS component_id"),
            F.expr("component IS NULL AS kept"),
        )

    return materialize_and_clean_up(df.sparkSession, build_results)
