import math

import numpy as np
import pytest

from martsmith.llm.embedding_dedup import CosineHashing, find_near_duplicate_vectors
from martsmith.llm.queries import embedding_duplicates
from tests.llm.plain import components
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), label, node == label)
        for node, label in labels.items()
    ]


@pytest.mark.parametrize("tuning", [{"block_vectors": 40}, {"small_bucket": 1}])
def test_clusters_of_varying_density_match_brute_force(spark, tuning):
    rng = np.random.default_rng(3)
    clusters = [
        (150, 0.0),
        (200, 0.08),
        (120, 0.22),
        (12, 0.2),
        (5, 0.2),
        *[(2, 0.22)] * 40,
        *[(1, 0.0)] * 100,
    ]
    vectors = np.concatenate(
        [
            rng.normal(size=24) + stddev * rng.normal(size=(size, 24))
            for size, stddev in clusters
        ]
    )
    rng.shuffle(vectors)
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, CosineHashing(miss_rate=1e-9, **tuning))
    ) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(4), []
    for pair in range(2000):
        x, y = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.95 + (1e-9 if pair % 2 else -1e-9)
        rows += [
            (2 * pair, x.tolist()),
            (2 * pair + 1, (cosine * x + math.sqrt(1 - cosine**2) * y).tolist()),
        ]
    duplicate_pairs = [
        node // 2
        for node, _, _, is_kept in collect_sorted_rows(
            find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, rows))
        )
        if not is_kept
    ]
    assert all(pair % 2 for pair in duplicate_pairs) and len(duplicate_pairs) >= 998


def test_embedding_duplicates_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        embedding_duplicates(spark, data_dir), "embedding_duplicates", data_dir
    )


def test_handles_invalid_vectors_extreme_magnitudes_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 1.0]), (23, [1.0, 1.0, 0.0])]
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (22, None),
    ]
    df = create_df(
        spark,
        f"{VECTOR_SCHEMA}, node string, kept string",
        [(*row, "mine", "too") for row in rows],
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        *[(node, 0, node, True) for node in range(12)],
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            *[(22, 2, 20, False)] * 3,
            (23, 0, 23, True),
        ],
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("count", [0, 10**3, 10**11])
def test_lsh_layout_stays_within_miss_rate(count):
    tables, bits = CosineHashing().layout(count)
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** bits
    ) ** tables <= 1e-4 and tables << bits < 2**63


@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.999])
@pytest.mark.parametrize("count", [0, 10**3, 10**11])
def test_lsh_tables_and_sketch_combined_stay_within_miss_rate(count, threshold):
    config = CosineHashing(threshold)
    flip_prob = math.acos(threshold) / math.pi
    tables, bits = config.layout(count)
    distance_pmf = np.polynomial.polynomial.polypow(
        [1 - flip_prob, flip_prob], 63, maxpower=63
    )
    assert (1 - (1 - flip_prob) ** bits) ** tables + distance_pmf[
        config.sketch_distance + 1 :
    ].sum() <= 1e-4


def test_sketch_filters_out_nearly_all_unrelated_pairs():
    num_passing = sum(
        math.comb(63, distance)
        for distance in range(CosineHashing().sketch_distance + 1)
    )
    assert num_passing / 2**63 < 0.01
