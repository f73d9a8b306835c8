from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martsmith.llm.knapsack import fit_to_budget, nearest_subset_sum
from martsmith.llm.mixing import Mix, mix_sources, plan_mix, assign_cyclic_weights
from martsmith.llm.queries import source_mix
from tests.llm.plain import make_unique_text, read_records, words
from tests.support import get_executed_plan, create_df, collect_sorted_rows

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def sampled_by_source(plan):
    totals = Counter()
    for row in plan:
        totals[row.source] += row.taken
    return totals


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_nearest_subset_sum_matches_brute_force(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    reachable_sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = nearest_subset_sum(
        lengths, counts, budget, np.random.default_rng(budget)
    )
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_to_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_corpus_mix_meets_source_targets(spark, data_dir):
    docs = read_records(data_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    targets = reference_targets(sizes)
    plan = sorted(source_mix(spark, data_dir).collect())
    assert [row[:3] for row in plan] == sorted(
        (d["doc_id"], len(words(d["text"])), sizes[d["source"]]) for d in docs
    )
    assert all(
        row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        for row in plan
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    assert all(
        abs(sampled - targets[source]) <= 0.002 * targets[source]
        for source, sampled in sampled_by_source(plan).items()
    )


def test_sampling_skewed_length_bucket_is_exact_and_deterministic_per_seed(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'hot' AS source", "7 AS tokens"
    )
    weights = create_df(spark, WEIGHTS, [("hot", 1.0)])

    def sample_doc_ids(df, seed):
        return collect_sorted_rows(
            plan_mix(df, weights, Mix(budget=0.3, seed=seed, size="tokens")).filter(
                "copies = 1"
            ),
            "doc_id",
        )

    baseline = sample_doc_ids(docs, 1)
    assert (
        len(baseline) == 2700
        and baseline == sample_doc_ids(docs.repartition(5), 1)
        and baseline != sample_doc_ids(docs, 2)
    )


def test_handles_null_values_and_sources_without_words(spark):
    rows = [
        (1, make_unique_text("a", 10), "Z"),
        (2, None, "a"),
        (3, "", "a"),
        (None, make_unique_text("b", 300_000), "é"),
    ]
    docs = create_df(
        spark, DOCS, [*rows, *[(9, make_unique_text("c", 10_000), None)] * 30]
    )
    weights = assign_cyclic_weights(docs, [3, 1, 2])
    assert collect_sorted_rows(weights) == [
        (None, 3.0),
        ("Z", 3.0),
        ("a", 1.0),
        ("é", 2.0),
    ]
    plan = plan_mix(docs, weights, Mix(budget=1.5, max_repeats=2)).collect()
    assert len(plan) == 34
    assert {row.source: row.target for row in plan} == {
        "Z": 20,
        "a": 0,
        "é": 359_998,
        None: 539_997,
    }
    assert sampled_by_source(plan) == {"Z": 20, "a": 0, "é": 300_000, None: 540_000}


def test_mix_upsamples_whole_rows_and_skips_sources_without_positive_weight(spark):
    rows = [
        *[(1, "x y", "a")] * 4,
        (2, "x y", "null"),
        (3, "x y", "negative"),
        (4, "x y", "unlisted"),
    ]
    docs = create_df(
        spark,
        f"{DOCS}, draw string, copies string",
        [(*row, "mine", "too") for row in rows],
    )
    weights = create_df(
        spark,
        WEIGHTS,
        [("a", 0.0), ("a", 0.1), ("null", None), ("negative", -1.0), ("absent", 5.0)],
    )
    assert (
        collect_sorted_rows(mix_sources(docs, weights, Mix(max_repeats=3)))
        == [(1, "x y", "a", "mine", "too")] * 7
    )
    assert mix_sources(docs, weights, Mix(budget=9, max_repeats=3)).count() == 12
    assert mix_sources(docs.limit(0), weights).collect() == []


def test_quota_cutoff_among_duplicates_is_exact_without_skewed_window(spark):
    docs = spark.range(6000).selectExpr(
        "bigint(NULL) AS doc_id", "'x y z' AS text", "'hot' AS source", "id AS page"
    )
    weights = create_df(spark, WEIGHTS, [("hot", 1.0)])
    config = Mix(budget=1.25, max_repeats=2)
    assert collect_sorted_rows(
        plan_mix(docs, weights, config).groupBy("copies").count()
    ) == [(1, 4500), (2, 1500)]
    mixed = mix_sources(docs, weights, config)
    assert Counter(Counter(collect_sorted_rows(mixed, "page")).values()) == {
        1: 4500,
        2: 1500,
    }
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        mix_sources(docs.repartition(5), weights, config)
    )
    assert "windowspecdefinition(draw" not in get_executed_plan(mixed)


def test_null_text_and_null_source_rows_are_not_duplicates(spark):
    docs = create_df(spark, DOCS, [(1, None, "a"), (1, "a", None)])
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), Mix(budget=2, max_repeats=2)
    )
    assert collect_sorted_rows(mixed) == [(1, "a", None)] * 2
