import random
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martsmith.operators.chains import traverse_chains, resolve_hierarchy
from martsmith.operators.dedupe import first_per_key, last_per_key
from martsmith.operators.dimensions import (
    Dimension,
    insert_members,
    merge_snapshots,
    upsert_members,
)
from martsmith.operators.joins import (
    lookup,
    lookup_as_of,
    narrowed_to,
    prefilter_by_keys,
)
from martsmith.operators.numbering import number_rows, generate_unique_id
from martsmith.operators.paging import get_page
from martsmith.operators.quality import (
    Expected,
    ForeignKeyCheck,
    RowCheck,
    UniqueCheck,
    find_duplicate_keys,
    required,
    run_checks,
)
from martsmith.operators.sampling import sample_exactly
from martsmith.operators.scans import History, find_hot_key_split_points
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings

# Lower Spark's size thresholds so a test table behaves like one too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = create_df(
        spark,
        "k int, at int, v string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (None, 5, "x")],
    )
    assert collect_sorted_rows(last_per_key(df, ["k"], "at")) == [
        (None, 5, "x"),
        (1, 2, None),
    ]
    assert collect_sorted_rows(first_per_key(df, ["k"], "at")) == [
        (None, 5, "x"),
        (1, 1, "old"),
    ]


def test_deduplication_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS k", "id AS at")
    _, pre_shuffle_plan = get_executed_plan(
        last_per_key(df, ["k"], "at").filter("at > 5")
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_uses_skew_join_between_two_aggregations(spark):
    skewed_df = spark.range(120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    target_df = (
        spark.range(240_000)
        .groupBy(F.expr("id div 2 AS k"))
        .agg(F.expr("count(*) AS n"))
    )
    with settings(spark, LARGE_INPUT_CONF):
        totals_df = (
            lookup(skewed_df, target_df, "k")
            .groupBy("k")
            .agg(F.sum("n"), F.max("payload"))
            .filter("`sum(n)` > 2")
        )
        assert "skew=true" in get_executed_plan(totals_df)
        assert collect_sorted_rows(totals_df, "k", "sum(n)") == [(0, 80_000)]


def test_narrowed_to_filters_only_when_batch_is_small_and_target_is_large(spark):
    small_df = spark.range(3)
    large_df = spark.range(2_000_000)
    assert collect_sorted_rows(narrowed_to(small_df, large_df, "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert "Exchange hashpartitioning" not in get_executed_plan(
        narrowed_to(small_df, large_df, "id")
    )
    assert (
        narrowed_to(large_df, large_df, "id") is large_df
        and narrowed_to(small_df, small_df, "id") is small_df
    )


def test_prefilter_by_keys_keeps_all_matches_for_large_batch(spark):
    batch_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS id")
    target_df = spark.range(50_000)
    with settings(spark, LARGE_INPUT_CONF):
        filtered_df = prefilter_by_keys(batch_df, target_df, "id")
        assert "hashpartitioning(id" not in get_executed_plan(filtered_df)
        filtered_rows = collect_sorted_rows(filtered_df)
    assert (
        set(filtered_rows) >= set(collect_sorted_rows(batch_df))
        and len(set(filtered_rows)) == len(filtered_rows) < 5500
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(create_df(spark, "k int", []), create_df(spark, "k bigint", []), "k")


def test_as_of_lookup_includes_both_bounds(spark):
    versions_df = create_df(
        spark,
        "id int, effective_from_date date, effective_to_date date, version int",
        [(1, date(2020, 1, 2), date(2020, 1, 3), 1), (1, date(2020, 1, 4), None, 2)],
    )
    days_df = create_df(
        spark,
        "id int, day date",
        [(1, date(2020, 1, day)) for day in range(1, 6)] + [(None, date(2020, 1, 6))],
    )
    joined_rows = collect_sorted_rows(
        lookup_as_of(days_df, versions_df, "id", "day"), "day", "version"
    )
    assert [version for _, version in joined_rows] == [None, 1, 1, 2, 2, None]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("xxhash64(id) AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            number_rows(df, ["value"], "n", start=10), "value", "n"
        )
    assert [n for _, n in numbered_rows] == list(range(10, 5010))
    assert collect_sorted_rows(number_rows(df.limit(0), ["value"], "n")) == []


def test_unique_ids_are_independent_of_partitioning(spark):
    def compute_fingerprint(num_partitions):
        df = spark.range(200_000, numPartitions=num_partitions).withColumn(
            "n", generate_unique_id(["id"])
        )
        return tuple(
            df.selectExpr(
                "count(DISTINCT n)", "min(n) > 0", "bit_xor(xxhash64(id, n))"
            ).first()
        )

    assert compute_fingerprint(1) == compute_fingerprint(7)
    assert compute_fingerprint(3)[:2] == (200_000, True)


@pytest.mark.parametrize("max_top", [5, 1000])
def test_shallow_and_deep_pagination_return_same_rows(spark, max_top):
    df, order_by = spark.range(25), [F.desc("id")]
    assert collect_sorted_rows(get_page(df, order_by, 22, 10, "place", max_top)) == [
        (0, 25),
        (1, 24),
        (2, 23),
    ]
    assert collect_sorted_rows(get_page(df, order_by, 30, 10, "place", max_top)) == []


def test_insert_members_uses_null_safe_key_matching(spark, store):
    pairs_dim = Dimension(
        "pairs",
        {"pair_key": "bigint", "a": "string", "b": "string"},
        ("a", "b"),
        unknown={"a": "?", "b": "?"},
    )
    insert_members(
        store,
        pairs_dim,
        create_df(spark, "a string, b string", [(None, None), ("x", None), ("?", "?")]),
    )
    initial_rows = collect_sorted_rows(store.read(pairs_dim))
    insert_members(
        store,
        pairs_dim,
        create_df(
            spark,
            "a string, b string",
            [(None, None), (None, "x"), ("", None), ("?", "?")],
        ),
    )
    final_rows = collect_sorted_rows(store.read(pairs_dim))
    assert initial_rows[0] == (-1, "?", "?") and final_rows[:3] == initial_rows
    assert {row[1:] for row in final_rows[3:]} == {(None, "x"), ("", None)} and len(
        final_rows
    ) == 5


def test_upsert_members_preserves_surrogate_keys(spark, store):
    people_dim = Dimension(
        "people", {"person_key": "bigint", "id": "int", "city": "string"}, ("id",)
    )
    upsert_members(
        store,
        people_dim,
        create_df(spark, "id int, city string", [(1, "a"), (2, "b"), (3, None)]),
    )
    initial_keys = dict(collect_sorted_rows(store.read(people_dim), "id", "person_key"))
    upsert_members(
        store,
        people_dim,
        create_df(spark, "id int, city string", [(1, None), (3, None), (4, None)]),
    )
    final_rows = collect_sorted_rows(store.read(people_dim), "id", "city", "person_key")
    assert final_rows[:3] == [
        (1, None, initial_keys[1]),
        (2, "b", initial_keys[2]),
        (3, None, initial_keys[3]),
    ]
    assert final_rows[3][:2] == (4, None) and final_rows[3][2] > max(
        initial_keys.values()
    )


def test_scd2_history_is_independent_of_snapshot_batching(spark, store):
    date_columns = dict.fromkeys(
        ("snapshot_date", "effective_from_date", "effective_to_date"), "date"
    )
    columns = {
        "part_key": "bigint",
        "id": "string",
        "size": "double",
        **date_columns,
        "is_current": "boolean",
    }
    parts_dim = Dimension("parts", columns, ("id", "effective_from_date"))
    sizes_by_id = {
        "back_and_forth": {10: 1.0, 11: 2.0, 12: 1.0, 20: 1.0},
        "vanishes": {10: None, 11: None},
        "skips_one": {10: 5.0, 12: 5.0, 20: None},
        "appears": {20: 7.0},
    }

    def make_date(day):
        return date(2020, 1, day)

    def merge_through(last_day):
        rows = [
            (id, make_date(day), size)
            for id, sizes in sizes_by_id.items()
            for day, size in sizes.items()
            if day <= last_day
        ]
        merge_snapshots(
            store,
            parts_dim,
            create_df(spark, "id string, snapshot_date date, size double", rows),
            make_date(1),
        )
        return collect_sorted_rows(
            store.read(parts_dim),
            "id",
            "effective_from_date",
            "effective_to_date",
            "size",
            "is_current",
            "part_key",
        )

    initial_rows = merge_through(11)
    final_rows = merge_through(20)
    assert [row[:5] for row in final_rows] == [
        ("appears", make_date(1), None, 7.0, True),
        ("back_and_forth", make_date(1), make_date(10), 1.0, False),
        ("back_and_forth", make_date(11), make_date(11), 2.0, False),
        ("back_and_forth", make_date(12), None, 1.0, True),
        ("skips_one", make_date(1), make_date(19), 5.0, False),
        ("skips_one", make_date(20), None, None, True),
        ("vanishes", make_date(1), None, None, True),
    ]
    assert {(row[0], row[1], row[5]) for row in initial_rows} <= {
        (row[0], row[1], row[5]) for row in final_rows
    }
    assert len({row[5] for row in final_rows}) == len(final_rows)
    assert merge_through(20) == final_rows


def test_quality_checks_report_correct_violation_counts(spark):
    tables = {
        "child": create_df(
            spark,
            "id int, parent int",
            [(1, 1), (1, 9), (2, 9), (3, None), (3, 8), (3, 1)],
        ),
        "parent": create_df(
            spark, "id bigint, name string", [(1, "a"), (1, "a"), (None, None)]
        ),
        "empty": create_df(spark, "name string", []),
    }
    checks = [
        UniqueCheck("child", "unique", ("id",)),
        ForeignKeyCheck("child", "parent", "parent", "id"),
        required("child", "parent"),
        RowCheck("child", "too_high", "parent > 8"),
        Expected("parent", "expected", "name", ("a", "b", "c")),
        ForeignKeyCheck("empty", "name", "parent", "name"),
    ]
    results_df = run_checks(tables.get, checks)
    assert collect_sorted_rows(
        results_df,
        "table_name",
        "check_name",
        "rows_checked",
        "violations",
        "offending_values",
    ) == [
        ("child", "reference", 6, 3, 2),
        ("child", "required", 6, 1, 0),
        ("child", "too_high", 6, 2, 0),
        ("child", "unique", 6, 2, 2),
        ("empty", "reference", 0, 0, 0),
        ("parent", "expected", 3, 2, 0),
    ]
    assert collect_sorted_rows(
        find_duplicate_keys(tables.get, checks), "key_value", "row_count"
    ) == [("1", 2), ("3", 3)]


def test_sample_is_exact_deterministic_and_unbiased_for_duplicates(spark):
    df = spark.range(300_001).selectExpr("if(id < 150000, NULL, string(id)) AS value")
    sample = collect_sorted_rows(sample_exactly(df, Fraction(1, 100), seed=1))
    assert [position for position, _ in sample] == list(range(1, 3002))
    counts = Counter(value for _, value in sample)
    assert 1350 < counts.pop(None) < 1650 and set(counts.values()) == {1}
    assert (
        collect_sorted_rows(sample_exactly(df.repartition(5), Fraction(1, 100), seed=1))
        == sample
    )
    assert (
        collect_sorted_rows(sample_exactly(df.limit(0), Fraction(1, 100), seed=1)) == []
    )


def _traverse_links(links, node):
    visited = []
    while node is not None and node not in visited:
        visited.append(node)
        node = links.get(node)
    return visited, node is not None


@pytest.fixture(scope="module")
def links():
    """Return edges for a long chain, a path leading into a cycle, a self-loop and a random graph."""
    rng = random.Random(3)
    chain = {node: node + 1 for node in range(70)}
    return (
        chain
        | {100: 101, 101: 102, 102: 103, 103: 101, 110: 110}
        | {n: rng.randrange(200, 260) for n in range(200, 250)}
    )


@pytest.mark.parametrize("max_nodes", [0, 1, 5])
def test_traverse_chains_matches_reference_traversal(spark, links, max_nodes):
    start_nodes = [0, 0, 39, 70, 100, 102, 110, *range(200, 260, 7)]
    paths_df = traverse_chains(
        create_df(spark, "start bigint", zip(start_nodes)),
        create_df(spark, "node bigint, next bigint", links.items()),
        max_nodes,
    )
    expected = {
        (start, step, node)
        for start in start_nodes
        for step, node in enumerate(
            _traverse_links(links, start)[0][: max_nodes or None]
        )
    }
    assert collect_sorted_rows(paths_df, "start", "step", "node") == sorted(expected)


def test_resolve_hierarchy_matches_reference_traversal(spark, links):
    parents = links | {300: None}
    labels = {node: None if node % 5 == 0 else str(node) for node in parents}
    nodes_df = create_df(
        spark,
        "node bigint, parent bigint, label string",
        [(n, parents[n], labels[n]) for n in parents],
    )
    expected = []
    for node in sorted(parents):
        visited, has_cycle = _traverse_links(parents, node)
        path = [step for step in reversed(visited) if step in parents]
        expected.append(
            (node, None, None)
            if has_cycle
            else (node, path[0], [labels[step] for step in path])
        )
    assert (
        collect_sorted_rows(resolve_hierarchy(nodes_df), "node", "root", "path")
        == expected
    )


def test_splitting_hot_keys_preserves_window_results(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS k",
        "id * id AS at",
        "if(id % 7 < 2 AND id NOT BETWEEN 900 AND 2000, id, NULL) AS v",
    )
    assert find_hot_key_split_points(df, ["k"], "at", max_rows=2000) == []
    split_points = find_hot_key_split_points(df, ["k"], "at", max_rows=100)
    bucket_sizes = Counter(
        sum(at >= point for point in split_points)
        for (at,) in collect_sorted_rows(df.filter("k = 0"), "at")
    )
    assert max(bucket_sizes.values()) <= 125

    def collect_window_results(history):
        return collect_sorted_rows(
            history.total_before(history.last_before(df, "v", "last"), "v", "total")
        )

    assert collect_window_results(
        History(["k"], "at", split_points)
    ) == collect_window_results(History(["k"], "at"))
