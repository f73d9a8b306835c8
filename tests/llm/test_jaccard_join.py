import random

import pytest

from martsmith.llm import jaccard_join
from martsmith.llm.jaccard_join import (
    Jaccard,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from martsmith.llm.queries import similar_documents
from tests.llm.plain import components, find_jaccard_pairs, make_unique_text, shingles
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

DOC_SCHEMA = "doc_id long, text string"


def make_near_duplicate_docs(seed):
    """Generate lightly edited variants of small-vocabulary texts, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = []
    for length, num_copies in [
        (1, 4),
        (4, 6),
        (12, 15),
        (30, 3),
        (60, 70),
        (90, 5),
        (150, 40),
        (200, 2),
    ]:
        variants = [rng.choices("abcdefgH", k=length)]
        for _ in range(num_copies):
            words = list(rng.choice(variants[:5]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "abcdefghxyz", k=rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, tuning",
    [
        (3, 90, {"block_sets": 7}),
        (5, 80, {"short_list": 1000}),
        (2, 40, {"short_list": 1, "block_shingles": 600}),
    ],
)
def test_groups_and_pairs_match_brute_force(spark, width, percent, tuning):
    texts = make_near_duplicate_docs(width)
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = find_jaccard_pairs(sets, percent)
    docs = create_df(spark, DOC_SCHEMA, texts.items())
    config = Jaccard(width, percent / 100, **tuning)
    expected = [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in components(sets, edges).items()
    ]
    assert collect_sorted_rows(find_similarity_groups(docs, config)) == sorted(expected)

    pairs, members = find_similar_pairs(docs, config)
    representatives = {
        a: min(b for b in sets if b == a or sets[a] and sets[a] == sets[b])
        for a in sets
    }
    assert (
        dict(collect_sorted_rows(members, "doc_id", "representative"))
        == representatives
    )
    assert collect_sorted_rows(pairs) == sorted(
        (a, b, score)
        for (a, b), score in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    )


def test_similar_documents_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        similar_documents(spark, data_dir), "similar_documents", data_dir
    )


def test_adaptive_prefix_extends_over_rare_shingles_only(spark):
    rare = [(node, list(range(100))) for node in (1, 2)]
    rare_then_frequent = [
        (node, [*range(200, 221), *range(300, 379)]) for node in (3, 4)
    ]
    frequent = [(node, list(range(300, 379))) for node in range(10, 2000)]
    sets = create_df(
        spark, "node long, shingles array<long>", rare + rare_then_frequent + frequent
    )
    prefixes = jaccard_join._build_adaptive_prefixes(sets, Jaccard()).filter(
        "node IN (1, 3)"
    )
    assert collect_sorted_rows(
        prefixes.selectExpr("node", "matches", "size(prefix)")
    ) == [(1, 5, 25), (3, 1, 21)]


def test_large_near_duplicate_group_is_connected_with_linear_edge_count(spark):
    docs = create_df(
        spark,
        DOC_SCHEMA,
        [(n, f"{make_unique_text('w', 80)} own{n}") for n in range(3000)],
    )
    _, sets, postings = jaccard_join._build_index(
        jaccard_join._prepare_texts(docs, "doc_id", "text"), Jaccard()
    )
    edges = collect_sorted_rows(
        jaccard_join._build_spanning_edges(sets, postings, Jaccard())
    )
    assert len(edges) == 3000 and set(components(range(3000), edges).values()) == {0}


def test_handles_edge_case_rows_threshold_ties_and_very_long_texts(spark):
    long_text = make_unique_text("long", 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Ab"),
        (6, "\taB "),
        (7, "É"),
        (8, "é"),
        (None, "ab"),
        (None, "ab"),
    ]
    rows += [
        (10, "a b c d"),
        (11, "a b c d e"),
        (11, "a b c d e"),
        (12, "a b c x"),
        (20, long_text),
        (21, f"{long_text} more"),
    ]
    docs = create_df(
        spark,
        f"{DOC_SCHEMA}, node string, row string",
        [(*row, "mine", "too") for row in rows],
    )
    config = Jaccard(shingle_words=1)
    assert collect_sorted_rows(find_similarity_groups(docs, config)) == [
        *[(None, 1, None)] * 2,
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[(10, 4, 10), (11, 5, 10), (12, 4, 12), (20, 150_000, 20), (21, 150_001, 20)],
    ]
    deduplicated = drop_near_duplicates(docs, config)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "node") == [
        (n, "mine") for n in (None, None, 1, 2, 3, 4, 5, 7, 8, 10, 12, 20)
    ]


def test_texts_with_same_id_count_as_one_document(spark):
    docs = create_df(spark, DOC_SCHEMA, [(1, "a b"), (1, "c d")])
    assert collect_sorted_rows(find_similarity_groups(docs)) == [(1, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOC_SCHEMA, [])).collect() == []


def make_templated_docs(suffix_lengths):
    return [
        (
            doc_id,
            f"{make_unique_text('form', 200)} {make_unique_text(f'own{doc_id}', count)}",
        )
        for doc_id, count in enumerate(suffix_lengths)
    ]


def test_templated_docs_below_threshold_are_pruned_before_comparison(spark):
    docs = create_df(spark, DOC_SCHEMA, make_templated_docs([15] * 2000))
    _, sets, postings = jaccard_join._build_index(
        jaccard_join._prepare_texts(docs, "doc_id", "text"), Jaccard(3, 0.9)
    )
    assert sets.count() > 100 and postings.count() == 0


def test_finds_all_similar_pairs_for_templated_docs_near_threshold(spark):
    rows = make_templated_docs(list(range(6, 26)) * 3)
    expected = find_jaccard_pairs(
        {doc_id: shingles(text, 3) for doc_id, text in rows}, 90
    )
    actual = find_similar_pairs(
        create_df(spark, DOC_SCHEMA, rows), Jaccard(3, 0.9)
    ).pairs
    assert (
        min(expected.values()) == 0.9
        and {(a, b): score for a, b, score in actual.collect()} == expected
    )
