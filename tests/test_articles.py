import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from martsmith.plans.articles import approximate, queries, terms
from tests.support import assert_same_rows, create_df


def bag_of_words(text):
    valid_chars = (
        c
        for c in (text or "").lower()
        if c.isspace() or c == "_" or c.isalnum() and not c.isdecimal()
    )
    return Counter("".join(valid_chars).split())


def cosine_similarity(left, right):
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        sum(count * right[term] for term, count in left.items()) / norm_product
        if norm_product
        else 0.0
    )


def find_nearest_neighbors(bags, doc_id, count):
    scored = [
        (other_id, cosine_similarity(bags[doc_id], bags[other_id]))
        for other_id in bags
        if other_id != doc_id
    ]
    scored.sort(key=lambda pair: (-round(pair[1], 9), pair[0]))
    return [(doc_id, rank, *pair) for rank, pair in enumerate(scored[:count], start=1)]


def generate_texts(size, seed):
    rng = random.Random(seed)
    vocabulary = [
        first + second
        for first in "abcdefghijklmnopqrstuvwxyzé"
        for second in "abcdefghijklmnopqrst"
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.choice([0, 1, 3, 20, 80])))
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return a corpus in which a third of the documents are duplicates of one text.

    Other documents are empty, share no terms, or differ only in ways that don't affect similarity.
    """
    edge_cases = [
        None,
        "",
        "42 ...",
        "alone",
        "Tea, for TWO!",
        "two for tea",
        "tea tea for for two two",
        "café",
        "cafe",
    ]
    corpus = [*edge_cases, *["the same old story"] * 30, *generate_texts(50, seed=1)]
    return dict(zip(random.Random(2).sample(range(-500, 500), len(corpus)), corpus))


@pytest.fixture(scope="module")
def bags(texts):
    return {doc_id: bag_of_words(text) for doc_id, text in sorted(texts.items())}


def test_pair_similarity(spark):
    pairs = [
        ("a a b", "B, a!"),
        ("a", "b"),
        ("", "a"),
        (None, "12"),
        ("x " * 50_000, "x y"),
    ]
    scored_df = terms.with_pair_similarity(
        create_df(spark, "one string, other string", pairs), "one", "other"
    )
    assert_same_rows(
        scored_df.collect(),
        [
            (
                a,
                b,
                len(bag_of_words(a) | bag_of_words(b)),
                cosine_similarity(bag_of_words(a), bag_of_words(b)),
            )
            for a, b in pairs
        ],
    )
