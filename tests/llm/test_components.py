import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martsmith.llm.components import connected_components, local_components
from tests.llm.plain import components
from tests.support import create_df, collect_sorted_rows


def test_handles_long_path_star_and_degenerate_edges(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ] * 2 + [(7000, 7000)]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_df(spark, "a long, b long", [*edges, (None, 1000)])
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_df(spark, "a long, b long", [])).collect() == []


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_components_match_reference(edges):
    a, b = np.array(edges, int).reshape(-1, 2).T
    assert list(local_components(30, a, b)) == list(
        components(range(30), edges).values()
    )
