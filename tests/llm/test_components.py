"""Tests for connected components against a label propagation reference implementation."""

import random
from itertools import pairwise

import pytest

from evenkeel.llm.components import connected_components
from tests.llm.samples import min_connected_nodes

RNG = random.Random(5)
GRAPHS = {
    "sparse": [
        (RNG.randrange(-150, 150), RNG.randrange(-150, 150)) for _ in range(170)
    ],
    "shuffled path": RNG.sample(list(pairwise(RNG.sample(range(60), 60))), 59),
    "star around the greatest": [(2**62, node) for node in range(200)],
}


@pytest.mark.parametrize("links_per_task", [10, 1_000_000])
def test_components_match_reference_regardless_of_task_count(frame, links_per_task):
    edges = [
        (a + 1000 * n, b + 1000 * n)
        for n, graph in enumerate(GRAPHS.values())
        for a, b in graph
    ]
    actual = connected_components(
        frame(edges, "a long, b long").repartition(6), links_per_task
    ).collect()
    expected = min_connected_nodes({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_ignores_self_loops_duplicate_edges_and_nulls(frame):
    edges_df = frame(
        [(1, 1), (2, None), (None, None), (4, 3), (3, 4), (4, 3)], "a int, b int"
    )
    assert connected_components(edges_df).collect() == [(4, 3)]
    assert connected_components(edges_df.limit(0)).isEmpty()
