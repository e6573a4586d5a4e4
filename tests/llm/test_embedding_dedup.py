"""Tests for graph-based similarity search and embedding deduplication against brute-force results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from evenkeel.llm import jobs
from evenkeel.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    RecallAudit,
    find_embedding_groups,
    iter_shard_pair_waves,
)
from evenkeel.llm.small_world import RangeSearch, SmallWorldGraph
from tests.llm.samples import min_connected_nodes, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors(seed, loose=1500, width=48):
    """Generate random vectors, near-threshold pairs, a tight and a wide cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(loose, width))
    pairs = base[:150] + rng.normal(size=(150, width)) * rng.uniform(
        0.05, 0.45, (150, 1)
    )
    tight_cluster = base[200] + rng.normal(size=(600, width)) * 0.06
    wide_cluster = base[201] + rng.normal(size=(200, width)) * 0.2
    chain = [
        math.cos(step / 4) * base[203] + math.sin(step / 4) * base[204]
        for step in range(12)
    ]
    return rng.permutation(
        np.vstack(
            [
                base,
                pairs,
                tight_cluster,
                wide_cluster,
                [base[202]] * 40,
                [base[200]] * 3,
                chain,
            ]
        )
    )


def test_groups_and_link_counts_match_brute_force(frame):
    vectors = generate_vectors(1)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = min_connected_nodes(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = sorted(
        find_embedding_groups(
            frame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA),
            shard_bytes=400_000,
        ).collect()
    )
    assert [row[:4] for row in rows] == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    assert min(row.audited_recall for row in rows) >= 0.98


@pytest.mark.parametrize(
    ("shards", "width"), [(3, 8), (4, 100), (6, 8), (7, 2), (8, 8)]
)
def test_each_shard_pair_is_scheduled_once_in_bounded_waves(spark, shards, width):
    shards_by_pairing = defaultdict(list)
    for wave_index, wave_df in enumerate(
        iter_shard_pair_waves(spark.range(shards).toDF("shard"), shards, width)
    ):
        rows = wave_df.collect()
        assert len(rows) <= 2 * shards * math.ceil(width / shards)
        for row in rows:
            shards_by_pairing[wave_index, row.task, row.meeting].append(row.shard)
    expected = [*combinations(range(shards), 1), *combinations(range(shards), 2)]
    assert sorted(
        tuple(sorted(shard_ids)) for shard_ids in shards_by_pairing.values()
    ) == sorted(expected)


@pytest.fixture(scope="module")
def graph():
    return SmallWorldGraph.build(unit(generate_vectors(2, loose=7000, width=96)))


def test_clusters_collapse_to_few_nodes_and_upper_layers_shrink(graph):
    assert len(graph.vectors) - len(set(graph.leaders)) > 600
    assert [len(layer) for layer in graph.layers] == [8005, 501, 32, 2]


def test_audit_widens_beam_to_reach_recall_on_unseen_queries(graph):
    # The initial beam is too narrow to reach the target recall at this low cosine threshold.
    lenient, strict = (
        RecallAudit(min_recall).choose_beam(graph, graph.vectors, 0.6)
        for min_recall in (0.1, 0.98)
    )
    assert (
        lenient[0] == INITIAL_BEAM_WIDTH < strict[0] and lenient[1] < 0.98 <= strict[1]
    )
    queries = unit(
        graph.vectors[-400:] + np.random.default_rng(3).normal(size=(400, 96)) * 0.11
    )
    search = RangeSearch(graph, 0.6)
    actual = {
        pair
        for batch in search.verify(queries, *search.cells(queries, strict[0]))
        for pair in zip(*batch)
    }
    expected = set(zip(*np.nonzero(queries @ graph.vectors.T >= 0.6)))
    assert actual <= expected and len(
        {query_index for query_index, _ in expected - actual}
    ) < 0.05 * len(queries)


def test_audit_reaches_full_recall_when_graph_edges_are_missing(graph):
    broken_graph = SmallWorldGraph(
        graph.vectors, graph.leaders, [np.zeros_like(layer) for layer in graph.layers]
    )
    assert RecallAudit().choose_beam(broken_graph, graph.vectors, 0.95) == (
        128,
        pytest.approx(1),
    )


def test_range_search_finds_entire_cluster_larger_than_beam():
    cluster = unit(1 + np.random.default_rng(4).normal(size=(700, 200)) * 0.17)
    search = RangeSearch(SmallWorldGraph.build(cluster), 0.95)
    assert (
        sum(
            len(members)
            for _, members in search.verify(
                cluster[:5], *search.cells(cluster[:5], INITIAL_BEAM_WIDTH)
            )
        )
        == 3500
    )


def test_handles_edge_case_vectors_and_column_name_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (None, [1.0, 0.0]),
        *[(1, [1.0, 0.0])] * 2,
        (2, [1e300, 1e298]),
        (3, [1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [2.0]),
        (7, [3.0]),
    ]
    groups = find_embedding_groups(
        with_clashing_columns(
            frame(rows, EMBEDDING_SCHEMA), "shard", "n_links", "leader", "length"
        )
    ).collect()
    expected = {1: (3, 1), 2: (3, 1), 3: (3, 1), 6: (1, 6), 7: (1, 6)}
    assert len(groups) == len(rows) and all(
        row.kept == (row.vec_id == row.component_id) for row in groups
    )
    assert all(row[1:3] == expected.get(row.vec_id, (0, row.vec_id)) for row in groups)


def test_threshold_is_applied_in_double_precision(frame):
    angles = [0, math.acos(0.95 + 1e-12), -math.acos(0.95 - 1e-12)]
    vectors_df = frame(
        [
            (vec_id, [math.cos(angle), math.sin(angle)])
            for vec_id, angle in enumerate(angles)
        ],
        EMBEDDING_SCHEMA,
    )
    assert sorted(row[:3] for row in find_embedding_groups(vectors_df).collect()) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]


def test_handles_empty_input(frame):
    assert find_embedding_groups(frame([], EMBEDDING_SCHEMA)).isEmpty()


def test_link_counts_match_brute_force_on_sample_embeddings(spark, given_dir):
    ids, vectors = zip(
        *jobs.read_table(spark, given_dir, "embeddings")[
            "vec_id", "embedding"
        ].collect()
    )
    counts = (unit(np.array(vectors)) @ unit(np.array(vectors)).T >= 0.95).sum(
        axis=1
    ) - 1
    assert dict(
        jobs.embedding_duplicates(spark, given_dir)["vec_id", "n_links"].collect()
    ) == dict(zip(ids, counts))
