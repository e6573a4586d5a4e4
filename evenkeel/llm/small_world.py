"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

Queries traverse the graph in batches, so each step takes only a few vectorized operations. A vector that is nearly
identical to a node is assigned to that node's cell instead of becoming a node itself; otherwise, a large cluster
of near-duplicates would saturate every beam that reaches it.
"""

import math
from collections.abc import Iterator
from typing import Self

import numpy as np

from evenkeel.llm.words import mark_run_starts

# Each node links to this many earlier nodes and keeps up to as many reverse links to later ones.
# This is also the size ratio between consecutive layers.
DEGREE = 16
CELL_COSINE_THRESHOLD = 0.985
BUILD_BEAM_WIDTH = 48
UPPER_LAYER_BEAM_WIDTH = 2
# Beam search sorts the beam at every step. Beyond both this width and the square root of the graph size, a
# brute-force scan of all nodes is cheaper.
WIDE_BEAM_WIDTH = 64
QUERY_BATCH_SIZE = 256
MEMBER_BATCH_SIZE = 512
# Graph traversal uses single precision; only the final comparison uses double precision.
ROUNDING_TOLERANCE = 1e-4


def layer_sizes(count: int) -> list[int]:
    """Return the size of each layer, bottom layer first. A layer of size n holds the first n vectors."""
    return (
        [count] if count <= DEGREE else [count, *layer_sizes(math.ceil(count / DEGREE))]
    )


class SmallWorldGraph:
    """An HNSW graph over vectors supplied in random order.

    Attributes:
        vectors: one unit vector per row.
        leaders: the representative node of each vector's cell; a node is its own representative.
        layers: one adjacency array per layer. Unused neighbour slots point to the node itself.
    """

    def __init__(
        self, vectors: np.ndarray, leaders: np.ndarray, layers: list[np.ndarray]
    ):
        self.vectors = vectors
        self.leaders = leaders
        self.layers = layers
        self._rounded = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        """Build the graph by inserting batches of increasing size, each of which first searches the partial graph."""
        sizes = layer_sizes(len(vectors))
        layers = [
            np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * DEGREE, axis=1)
            for size in sizes
        ]
        link_scores = [np.full((size, DEGREE), -np.inf, np.float32) for size in sizes]
        graph, start = cls(vectors, np.arange(len(vectors), dtype=np.int32), layers), 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + QUERY_BATCH_SIZE,
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, end), link_scores)
            start = end
        return graph

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` approximate nearest nodes for each query and their cosine similarities.

        Results are sorted by descending similarity; -inf marks padding.
        """
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        cosines = queries @ self._rounded[:1].T
        for layer in reversed(self.layers):
            nodes, cosines = self._walk(
                layer,
                queries,
                nodes,
                cosines,
                beam_width if layer is self.layers[0] else UPPER_LAYER_BEAM_WIDTH,
            )
        return nodes, cosines

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain in its beam."""
        padding = ((0, 0), (0, max(beam_width - nodes.shape[1], 0)))
        nodes = np.pad(nodes[:, :beam_width], padding, "edge")
        cosines = np.pad(cosines[:, :beam_width], padding, constant_values=-np.inf)
        pending = cosines > -np.inf
        visited = np.zeros((len(queries), len(layer)), bool)
        visited[np.nonzero(pending)[0], nodes[pending]] = True
        while len(active_rows := np.flatnonzero(pending.any(axis=1))):
            best = pending[active_rows].argmax(axis=1)
            pending[active_rows, best] = False
            neighbours = layer[nodes[active_rows, best]]
            new_cosines = np.matmul(
                self._rounded.take(neighbours, axis=0), queries[active_rows, :, None]
            )[:, :, 0]
            new_cosines[visited[active_rows[:, None], neighbours]] = -np.inf
            visited[active_rows[:, None], neighbours] = True
            cosines[active_rows], nodes[active_rows], pending[active_rows] = _top_k(
                beam_width,
                np.hstack([cosines[active_rows], new_cosines]),
                np.hstack([nodes[active_rows], neighbours]),
                np.hstack([pending[active_rows], new_cosines > -np.inf]),
            )
        return nodes, cosines

    def _insert(self, batch: np.ndarray, link_scores: list[np.ndarray]) -> None:
        queries = self._rounded[batch]
        nodes = np.zeros((len(batch), 1), np.int32)
        cosines = queries @ self._rounded[:1].T
        candidates_by_level = {}
        for level, layer in reversed(list(enumerate(self.layers))):
            in_layer = batch[0] < len(layer)
            nodes, cosines = self._walk(
                layer,
                queries,
                nodes,
                cosines,
                BUILD_BEAM_WIDTH if in_layer else UPPER_LAYER_BEAM_WIDTH,
            )
            if in_layer:
                candidates_by_level[level] = nodes, cosines

        # The batch's vectors are not in the graph yet, so compare each directly with the earlier ones in the batch.
        batch_cosines = np.where(
            np.tri(len(batch), k=-1, dtype=bool), queries @ queries.T, -np.inf
        )
        is_node = cosines[:, 0] < CELL_COSINE_THRESHOLD
        self.leaders[batch[~is_node]] = nodes[~is_node, 0]
        for row in np.flatnonzero(
            is_node & (batch_cosines.max(axis=1) >= CELL_COSINE_THRESHOLD)
        ):
            if (
                is_near_duplicate := is_node
                & (batch_cosines[row] >= CELL_COSINE_THRESHOLD)
            ).any():
                self.leaders[batch[row]], is_node[row] = (
                    batch[is_near_duplicate.argmax()],
                    False,
                )

        new_nodes = batch[is_node]
        batch_cosines = batch_cosines[is_node][:, is_node]
        for level, (nodes, cosines) in candidates_by_level.items():
            batch_nodes = np.broadcast_to(new_nodes, batch_cosines.shape)
            candidates = _top_k(
                BUILD_BEAM_WIDTH,
                np.hstack([cosines[is_node], batch_cosines]),
                np.hstack([nodes[is_node], batch_nodes]),
            )
            _link_neighbours(
                self.layers[level],
                link_scores[level],
                new_nodes,
                *self._diverse(*candidates),
            )

    def _diverse(
        self, cosines: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select neighbours, preferring those closer to the new node than to any higher-ranked selected neighbour."""
        candidate_vectors = self._rounded[nodes]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        is_selected = np.ones(nodes.shape, bool)
        for rank in range(nodes.shape[1]):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        return _top_k(DEGREE, cosines + 2 * is_selected, cosines, nodes)[1:]


class RangeSearch:
    """Finds the vectors in a graph whose cosine similarity to a query meets a threshold."""

    def __init__(self, graph: SmallWorldGraph, threshold: float):
        self._graph, self._threshold = graph, threshold
        self._members = np.argsort(graph.leaders, kind="stable")
        self._cell_starts = np.append(
            0, np.cumsum(np.bincount(graph.leaders, minlength=len(graph.leaders)))
        )
        # By the triangle inequality for angles, a cell can contain a match only if its node meets this cosine bound.
        leader_cosines = np.einsum(
            "ij,ij->i", graph.vectors, graph.vectors[graph.leaders]
        )
        radii = np.zeros(len(graph.leaders))
        np.maximum.at(radii, graph.leaders, np.arccos(np.clip(leader_cosines, -1, 1)))
        self._reach = np.cos(math.acos(threshold) + radii) - ROUNDING_TOLERANCE

    def cells(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query rows and the nodes whose cells may contain a match for them.

        A beam filled with candidates may have dropped others, so its width is doubled until it has spare capacity
        or the search falls back to scanning all nodes.
        """
        candidates, rows = [], np.arange(len(queries))
        while len(rows) and beam_width <= max(
            WIDE_BEAM_WIDTH, math.sqrt(len(self._members))
        ):
            nodes, cosines = self._graph.nearest(queries[rows], beam_width)
            is_full = cosines[:, -1] >= self._reach.min()
            hits = (cosines >= self._reach[nodes]) & ~is_full[:, None]
            candidates.append((rows[np.nonzero(hits)[0]], nodes[hits]))
            rows, beam_width = rows[is_full], 2 * beam_width
        if len(rows):
            leaders = np.unique(self._graph.leaders)
            for nodes in np.array_split(
                leaders, math.ceil(len(leaders) / MEMBER_BATCH_SIZE)
            ):
                query_idx, node_idx = np.nonzero(
                    queries[rows] @ self._graph.vectors[nodes].T >= self._reach[nodes]
                )
                candidates.append((rows[query_idx], nodes[node_idx]))
        return tuple(map(np.concatenate, zip(*candidates)))

    def verify(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare queries with the members of their ``cells`` and yield batches of matching rows and members."""
        node_order = np.argsort(nodes, kind="stable")
        starts = np.flatnonzero(mark_run_starts(nodes[node_order]))
        for node, query_rows in zip(
            nodes[node_order][starts], np.split(rows[node_order], starts[1:])
        ):
            cell = self._members[self._cell_starts[node] : self._cell_starts[node + 1]]
            for start in range(0, len(cell), MEMBER_BATCH_SIZE):
                members = cell[start : start + MEMBER_BATCH_SIZE]
                query_idx, member_idx = np.nonzero(
                    queries[query_rows] @ self._graph.vectors[members].T
                    >= self._threshold
                )
                yield query_rows[query_idx], members[member_idx]


def _top_k(k: int, scores: np.ndarray, *aligned_arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` scores in descending order, and the corresponding entries of same-shaped arrays."""
    order = (
        np.argsort(-scores, axis=1, kind="stable")[:, :k]
        + scores.shape[1] * np.arange(len(scores))[:, None]
    )
    return [values.take(order) for values in (scores, *aligned_arrays)]


def _link_neighbours(
    layer: np.ndarray,
    link_scores: np.ndarray,
    new_nodes: np.ndarray,
    cosines: np.ndarray,
    nodes: np.ndarray,
) -> None:
    """Link new nodes to their selected neighbours, each of which keeps its highest-scoring reverse links.

    A link's score is its cosine similarity minus the new node's highest similarity. Ranking by raw similarity would
    leave outliers with no incoming links.
    """
    is_link = cosines > -np.inf
    relative_cosines = cosines - cosines.max(axis=1, keepdims=True)
    layer[new_nodes, : nodes.shape[1]] = np.where(is_link, nodes, new_nodes[:, None])
    neighbours = np.unique(nodes[is_link])
    sources = np.concatenate([np.repeat(neighbours, DEGREE), nodes[is_link]])
    targets = np.concatenate(
        [layer[neighbours, DEGREE:].ravel(), new_nodes[np.nonzero(is_link)[0]]]
    )
    scores = np.concatenate(
        [link_scores[neighbours].ravel(), relative_cosines[is_link]]
    )
    order = np.lexsort((-scores, sources))
    top_links = order[
        np.flatnonzero(mark_run_starts(sources[order]))[:, None] + np.arange(DEGREE)
    ]
    layer[neighbours, DEGREE:], link_scores[neighbours] = (
        targets[top_links],
        scores[top_links],
    )
