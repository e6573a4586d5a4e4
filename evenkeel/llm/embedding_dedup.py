"""Cluster near-duplicate embeddings using small-world graph indexes over size-bounded shards.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards, and a task builds each shard's
graph. Every vector then queries every shard: a task takes two shards and searches each with the other's vectors.
Before a search, a brute-force recall audit widens the beam until it meets the recall target. Candidates are
verified in double precision. A task emits only link counts and a spanning forest, never all pairs in a cluster.

Shard pairs are processed in waves. Each wave's results are written and its shuffle files are released before the
next starts, so executor disks hold only a few copies of the vectors at a time, and losing an executor only requires
recomputing part of one wave.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.llm.components import UnionFind, connected_components, with_component
from evenkeel.llm.small_world import (
    DEGREE,
    QUERY_BATCH_SIZE,
    RangeSearch,
    SmallWorldGraph,
    layer_sizes,
)
from evenkeel.llm.workers import ship_library
from evenkeel.operators.columns import require_columns, total
from evenkeel.operators.joins import skew_aware_join, get_shuffle_partitions
from evenkeel.sources.scratch import intermediate_folder, materialize
from evenkeel.sources.sessions import rebind_to_session, clone_session

INITIAL_BEAM_WIDTH = 16
MIN_SHARDS = 3
# Per-vector storage overhead in a shard, measured in vector elements.
VECTOR_OVERHEAD = 32
# Maximum cells tracked per query, used to detect links already counted from the other endpoint.
REMEMBERED_CELLS = 16

_GRAPH_KEY_FIELDS = dict.fromkeys(["shard", "length"], pa.int32())
_INT64_FIELDS = dict.fromkeys(["vec_id", "copies", "n_links", "root"], pa.int64())
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        **_GRAPH_KEY_FIELDS,
        "digest": pa.string(),
        **_INT64_FIELDS,
        "recall": pa.float64(),
    }
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class RecallAudit:
    """Measures search recall against brute force on ``sample_size`` real queries and as many synthetic probes.

    A probe is an indexed vector rotated to just within the threshold. Probes are the hardest matches to find, and
    keep recall measurable when duplicates are rare. Queries are weighted equally, regardless of their link counts.
    """

    least_recall: float = 0.98
    sample_size: int = 200

    def choose_beam(
        self, graph: SmallWorldGraph, queries: np.ndarray, threshold: float
    ) -> tuple[int, float]:
        """Return the smallest passing beam width and its recall. A beam covering the whole graph is exhaustive."""
        rng = np.random.default_rng(0)
        real_queries = rng.choice(
            queries, min(self.sample_size, len(queries)), replace=False
        )
        sample = np.vstack(
            [
                real_queries,
                _perturb_vectors(
                    rng.choice(graph.vectors, self.sample_size), threshold, rng
                ),
            ]
        )
        true_counts = np.array(
            [np.count_nonzero(graph.vectors @ query >= threshold) for query in sample]
        )
        sample, true_counts = sample[true_counts > 0], true_counts[true_counts > 0]
        search = RangeSearch(graph, threshold)
        beam_width = INITIAL_BEAM_WIDTH
        while True:
            matches = search.verify(sample, *search.cells(sample, beam_width))
            recall = min(
                sum((1 / true_counts[rows]).sum() for rows, _ in matches) / len(sample),
                1.0,
            )
            if recall >= self.least_recall or beam_width >= len(graph.vectors):
                return beam_width, recall
            beam_width *= 2


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    shard_bytes: int = 2**25,
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, using approximate search.

    Returns:
        For each row: its integer ``vec_id``; ``n_links``, the number of other rows directly linked to it;
        ``component_id``, the minimum id in its connected component; ``kept``, whether that id is its own; and
        ``audited_recall``, the minimum recall across its searches.
        Vectors of different lengths are never linked. Null, empty and zero vectors have no links, nor do vectors
        with a null or non-finite element. Rows with a null id have no links or component and are kept. Rows with
        duplicate ids each get a result and share a component. Empty input yields empty output, and other columns
        are ignored.
    """
    require_columns(embeddings, ["vec_id", "embedding"])
    if not 0 < threshold < 1 or shard_bytes < 1:
        raise InputError(
            "the threshold must lie between 0 and 1, and the shard size must be positive"
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.concat(
        *(F.xxhash64(F.lit(seed), "embedding").cast("string") for seed in range(2))
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        "embedding",
    )
    vectors = materialize(vectors, "vectors")
    distinct = vectors.where("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )

    results = _search_all_shards(
        materialize(distinct, "distinct_vectors"), threshold, shard_bytes, audit
    )
    recalls = results.groupBy(*_GRAPH_KEY_FIELDS).agg(
        F.min("recall").alias("audited_recall")
    )
    link_counts = results.groupBy(*_GRAPH_KEY_FIELDS, "digest").agg(
        F.min("vec_id").alias("original"),
        (F.sum("n_links") + F.max("copies") - 1).alias("n_links"),
    )
    link_counts = link_counts.join(recalls, list(_GRAPH_KEY_FIELDS)).drop(
        *_GRAPH_KEY_FIELDS
    )
    joined = skew_aware_join(
        vectors.drop("embedding"),
        materialize(link_counts, "link_counts"),
        ["digest"],
        "left",
    )
    joined = materialize(joined.drop("digest"), "counted_vectors")
    components = connected_components(
        results.select("vec_id", "root").union(joined.select("vec_id", "original"))
    )
    return with_component(joined, "vec_id", components).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "audited_recall",
    )


def _search_all_shards(
    vectors: DataFrame, threshold: float, shard_bytes: int, audit: RecallAudit
) -> DataFrame:
    """Search all shard pairs and materialize each vector's ``n_links`` and spanning tree ``root`` per pair."""
    spark = vectors.sparkSession
    ship_library(spark)
    total_bytes = (
        8 * vectors.select(total(F.size("embedding") + VECTOR_OVERHEAD)).first()[0]
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), MIN_SHARDS)
    parallelism = get_shuffle_partitions(spark)
    sharded = vectors.withColumns(
        {
            "length": F.size("embedding"),
            "shard": F.pmod(F.hash("digest"), F.lit(num_shards)),
        }
    )
    graph_schema = StructType(
        [
            *sharded.schema.toNullable(),
            *StructType.fromDDL("leader int, neighbours array<int>"),
        ]
    )
    graphs = sharded.repartitionById(min(num_shards, parallelism), "shard").groupBy(
        "shard", "length"
    )
    graphs = materialize(graphs.applyInArrow(_build_graph, graph_schema), "graphs")

    output_dir = intermediate_folder(spark, "searches")
    schema = from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    graphs = rebind_to_session(clone_session(spark, _SHUFFLE_CLEANUP_CONF), graphs)
    for wave_index, wave in enumerate(
        iter_shard_pair_waves(graphs, num_shards, parallelism)
    ):
        shard_pairs = wave.groupBy("task", "meeting", "length")
        results = shard_pairs.applyInArrow(
            lambda shard_pair: _search_shard_pair(shard_pair, threshold, audit), schema
        )
        results.write.parquet(f"{output_dir}/wave={wave_index}")
    return spark.read.schema(schema).parquet(output_dir).drop("wave")


def iter_shard_pair_waves(
    df: DataFrame, num_shards: int, parallelism: int
) -> Iterator[DataFrame]:
    """Yield waves of replicated rows that pair each ``shard`` once with every ``partner``, including itself.

    Shards are arranged in a ring. A wave pairs the shards at a given distance, which takes two copies of each row,
    and includes more distances only to fill ``parallelism`` tasks. Each pair is identified by ``meeting`` and
    assigned to a ``task`` round-robin.
    """
    num_pairs = num_shards * (num_shards + 1) // 2
    anchor_shard = F.when(F.col("step") < 0, F.col("partner")).otherwise(F.col("shard"))
    for distances in batched(
        range(num_shards // 2 + 1), math.ceil(parallelism / num_shards)
    ):
        offsets = sorted(
            {sign * distance for distance in distances for sign in (-1, 1)}
        )
        num_tasks = min(len(distances) * num_shards, parallelism)
        yield (
            df.withColumn("step", F.explode(F.lit(offsets)))
            .withColumn(
                "partner", F.pmod(F.col("shard") + F.col("step"), F.lit(num_shards))
            )
            .withColumn(
                "meeting", F.abs("step").cast("long") * num_shards + anchor_shard
            )
            # Shards on opposite sides of the ring would otherwise be paired twice.
            .where(F.col("meeting") < num_pairs)
            .withColumn("task", (F.col("meeting") % num_tasks).cast("int"))
            .drop("step")
            .repartitionById(num_tasks, "task")
        )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def _perturb_vectors(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate unit vectors in random directions, keeping their cosine similarity just above ``threshold``."""
    if vectors.shape[1] == 1:
        return vectors
    noise = rng.normal(size=vectors.shape)
    noise -= vectors * np.einsum("ij,ij->i", noise, vectors)[:, None]
    angle = 0.99 * math.acos(threshold)
    return math.cos(angle) * vectors + math.sin(angle) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def _build_graph(shard: pa.Table) -> pa.Table:
    """Add each vector's ``leader`` and its ``neighbours`` across layers. Sorting by digest randomizes the order."""
    shard = shard.sort_by("digest")
    graph = SmallWorldGraph.build(_unit_vectors(shard))
    neighbours = [
        np.hstack([layer[node] for layer in graph.layers if node < len(layer)])
        for node in range(len(shard))
    ]
    return shard.append_column("leader", [graph.leaders]).append_column(
        "neighbours", [neighbours]
    )


def _load_graph(shard: pa.Table) -> SmallWorldGraph:
    neighbours = shard["neighbours"].combine_chunks()
    edges = neighbours.values.to_numpy().reshape(-1, 2 * DEGREE)
    starts = neighbours.offsets.to_numpy() // (2 * DEGREE)
    layers = [
        edges[starts[:size] + level]
        for level, size in enumerate(layer_sizes(len(shard)))
    ]
    return SmallWorldGraph(_unit_vectors(shard), shard["leader"].to_numpy(), layers)


def _search_shard_pair(
    pair: pa.Table, threshold: float, audit: RecallAudit
) -> pa.Table:
    """Search two shards against each other, or one against itself. A link counts if either endpoint finds it.

    A self-pair emits all its vectors. Other pairs emit only linked vectors, plus the first vector of each shard to
    carry its ``recall``, so the output does not grow as vectors times shards.
    """
    pair = pair.sort_by([("shard", "ascending"), ("digest", "ascending")])
    _, starts, sizes = np.unique(
        pair["shard"].to_numpy(), return_index=True, return_counts=True
    )
    if len(starts) == 1 and pair["partner"][0] != pair["shard"][0]:
        # The other shard has no vector of this length.
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shards = [
        (start, _load_graph(pair.slice(start, size)))
        for start, size in zip(starts, sizes)
    ]
    counter = _LinkCounter(
        pair["copies"].to_numpy(),
        np.concatenate([start + graph.leaders for start, graph in shards]),
    )
    recalls = []
    for (query_offset, query_graph), (target_offset, target_graph) in zip(
        shards, reversed(shards)
    ):
        beam_width, recall = audit.choose_beam(
            target_graph, query_graph.vectors, threshold
        )
        recalls.append(recall)
        search = RangeSearch(target_graph, threshold)
        for batch_start in range(0, len(query_graph.vectors), QUERY_BATCH_SIZE):
            queries = query_graph.vectors[batch_start : batch_start + QUERY_BATCH_SIZE]
            rows, nodes = search.cells(queries, beam_width)
            counter.remember(query_offset + batch_start + rows, target_offset + nodes)
            for query_ids, match_ids in search.verify(queries, rows, nodes):
                counter.add(
                    query_offset + batch_start + query_ids, target_offset + match_ids
                )
    output_mask = (counter.links > 0) | (len(shards) == 1)
    output_mask[starts] = True
    return (
        pair.select([*_GRAPH_KEY_FIELDS, "digest", "vec_id", "copies"])
        .append_column("n_links", [counter.links])
        .append_column("root", pair["vec_id"].take(counter.sets.roots))
        .append_column("recall", [np.repeat(recalls, sizes).astype(float)])
        .filter(output_mask)
    )


class _LinkCounter:
    """Counts each link in a shard pair once per endpoint, without storing links. Queries must run in index order."""

    def __init__(self, copies: np.ndarray, leaders: np.ndarray):
        self.links = np.zeros(len(copies), np.int64)
        self.sets = UnionFind(len(copies))
        self._copies, self._leaders = copies, leaders
        self._cells = np.full((len(copies), REMEMBERED_CELLS), -1, np.int32)
        self._found_more = np.zeros(len(copies), bool)

    def remember(self, query_ids: np.ndarray, nodes: np.ndarray) -> None:
        """Record the cells reached by each query."""
        order = np.argsort(query_ids, kind="stable")
        query_ids, nodes = query_ids[order], nodes[order]
        slots = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
        in_bounds = slots < REMEMBERED_CELLS
        self._cells[query_ids[in_bounds], slots[in_bounds]] = nodes[in_bounds]
        self._found_more[query_ids[~in_bounds]] = True

    def add(self, query_ids: np.ndarray, match_ids: np.ndarray) -> None:
        """Count verified links, skipping those already found by the matched vector's own earlier query.

        A query that exceeded the tracked cell limit used a widened beam, and is assumed to have found all its links.
        """
        seen = self._found_more[match_ids] | (
            self._cells[match_ids] == self._leaders[query_ids, None]
        ).any(axis=1)
        is_new = (query_ids < match_ids) | ((query_ids > match_ids) & ~seen)
        query_ids = query_ids[is_new]
        match_ids = match_ids[is_new]
        np.add.at(self.links, query_ids, self._copies[match_ids])
        np.add.at(self.links, match_ids, self._copies[query_ids])
        self.sets.unite(query_ids, match_ids)
