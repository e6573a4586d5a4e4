"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted tables.

Each tree sorts all MinHash signatures, starting from a different hash. Documents that share a tree's first four
hashes form a region (an LSH bucket). Dense regions are split on additional hashes until their leaves are small, so
the depth adapts to each region. A document's candidates are the other documents in its leaf, its neighbours in sort
order, which share the longest prefix with it, and the hub (representative document) of its region if that was split.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest, xxh32_intdigest

from evenkeel.llm.fingerprints import estimate_jaccard
from evenkeel.llm.words import mark_run_starts, hashed_shingle_sets
from evenkeel.llm.workers import map_column, coalesce_batches
from evenkeel.sources.scratch import materialize

# A signature packs this many MinHash values into each long, and its sketch keeps a few bits of each value.
HASHES_PER_LONG = 4
HASH_BITS = 64 // HASHES_PER_LONG
SKETCH_BITS = 4
# Prune candidates whose estimated similarity is more than this many standard errors below the threshold.
SKETCH_TOLERANCE = 4.5
SHINGLES_PER_STEP = 2048
ENTRIES_PER_STEP = 2**17

_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
    }
)
# Each row is either a neighbour pair or a single member of a dense region. ``region`` is set only for dense regions.
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "other_id", "region", "size"], pa.int64())
)


class Candidates(NamedTuple):
    """The result of an LSH forest search.

    Attributes:
        pairs: ``doc_id``, a candidate ``other_id``, their Jaccard ``estimate``, and ``in_crowd``, which flags pairs
            from a dense region. The number of pairs per ``doc_id`` is bounded.
        crowded: ``doc_id`` and ``region`` for members of dense regions, whose pairs were not fully enumerated.
    """

    pairs: DataFrame
    crowded: DataFrame


@dataclass(frozen=True)
class LshForest:
    """An LSH forest over MinHash signatures.

    Two sets with Jaccard similarity ``s`` share no region with probability ``(1 - s ** 4) ** trees``: 5e-6 at 0.75.
    """

    trees: int = 32
    leaf_size: int = 8
    seed: int = 0

    def sign(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Compute ``n_shingles``, the shingle set ``digest``, MinHash ``signature`` and ``sketch`` per document."""
        hash_indices = range(HASHES_PER_LONG * self.trees)
        permutations = np.array(
            [xxh32_intdigest(b"%d" % i, self.seed) | 1 for i in hash_indices], np.uint32
        )

        def compute_signatures(batch: pa.Array) -> Iterator[tuple]:
            return (
                _compute_signature(shingles, permutations)
                for shingles in hashed_shingle_sets(batch, shingle_words)
            )

        signature_struct = map_column(
            texts.sparkSession, F.col("text"), compute_signatures, _SIGNATURE_TYPE
        )
        return texts.select("doc_id", signature_struct.alias("signed")).select(
            "doc_id", "signed.*"
        )

    def search(self, signatures: DataFrame, threshold: float) -> Candidates:
        """Find candidate pairs among materialized, distinct signatures.

        Range partitioning lets a single large region span multiple tasks.
        """
        next_band = F.col("signature")[(F.col("tree") + 1) % self.trees]
        entries = (
            signatures.select(
                "doc_id", "signature", F.posexplode("signature").alias("tree", "trunk")
            )
            .select(
                F.xxhash64("tree", "trunk").alias("region"),
                next_band.alias("twig"),
                "doc_id",
            )
            .repartitionByRange("region", "twig", "doc_id")
            .sortWithinPartitions("region", "twig", "doc_id")
        )
        results = materialize(
            entries.mapInArrow(self._walk, from_arrow_schema(_SEARCH_RESULT_SCHEMA)),
            "forest",
        )
        dense_members = results.where("other_id IS NULL").drop("other_id")
        sketches = signatures.select("doc_id", "sketch")
        variance = (
            (1 - threshold)
            * (threshold + 1 / (2**SKETCH_BITS - 1))
            / (HASHES_PER_LONG * self.trees)
        )
        pairs = (
            _score_neighbour_pairs(results.where("other_id IS NOT NULL"), sketches)
            .unionByName(_pair_with_hubs(dense_members, sketches))
            .where(
                F.col("estimate") >= threshold - SKETCH_TOLERANCE * math.sqrt(variance)
            )
            .where("doc_id != other_id")
            .groupBy("doc_id", "other_id")
            .agg(
                F.max("estimate").alias("estimate"), F.max("in_crowd").alias("in_crowd")
            )
        )
        return Candidates(pairs, dense_members.select("doc_id", "region"))

    def _walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(batches, ENTRIES_PER_STEP):
            regions, next_bands, doc_ids = (
                column.to_numpy() for column in entries.columns
            )
            # Common prefix length with the previous entry, in levels: 1 for the region, plus 1 per additional hash.
            diff_bits = (next_bands ^ np.roll(next_bands, 1)).view(np.uint64)
            prefix_len = ~mark_run_starts(regions) * (
                1 + sum(diff_bits >> shift == 0 for shift in range(0, 64, HASH_BITS))
            )

            # The first and last regions may continue in another batch or task, so treat them as dense too.
            region_index = np.cumsum(prefix_len == 0) - 1
            region_sizes = np.bincount(region_index)[region_index]
            is_dense = (
                (region_sizes > self.leaf_size)
                | (region_index == 0)
                | (region_index == region_index[-1])
            )
            yield _build_result_batch(
                doc_id=doc_ids[is_dense],
                region=regions[is_dense],
                size=region_sizes[is_dense],
            )

            in_same_leaf = np.zeros(len(doc_ids), bool)
            for level in range(1, HASHES_PER_LONG + 2):
                subtree_index = np.cumsum(prefix_len < level)
                in_same_leaf |= (prefix_len >= level) & (
                    np.bincount(subtree_index)[subtree_index] <= self.leaf_size
                )
            leaf_index = np.cumsum(~in_same_leaf)
            for offset in range(1, max(self.leaf_size, 2)):
                left = np.flatnonzero(
                    prefix_len[1:]
                    if offset == 1
                    else leaf_index[offset:] == leaf_index[:-offset]
                )
                min_ids, max_ids = np.sort(
                    [doc_ids[left], doc_ids[left + offset]], axis=0
                )
                yield _build_result_batch(
                    doc_id=min_ids,
                    other_id=max_ids,
                    region=pa.array(regions[left], mask=~is_dense[left]),
                )


def _compute_signature(shingles: np.ndarray, permutations: np.ndarray) -> tuple:
    """Return a shingle set's size, digest, MinHash signature and sketch.

    ``permutations`` holds odd multipliers, since multiplying by an odd number permutes the 32-bit hash space.
    """
    hashes = shingles.astype(np.uint32)
    minima = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        np.minimum(
            minima,
            np.outer(permutations, hashes[start : start + SHINGLES_PER_STEP]).min(
                axis=1
            ),
            out=minima,
        )
    signature = ((minima * permutations) >> (32 - HASH_BITS)).astype(np.uint16)
    low_bits = signature.astype(np.uint8) % 2**SKETCH_BITS
    sketch = (low_bits[::2] << SKETCH_BITS | low_bits[1::2]).tobytes()
    sketch += bytes(-len(sketch) % 8)
    return (
        len(shingles),
        xxh3_128_digest(shingles),
        signature.view(np.int64),
        np.frombuffer(sketch, np.int64),
    )


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
    return pa.record_batch(
        [columns.get(name, nulls) for name in _SEARCH_RESULT_SCHEMA.names],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _score_neighbour_pairs(
    neighbour_pairs: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Estimate each pair's Jaccard similarity and return the pair in both directions.

    Each document has few neighbours, so the join keys are not skewed.
    """
    symmetric_pairs = F.expr(
        "array(struct(doc_id, other_id), struct(other_id AS doc_id, doc_id AS other_id))"
    )
    return (
        neighbour_pairs.groupBy("doc_id", "other_id")
        .agg((F.count("region") > 0).alias("in_crowd"))
        .join(sketches, "doc_id")
        .join(sketches.toDF("other_id", "other_sketch"), "other_id")
        .transform(_with_jaccard_estimate)
        .select(F.inline(symmetric_pairs), "estimate", "in_crowd")
    )


def _pair_with_hubs(dense_members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pair each document with its region's hub: the member whose dense regions have the largest total size.

    The hub is typically the original of a set of edited copies, or the document with the least text besides a
    shared passage. It is the most likely match for the other members, but rarely their neighbour in sort order.
    Hubs are materialized so that adaptive query execution can split a skewed region in the join.
    """
    weighted_members = dense_members.withColumn(
        "weight", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    hubs = weighted_members.groupBy("region").agg(
        F.max(F.struct("weight", "doc_id"))["doc_id"].alias("other_id")
    )
    hubs = materialize(
        hubs.join(sketches.toDF("other_id", "other_sketch"), "other_id"), "hubs"
    )
    return _with_jaccard_estimate(
        dense_members.join(sketches, "doc_id").join(hubs, "region")
    ).select("doc_id", "other_id", "estimate", F.lit(True).alias("in_crowd"))


def _with_jaccard_estimate(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "estimate",
        estimate_jaccard(F.col("sketch"), F.col("other_sketch"), SKETCH_BITS),
    )
