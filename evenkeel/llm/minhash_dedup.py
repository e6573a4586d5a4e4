"""Group and drop near-duplicate documents.

Documents with identical shingle sets are deduplicated first. An LSH forest generates candidate pairs among the rest,
which are verified against their full shingle sets in three passes. Each pass checks only pairs that are not yet
connected, so a duplicate cluster costs a few comparisons per member without capping the number of candidates.

1. Each document's top-ranked candidates.
2. All remaining pairs from small regions, plus the best dense-region pair between each two components.
3. All pairs from dense regions that an exact prefix filter cannot rule out.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.components import connected_components, with_component
from evenkeel.llm.expressions import sanitize_text
from evenkeel.llm.lsh_forest import LshForest
from evenkeel.llm.prefix_filter import find_cross_component_candidates
from evenkeel.llm.words import hashed_shingle_sets, word_shingles
from evenkeel.llm.workers import map_column
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import skew_aware_join, prefilter
from evenkeel.sources.scratch import materialize

INITIAL_CANDIDATES = 2
_PAIR_COLUMNS = ["doc_id", "other_id"]


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents are linked if the Jaccard similarity of their full shingle sets is greater than or equal to
    ``threshold``. A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    no shingles and is never linked. A row with a null id is never linked either; it has a null component and is
    kept. Rows with the same integer ``doc_id`` each get a result and share their links.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
        and ``kept``. Empty input gives empty output, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise InputError(
            "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    signatures = materialize(forest.sign(texts, shingle_words), "signatures")
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = valid_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("signature", "sketch")),
    )
    distinct = materialize(distinct, "distinct_signatures")
    canonical_ids = distinct.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("other_id")
    )
    exact_links = skew_aware_join(
        valid_signatures.select("doc_id", "digest"), canonical_ids, ["digest"]
    ).drop("digest")

    components = connected_components(
        exact_links.union(
            _find_near_duplicate_links(
                distinct, texts, threshold, shingle_words, forest
            )
        )
    )
    groups = with_component(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as ``kept``, with all their columns.

    If several rows share a kept id, only the one whose text sorts first is retained. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, threshold, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(materialize(duplicate_ids, "duplicates"), "doc_id", "left_anti")
        .withColumn(
            "repeat",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter("repeat = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _find_near_duplicate_links(
    signatures: DataFrame,
    texts: DataFrame,
    threshold: float,
    words: int,
    forest: LshForest,
) -> DataFrame:
    """Return enough verified links between distinct shingle sets to connect every component."""
    candidates, dense_members = forest.search(signatures, threshold)
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("estimate"), "other_id")
    )
    candidates = candidates.withColumn("is_first", rank <= INITIAL_CANDIDATES).groupBy(
        *_canonical_pair_columns()
    )
    candidates = candidates.agg(
        *(F.max(name).alias(name) for name in ("is_first", "estimate", "in_crowd"))
    )
    candidates = materialize(candidates, "candidates")
    candidate_ids = candidates.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("doc_id")
    ).union(dense_members.select("doc_id"))
    texts = materialize(prefilter(texts, candidate_ids), "candidate_texts")

    pass1_pairs = candidates.filter("is_first").select(*_PAIR_COLUMNS)
    components = connected_components(_confirmed(pass1_pairs, texts, threshold, words))

    pass2_pairs = materialize(
        _select_cross_component_pairs(candidates.filter("NOT is_first"), components),
        "pairs",
    )
    if not pass2_pairs.isEmpty():
        components = connected_components(
            components.union(_confirmed(pass2_pairs, texts, threshold, words))
        )

    dense_pairs = _find_dense_region_pairs(
        dense_members, components, texts, threshold, words
    )
    pass3_pairs = materialize(
        dense_pairs.select(*_canonical_pair_columns()).subtract(
            pass1_pairs.union(pass2_pairs)
        ),
        "pairs",
    )
    return (
        components
        if pass3_pairs.isEmpty()
        else components.union(_confirmed(pass3_pairs, texts, threshold, words))
    )


def _canonical_pair_columns() -> list[Column]:
    return [
        F.least(*_PAIR_COLUMNS).alias("doc_id"),
        F.greatest(*_PAIR_COLUMNS).alias("other_id"),
    ]


def _select_cross_component_pairs(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Select unconnected candidates: all from small regions, and the best from dense regions per component pair.

    The join inputs are materialized, so adaptive query execution can split the skewed partition of a hub.
    """
    for id_col in _PAIR_COLUMNS:
        candidates = candidates.join(
            components.toDF(id_col, f"{id_col}_component"), id_col, "left"
        )
    component_pair = F.sort_array(
        F.array(
            *(F.coalesce(f"{id_col}_component", id_col) for id_col in _PAIR_COLUMNS)
        )
    )
    return (
        candidates.filter(component_pair[0] != component_pair[1])
        .groupBy(component_pair, F.when(~F.col("in_crowd"), F.array(*_PAIR_COLUMNS)))
        .agg(F.max(F.struct("estimate", *_PAIR_COLUMNS)).alias("likeliest"))
        .select(*(f"likeliest.{id_col}" for id_col in _PAIR_COLUMNS))
    )


def _find_dense_region_pairs(
    dense_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    threshold: float,
    words: int,
) -> DataFrame:
    """Find all cross-component candidate pairs among the dense regions that span multiple components."""
    members = materialize(with_component(dense_members, "doc_id", components), "crowds")
    regions = members.groupBy("region").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_split")
    )
    split_regions = materialize(
        regions.filter("is_split").select("region"), "split_regions"
    )
    if split_regions.isEmpty():
        return components.limit(0).toDF(*_PAIR_COLUMNS)

    def hash_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [
            shingles.view(np.int64) for shingles in hashed_shingle_sets(batch, words)
        ]

    unresolved_docs = (
        skew_aware_join(members, split_regions, ["region"])
        .select("doc_id", "component_id")
        .distinct()
    )
    shingles = map_column(
        texts.sparkSession, F.col("text"), hash_shingles, pa.list_(pa.int64())
    )
    shingle_sets = (
        texts.join(unresolved_docs, "doc_id")
        .withColumn("shingles", shingles)
        .drop("text")
    )
    return find_cross_component_candidates(
        materialize(shingle_sets, "crowded_sets"), threshold
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, threshold: float, words: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
    min_similarity = Fraction(str(threshold))

    def meets_threshold(pair: pa.ListScalar) -> bool:
        left, right = (word_shingles(text, words) for text in pair.as_py())
        intersection_size = len(left & right)
        return intersection_size > 0 and intersection_size >= min_similarity * (
            len(left) + len(right) - intersection_size
        )

    joined = skew_aware_join(pairs, texts, ["doc_id"])
    joined = skew_aware_join(
        joined, texts.toDF("other_id", "other_text"), ["other_id"], left_like=pairs
    )
    text_pair = F.array("text", "other_text").cast("array<binary>")
    is_match = map_column(
        pairs.sparkSession,
        text_pair,
        lambda batch: map(meets_threshold, batch),
        pa.bool_(),
    )
    return joined.filter(is_match).select("doc_id", "other_id")
