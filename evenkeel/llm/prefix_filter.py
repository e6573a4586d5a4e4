"""Exact candidate generation for cross-component edges by prefix filtering (Xiao et al., 2008).

Each set is sorted by ascending shingle frequency. The overlap of two sets is bounded by the shorter of their
suffixes starting at the first common shingle. Only a short prefix of each set therefore needs indexing, and shared
boilerplate, which sorts last, generates no pairs. Shingles that occur in only one component are treated as the
rarest and are never probed, which prunes a whole cluster of near-duplicates once it is connected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import skew_aware_join
from evenkeel.sources.scratch import materialize


def find_cross_component_candidates(
    shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate ``doc_id``, ``other_id`` pairs from different components.

    The result includes every such pair with Jaccard similarity of at least ``threshold`` and may contain duplicates.
    ``shingle_sets`` is a materialized table of ``doc_id``, ``component_id`` and distinct ``shingles``.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * (1 + threshold) >= total_size * threshold - 1e-6

    postings = shingle_sets.selectExpr(
        "doc_id", "component_id", "size(shingles) AS size", "explode(shingles) AS key"
    )
    shared_shingles = (
        postings.groupBy("key")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component_id") < F.max("component_id")).alias("bridges"),
        )
        .filter("bridges")
        .drop("bridges")
    )
    # Both sides are read directly from materialized tables, so AQE splits the skewed partition of a frequent shingle.
    prefixes = materialize(
        postings.join(materialize(shared_shingles, "shared_shingles"), "key")
        .groupBy("doc_id", "component_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "key")))["key"].alias(
                "keys"
            )
        )
        .withColumn("shared", F.size("keys"))
        .filter(meets_threshold(F.col("shared"), F.col("size") + F.col("shared")))
        .select(
            "doc_id",
            "component_id",
            "size",
            "shared",
            F.posexplode("keys").alias("position", "key"),
        )
        .select(
            "doc_id",
            "component_id",
            "size",
            "key",
            (F.col("shared") - F.col("position")).alias("rest"),
        )
        .filter(meets_threshold(F.col("rest"), F.col("size") + F.col("rest"))),
        "prefixes",
    )

    # The smaller set of a pair needs an even shorter prefix. Join against per-component aggregates of those prefixes
    # first, so that pairs within the same component are never enumerated.
    index_prefixes = prefixes.filter(meets_threshold(F.col("rest"), 2 * F.col("size")))
    index_prefixes = index_prefixes.toDF(
        "other_id", "other_component", "other_size", "key", "other_rest"
    )
    summaries = index_prefixes.groupBy("key", "other_component").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    is_candidate = meets_threshold(
        F.least("rest", "other_rest"), F.col("size") + F.col("other_size")
    )
    is_candidate &= (F.col("size") >= F.col("other_size")) & (
        F.col("component_id") != F.col("other_component")
    )
    probes = skew_aware_join(
        prefixes, materialize(summaries, "prefix_summaries"), ["key"]
    ).filter(is_candidate)
    probes = materialize(probes.drop("other_size", "other_rest"), "probes")
    return (
        skew_aware_join(index_prefixes, probes, ["key", "other_component"])
        .filter(is_candidate)
        .select("doc_id", "other_id")
    )
