"""Avoid shuffling rows with the most frequent join keys when joining to a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.keys import quote
from evenkeel.operators.joins import skew_aware_join, equi_join, fits_broadcast
from evenkeel.sources.scratch import materialize

# Upper limits on the number of keys and matching rows to broadcast, regardless of data size.
MAX_COMMON_KEYS = 10_000
MOST_COMMON_MATCHES = 50_000
# Minimum fraction of rows that must skip the shuffle to justify scanning the input twice.
MIN_COMMON_KEY_SHARE = 0.25


def find_common_keys(sample: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the most frequent keys in a materialized sample, or None if they cover too few rows.

    The keys are collected once, so that both join branches and any retried task see the same list.
    """
    counts = sample.groupBy(*map(quote, on)).agg(F.count("*").alias("_rows"))
    top_keys = (
        counts.orderBy(F.desc("_rows"), *map(quote, on))
        .limit(MAX_COMMON_KEYS)
        .toArrow()
    )
    # A key's first occurrence only shows that it exists, so estimate its share from the repeats.
    repeat_count = sum(top_keys["_rows"].to_pylist()) - len(top_keys)
    if repeat_count <= MIN_COMMON_KEY_SHARE * sample.count():
        return None
    return sample.sparkSession.createDataFrame(top_keys, counts.schema).drop("_rows")


def split_join_on_common_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_sample: DataFrame,
) -> DataFrame:
    """Return the same rows as ``skew_aware_join``, using a broadcast join to avoid shuffling rows with common keys.

    ``left`` is scanned once per branch, so it must be deterministic and cheap to read. Falls back entirely to
    ``skew_aware_join`` for right and full joins, evenly distributed keys, and common keys with too many matches.
    """
    common_keys = (
        find_common_keys(left_sample, on)
        if how in ("left", "inner") and not fits_broadcast(right)
        else None
    )
    if common_keys is not None:
        broadcast_keys = F.broadcast(common_keys)
        matches = materialize(
            equi_join(right, broadcast_keys, on, "left_semi"), "common_matches"
        )
        if fits_broadcast(matches) and matches.count() <= MOST_COMMON_MATCHES:
            broadcast_joined = equi_join(
                left, F.broadcast(equi_join(common_keys, matches, on, how)), on
            )
            rare_rows, rare_sample = (
                equi_join(df, broadcast_keys, on, "left_anti")
                for df in (left, left_sample)
            )
            return broadcast_joined.unionByName(
                skew_aware_join(rare_rows, right, on, how, left_sample=rare_sample)
            )
    return skew_aware_join(left, right, on, how, left_sample=left_sample)
