"""Skew-aware equi-joins that distribute heavy keys across multiple tasks.

Adaptive query execution (AQE) splits skewed partitions only in some plans: never in a full join,
never on the non-preserved side of an outer join, and not when one side is an aggregate. These
joins do not rely on AQE. Join key columns must have the same names on both sides and appear once
in the result. Key comparisons are null-safe.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from evenkeel.errors import InputError
from evenkeel.functions.keys import named, quote
from evenkeel.sources.scratch import materialize

JOIN_TYPES = ("left", "inner", "right", "full")

# Heavy keys are detected from a sample. Sampling only affects partitioning; every row is still joined.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# Each split of a heavy key targets a quarter of a shuffle partition. The minimum sampled row count
# prevents splitting on sampling noise.
SPLITS_PER_PARTITION = 4
MIN_SAMPLED_ROWS_PER_SPLIT = 10
# Maximum number of heavy keys to inline as literals. Spark scans them linearly, so longer lists use a join.
MOST_LISTED_KEYS = 100

# Maximum on-disk bytes per task for the build side of a shuffle hash join. The hash table cannot
# spill, and its rows take many times their on-disk size in memory.
HASHED_BYTES_PER_TASK = 4 * 2**20

# Number of hash buckets used by ``prefilter``, which also caps the number of rows it broadcasts.
PREFILTER_BUCKETS = 2**21


def estimated_bytes(frame: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, without running a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def measured(df: DataFrame, purpose: str) -> DataFrame:
    """Prepare an expensive DataFrame for ``skew_aware_join``, materializing it unless it can be broadcast.

    Spark estimates an aggregate to be as large as its input. Materializing exposes the actual size,
    which may allow a broadcast, and otherwise avoids recomputing the DataFrame for sampling.
    """
    return df if fits_broadcast(df) else materialize(df, purpose)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without skew handling, for inputs that are already aggregated by the join key or known to be small."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(on)}
    left_key_schema, right_key_schema = (
        side.select(*map(quote, on)).schema for side in (left, right)
    )
    conditions = [
        (
            named(key).eqNullSafe(F.col(alias))
            if left_field.nullable and right_field.nullable
            else named(key) == F.col(alias)
        )
        for (key, alias), left_field, right_field in zip(
            right_aliases.items(), left_key_schema, right_key_schema
        )
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(named(key), alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_like: DataFrame | None = None,
    left_sample: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small, and a shuffle join with salted heavy keys otherwise.

    ``left_like`` is a proxy for ``left`` that is cheaper to read and has a similar key distribution,
    such as the first table in a join chain. Inner and left joins sample it instead of ``left``, or reuse
    ``left_sample``, drawn from it once for the whole chain with ``sample_for_heavy_keys``.
    """
    if how not in JOIN_TYPES:
        raise InputError(f"unknown join type {how!r}")
    preserves_right = how in ("right", "full")
    if not fits_broadcast(right):
        sample_source = left if preserves_right or left_like is None else left_like
        heavy_keys = find_heavy_keys(
            sample_source, right, on, None if preserves_right else left_sample
        )
        return salted_join(left, right, on, how, heavy_keys)
    if not preserves_right:
        return equi_join(left, right, on, how)

    # Spark cannot broadcast the preserved side of an outer join, so append its unmatched rows separately.
    joined = equi_join(left, right, on, "inner" if how == "right" else "left")
    left_keys = left.select(*map(quote, on)).distinct()
    return joined.unionByName(
        equi_join(right, left_keys, on, "left_anti"), allowMissingColumns=True
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``keys``, which must contain only key columns."""
    if fits_broadcast(keys):
        return equi_join(df, keys, keys.columns, "left_anti")
    flagged = skew_aware_join(
        df, keys.distinct().withColumn("_listed", F.lit(True)), keys.columns, "left"
    )
    return flagged.filter(F.col("_listed").isNull()).drop("_listed")


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, which must be distinct and materialized. Few unmatched rows are shuffled."""
    candidates = df if fits_broadcast(keys) else prefilter(df, keys)
    return skew_aware_join(candidates, keys, keys.columns)


def mark_candidates(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows that may match ``keys``, a DataFrame of key columns, without shuffling ``df``.

    ``flag_column`` is true if the row's key shares a hash bucket with any of ``keys``, and null otherwise.
    There are no false negatives, but collisions cause false positives, so an exact join must follow.
    Key types must match on both sides. The false positive rate grows as the buckets fill up.
    """
    bucket = F.pmod(F.xxhash64(*map(named, keys.columns)), F.lit(PREFILTER_BUCKETS))
    used_buckets = (
        keys.select(bucket.alias("_used_bucket"))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return df.join(
        F.broadcast(used_buckets), bucket == F.col("_used_bucket"), "left"
    ).drop("_used_bucket")


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``mark_candidates`` flags as possible matches."""
    return (
        mark_candidates(df, keys, "_is_candidate")
        .filter("_is_candidate")
        .drop("_is_candidate")
    )


def sample_for_heavy_keys(frame: DataFrame) -> DataFrame:
    """Return a seeded sample for heavy key detection."""
    return frame.sample(SAMPLE_FRACTION, SAMPLE_SEED)


def find_heavy_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_sample: DataFrame | None = None,
) -> DataFrame:
    """Return the keys that would overload a task, with their split counts ``left_pieces`` and ``right_pieces``.

    A key is heavy if it exceeds one split's share of the input or output rows, so there are fewer than
    ``2 * SPLITS_PER_PARTITION`` heavy keys per shuffle partition, regardless of data size. They are
    collected to the driver once so that both sides and any retried tasks see the same list.
    """
    left, right = (
        sample_for_heavy_keys(side.select(*map(quote, on))) for side in (left, right)
    )
    counts = _sampled_counts(left if left_sample is None else left_sample, right, on)
    total_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)

    def get_split_size(expr: str) -> Column:
        return F.greatest(
            counts.select(F.expr(f"sum({expr})")).scalar() / total_splits,
            F.lit(MIN_SAMPLED_ROWS_PER_SPLIT),
        )

    def get_split_count(side: str, is_larger: str) -> Column:
        # Distribute a large join output by splitting the larger side, since the other side is replicated.
        splits_expr = f"greatest(1, _{side} / _input_piece, if({is_larger}, _pairs / _joined_piece, 0))"
        return F.expr(f"int(ceil({splits_expr}))").alias(f"{side}_pieces")

    heavy_keys = (
        counts.withColumn("_input_piece", get_split_size("_left + _right"))
        .withColumn("_joined_piece", get_split_size("_left + _right + _pairs"))
        .select(
            *map(quote, on),
            get_split_count("left", "_left >= _right"),
            get_split_count("right", "_right > _left"),
        )
        .filter("left_pieces > 1 OR right_pieces > 1")
    )
    return left.sparkSession.createDataFrame(heavy_keys.toArrow(), heavy_keys.schema)


def _sampled_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count sampled rows per key (``_left``, ``_right``) and estimate output rows (``_pairs``) at the same scale."""

    def tag_keys(side: DataFrame, is_left: bool) -> DataFrame:
        return side.select(*map(quote, on), F.lit(is_left).alias("_is_left"))

    # A key sampled only once on a side may be unique there, in which case it causes no fan-out.
    estimated_pairs = F.expr(
        f"if(least(_left, _right) > 1, double(_left) * _right / {SAMPLE_FRACTION}, 0)"
    )
    return (
        tag_keys(left, True)
        .unionByName(tag_keys(right, False))
        .groupBy(*map(quote, on))
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
        .withColumn("_pairs", estimated_pairs)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    heavy_keys: DataFrame,
) -> DataFrame:
    """Run a shuffle join, salting each key from ``find_heavy_keys`` across a grid of tasks.

    Each row is assigned to one split on its own side and replicated to every split of the other side,
    so each matching pair is joined exactly once. A side is only split on keys it contains, so a
    replicated row always has a match in some split. Unmatched replicas are therefore dropped.

    If ``right`` is small enough per task, a shuffle hash join is used to avoid sorting ``left``.
    """
    max_build_bytes = min(
        HASHED_BYTES_PER_TASK * get_shuffle_partitions(left.sparkSession),
        estimated_bytes(left),
    )

    def add_join_hint(side: DataFrame) -> DataFrame:
        return (
            side.hint("shuffle_hash")
            if estimated_bytes(right) <= max_build_bytes
            else side
        )

    if heavy_keys.isEmpty():
        return equi_join(left, add_join_hint(right), on, how)
    joined = equi_join(
        _add_salt(left, on, heavy_keys, "left", "right"),
        add_join_hint(_add_salt(right, on, heavy_keys, "right", "left")),
        [*on, "_left_piece", "_right_piece"],
        how,
    )
    left_is_replica = F.col("_left_is_copy")
    right_is_replica = F.col("_right_is_copy")
    is_matched = left_is_replica.isNotNull() & right_is_replica.isNotNull()
    return joined.filter(
        is_matched | ~F.coalesce(left_is_replica, right_is_replica)
    ).drop("_left_piece", "_right_piece", "_left_is_copy", "_right_is_copy")


def _add_salt(
    df: DataFrame, on: Sequence[str], heavy_keys: DataFrame, own: str, other: str
) -> DataFrame:
    own_splits, other_splits = (
        F.coalesce(f"{side}_pieces", F.lit(1)) for side in (own, other)
    )
    # Derive the salt from the input partition ID and up to two non-key columns. It must not depend on
    # row order or randomness, so that task retries produce the same salt.
    key_names = {key.lower() for key in on}
    value_columns = [
        named(field.name)
        for field in df.schema
        if field.name.lower() not in key_names
        and isinstance(field.dataType, (NumericType, StringType))
    ]
    row_hash = F.hash(F.spark_partition_id(), *value_columns[:2])
    own_salt = F.when(own_splits > 1, F.pmod(row_hash, own_splits)).otherwise(0)
    other_salts = F.explode(F.sequence(F.lit(0), other_splits - 1))
    # A side with no split keys gets a constant salt, which Spark optimizes out of the join and shuffle.
    is_split, is_replicated = (
        not heavy_keys.filter(f"{side}_pieces > 1").isEmpty() for side in (own, other)
    )
    return _with_salt_counts(df, on, heavy_keys).select(
        *map(quote, df.columns),
        (own_salt if is_split else F.lit(0)).alias(f"_{own}_piece"),
        (other_salts if is_replicated else F.lit(0)).alias(f"_{other}_piece"),
        (other_splits > 1 if is_replicated else F.lit(False)).alias(f"_{own}_is_copy"),
    )


def _with_salt_counts(
    df: DataFrame, on: Sequence[str], heavy_keys: DataFrame
) -> DataFrame:
    """Add the split counts ``left_pieces`` and ``right_pieces``, which are null unless the row's key is heavy."""
    key = named(on[0])
    count_columns = ["left_pieces", "right_pieces"]
    if len(on) == 1 and all(
        side.select(key).schema[0].dataType == StringType() for side in (df, heavy_keys)
    ):
        # Collect as binary so that keys with invalid UTF-8 round-trip unchanged.
        rows = heavy_keys.select(key.cast("binary").alias("text"), *count_columns).take(
            MOST_LISTED_KEYS + 1
        )
        if len(rows) <= MOST_LISTED_KEYS and all(row.text is not None for row in rows):
            literals = [F.lit(row.text).cast("string") for row in rows]
            maps = {
                name: F.map_from_arrays(
                    F.array(*literals), F.lit([row[name] for row in rows])
                )
                for name in count_columns
            }
            return df.withColumns(
                {
                    name: F.when(key.isin(literals), F.element_at(maps[name], key))
                    for name in count_columns
                }
            )
    return equi_join(df, F.broadcast(heavy_keys), on, "left")


def with_file_position(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, preceded by ``_position`` if it already exists or the rows come from Parquet files.

    The position feeds into the salt, so even exact duplicates read by one task are distributed.
    Adjacent rows share a position, so it compresses well and adds little shuffle overhead.
    """
    if "_position" in frame.columns:
        return frame.select(
            "_position", *(quote(column) for column in columns if column != "_position")
        )
    try:
        position = F.shiftright(frame.metadataColumn("_metadata")["row_index"], 8)
        return frame.select(position.alias("_position"), *map(quote, columns))
    except AnalysisException:
        return frame.select(*map(quote, columns))


def join_on_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join DataFrames that each have one row per key.

    Unlike the other joins in this module, null keys never match. DataFrames that were aggregated
    by the key are already partitioned by it and are not shuffled again.
    """
    if not dfs:
        raise InputError("at least one frame is needed")
    joined, *remaining = dfs
    for df in remaining:
        joined = joined.join(df, key)
    return joined
