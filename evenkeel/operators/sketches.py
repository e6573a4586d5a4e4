"""Single-pass estimates for key columns whose cardinality is too high for exact counts.

Memory use is fixed per column. Sketches are merged in two stages: per merge bucket, then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text, named
from evenkeel.operators.columns import column_name, require_columns
from evenkeel.operators.summaries import with_merge_bucket

WHOLE_TABLE_SCOPE = "ALL"

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15

# A frequent-items sketch that tracks m keys has an error of at most 3.5 / m of the row count.
# Tracking 40 / share keys keeps the error below a tenth of the requested share.
TRACKED_PER_HOT_KEY = 40
# Report keys that reach this fraction of the share, to allow for estimation error in both directions.
REPORT_THRESHOLD_FACTOR = 0.75
MIN_SHARE = 0.0001


def estimate_distinct_keys(
    frame: DataFrame, columns: Sequence[str], partition_column: str
) -> DataFrame:
    """Return each column's exact row count and approximate distinct count, per partition and for scope ``ALL``."""
    require_columns(frame, columns)
    # Hash the keys first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(key_text(column)), REGISTER_BITS)
        for column in columns
    ]
    partial_sketches = (
        with_merge_bucket(frame)
        .groupBy(named(partition_column).cast("string").alias("partition"), "_lane")
        .agg(F.count("*").alias("n"), F.array(*sketches).alias("sketches"))
        .select("partition", "n", F.posexplode("sketches").alias("column_no", "sketch"))
        .withColumn("is_whole", F.explode(F.lit([False, True])))
    )
    scope = F.when(F.col("is_whole"), WHOLE_TABLE_SCOPE).otherwise(F.col("partition"))
    return (
        partial_sketches.groupBy("is_whole", scope.alias("scope"), "column_no")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_keys"),
        )
        .select("scope", column_name(columns), "n", "est_keys")
    )


def estimate_hot_keys(
    frame: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return every key with at least ``share`` of the rows, and no key with less than half that share."""
    require_columns(frame, columns)
    if not MIN_SHARE <= share <= 1:
        raise InputError(f"the share must be between {MIN_SHARE} and 1, not {share}")
    max_tracked = F.lit(math.ceil(TRACKED_PER_HOT_KEY / share))
    top_k = F.lit(math.ceil(2 / share))
    sketches = [
        F.call_function("approx_top_k_accumulate", key_text(column), max_tracked)
        for column in columns
    ]
    merged = (
        with_merge_bucket(frame)
        .groupBy("_lane")
        .agg(F.count("*").alias("n"), F.array(*sketches).alias("sketches"))
        .select("n", F.posexplode("sketches").alias("column_no", "sketch"))
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n"),
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
    )
    frequent_keys = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    return merged.select(
        column_name(columns), frequent_keys.alias("key_value", "est_rows"), "n"
    ).filter(F.col("est_rows") >= F.col("n") * (share * REPORT_THRESHOLD_FACTOR))
