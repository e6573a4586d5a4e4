"""Exact reports on the frequency distribution of key columns.

Every report starts from a count per column and value. Spark partially aggregates these within each scan
task, so a hot key contributes one row per task to the shuffle, and later steps see each key only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import MISSING, key_text, named, quote, spelling
from evenkeel.functions.skew import percentile_rank
from evenkeel.operators.columns import (
    column_name,
    column_numbers,
    require_columns,
    row_count_subquery,
    stack_columns,
    total,
)
from evenkeel.operators.joins import skew_aware_join, measured


def _widen_count(count: str | Column) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return named(count).cast("decimal(19,0)")


def _count_stacked_values(
    frame: DataFrame, exprs: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    stacked = stack_columns(frame, exprs, "key_value", by)
    return stacked.groupBy(*map(quote, stacked.columns)).agg(
        F.count("*").alias("row_count")
    )


def value_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per ``by`` group, ``column_no`` and ``key_value``, counting null as a value."""
    require_columns(frame, columns)
    return _count_stacked_values(
        frame, [named(column).cast("string") for column in columns], by
    )


def key_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count values like ``value_counts``, but treat null as ``MISSING``, as lookups do."""
    require_columns(frame, columns)
    return _count_stacked_values(frame, [key_text(column) for column in columns], by)


def top_keys(frame: DataFrame, columns: Sequence[str], places: int = 20) -> DataFrame:
    """Return each column's most frequent keys with their share of the rows; ties go to the smaller key.

    Spark keeps only the top ``places`` keys per task before shuffling by column. This optimization only
    applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which therefore limits ``places``.
    """
    max_places = int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= places <= max_places:
        raise InputError(f"places must be between 1 and {max_places}, not {places}")
    rank_window = Window.partitionBy("column_no").orderBy(
        F.desc("row_count"), "key_value"
    )
    top_df = (
        key_counts(frame, columns)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy("column_no").orderBy("place")
    )
    return top_df.withColumn("n", row_count_subquery(frame)).select(
        column_name(columns),
        "place",
        "key_value",
        "row_count",
        (F.col("row_count") / F.col("n")).alias("share"),
        (running_total / F.col("n")).alias("running_share"),
    )


def keys_above_share(frame: DataFrame, column: str, percent: float) -> DataFrame:
    """Return the keys that account for at least ``percent`` of the rows; there are at most 100 / ``percent``."""
    if not 0 < percent <= 100:
        raise InputError(
            f"the share must be above 0 and at most 100 percent, not {percent}"
        )
    counts = key_counts(frame, [column]).select("key_value", "row_count")
    return counts.filter(
        F.col("row_count") * 100 >= row_count_subquery(frame) * percent
    )


def frequency_summary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct key count, key frequency percentiles and Gini coefficient.

    Keys are first grouped by frequency. With n rows there are fewer than sqrt(2n) distinct
    frequencies, so the ordered window stays small regardless of key cardinality.
    """
    histogram = (
        key_counts(frame, columns)
        .groupBy("column_no", "row_count")
        .agg(F.count("*").alias("keys"))
    )
    column_window = Window.partitionBy("column_no")
    histogram = histogram.withColumns(
        {
            "key_count": F.sum("keys").over(column_window),
            "reached": F.sum("keys").over(column_window.orderBy("row_count")),
        }
    )
    freq, keys_at_freq, cumulative_keys, key_count = map(
        F.col, ("row_count", "keys", "reached", "key_count")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(cumulative_keys >= percentile_rank("key_count", percent), freq)
        )

    # In the sum of pairwise differences, a frequency is added per less frequent key and subtracted per more frequent key.
    keys_below = cumulative_keys - keys_at_freq
    keys_above = key_count - cumulative_keys
    pairwise_diff_sum = F.sum(
        _widen_count(freq * keys_at_freq) * _widen_count(keys_below - keys_above)
    ).cast("double")
    return (
        histogram.groupBy("column_no", "key_count")
        .agg(
            total(F.when(freq == 1, keys_at_freq)).alias("single_keys"),
            percentile(50).alias("median_rows"),
            percentile(99).alias("p99_rows"),
            F.max(freq).alias("max_rows"),
            (pairwise_diff_sum / key_count / F.sum(freq * keys_at_freq)).alias("gini"),
        )
        .select(
            column_name(columns),
            "key_count",
            "single_keys",
            "median_rows",
            "p99_rows",
            "max_rows",
            "gini",
        )
    )


def bucket_balance(
    frame: DataFrame, columns: Sequence[str], buckets: int = 100
) -> DataFrame:
    """Simulate hash partitioning on each column into ``buckets`` partitions; a ``load_ratio`` of 1 is balanced."""
    if buckets < 1:
        raise InputError(f"at least one bucket is needed, not {buckets}")
    bucketed_keys = key_counts(frame, columns).withColumn(
        "bucket_no", F.pmod(F.hash("key_value"), F.lit(buckets))
    )
    all_buckets = column_numbers(frame.sparkSession, len(columns)).withColumn(
        "bucket_no", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    )
    bucket_stats = (
        bucketed_keys.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("column_no", "bucket_no")
        .agg(
            total("row_count").alias("row_count"),
            F.count("row_count").alias("key_count"),
            F.coalesce(F.max("row_count"), F.lit(0)).alias("top_key_rows"),
        )
    )
    load_ratio = F.try_divide(
        F.col("row_count") * buckets,
        F.sum("row_count").over(Window.partitionBy("column_no")),
    )
    return bucket_stats.select(
        column_name(columns),
        "bucket_no",
        "row_count",
        "key_count",
        "top_key_rows",
        load_ratio.alias("load_ratio"),
    )


def key_drift(
    frame: DataFrame, columns: Sequence[str], partition_column: str
) -> DataFrame:
    """Measure the drift in each column's key distribution between consecutive partitions.

    ``distance`` is the total variation distance between the two distributions. It equals one minus
    the sum of each key's smaller share, so only keys present in both partitions need to be compared.
    """
    df = frame.withColumn("_load", named(partition_column)).filter(F.isnotnull("_load"))
    load_window = Window.partitionBy("column_no").orderBy("_load")
    load_totals = (
        df.groupBy("_load")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "column_no", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1)))
        )
        .withColumns(
            {
                "previous_load": F.lag("_load").over(load_window),
                "previous_n": F.lag("n").over(load_window),
            }
        )
    )
    # A key has at most one row per partition here, so its window is small even if the key is hot.
    key_window = Window.partitionBy("column_no", "key_value").orderBy("_load")
    counts_by_load = key_counts(df, columns, ["_load"]).withColumns(
        {
            "last_load": F.lag("_load").over(key_window),
            "last_count": F.lag("row_count").over(key_window),
        }
    )

    # Compare shares over a common denominator, so that identical distributions give exactly 0.
    is_shared = F.col("last_load") == F.col("previous_load")
    min_share = F.least(
        _widen_count("row_count") * _widen_count("previous_n"),
        _widen_count("last_count") * _widen_count("n"),
    )
    denominator = _widen_count("n") * _widen_count("previous_n")
    return (
        skew_aware_join(
            counts_by_load, measured(load_totals, "loads"), ["column_no", "_load"]
        )
        .groupBy("column_no", "_load", "previous_load", "n", "previous_n")
        .agg(
            F.count("*").alias("keys"),
            F.count_if(is_shared).alias("shared"),
            total(F.when(is_shared, min_share)).alias("overlap"),
        )
        .withColumn("previous_keys", F.lag("keys").over(load_window))
        .filter(F.isnotnull("previous_keys"))
        .select(
            F.col("_load").alias(partition_column),
            column_name(columns),
            "previous_load",
            ((denominator - F.col("overlap")).cast("double") / denominator).alias(
                "distance"
            ),
            (F.col("keys") - F.col("shared")).alias("new_keys"),
            (F.col("previous_keys") - F.col("shared")).alias("lost_keys"),
        )
    )


def key_quality_report(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the rows whose key is null, the sentinel, blank, padded or non-ASCII.

    ``variant_groups`` counts the keys with multiple variants that differ only in case or padding.
    """
    value = F.col("key_value")
    quality_checks = {
        "null_rows": value.isNull(),
        "sentinel_rows": value == MISSING,
        "blank_rows": F.trim(value) == "",
        "padded_rows": (F.trim(value) != "") & (F.trim(value) != value),
        "non_ascii_rows": F.octet_length(value) > F.length(value),
    }
    normalized_key_stats = (
        value_counts(frame, columns)
        .groupBy("column_no", spelling(value))
        .agg(
            *(
                F.sum(F.when(condition, F.col("row_count"))).alias(name)
                for name, condition in quality_checks.items()
            ),
            F.count(value).alias("variants"),
            F.max(F.octet_length(value)).alias("max_bytes"),
        )
    )
    return (
        normalized_key_stats.unionByName(
            column_numbers(frame.sparkSession, len(columns)), allowMissingColumns=True
        )
        .groupBy(column_name(columns))
        .agg(
            *(total(name).alias(name) for name in quality_checks),
            F.count_if(F.col("variants") > 1).alias("variant_groups"),
            F.max("max_bytes").alias("max_bytes"),
        )
    )


def predict_join_size(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Compute each key's output row count for an inner lookup join, without running the join.

    ``joined_rows`` is null if the product overflows a bigint; ``share`` is still correct.
    """
    require_columns(left, [left_key])
    require_columns(right, [right_key])
    keys = left.select(
        key_text(left_key).alias("key_value"), F.lit(True).alias("is_left")
    ).union(right.select(key_text(right_key), F.lit(False)))
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    matched_keys = (
        keys.groupBy("key_value")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
        .filter((left_rows > 0) & (right_rows > 0))
    )
    output_rows = _widen_count(left_rows) * _widen_count(right_rows)
    total_output_rows = matched_keys.select(F.sum(output_rows).cast("double")).scalar()
    return matched_keys.withColumns(
        {
            "joined_rows": F.try_multiply(left_rows, right_rows),
            "share": output_rows.cast("double") / total_output_rows,
        }
    )
