"""Mergeable, bounded-size summaries of key columns.

A summary holds a column's counts, the mean, variance, min and max of its hash codes, and a KLL quantile
sketch of those codes (Karnin, Lang and Liberty, 2016). Summaries are computed in a single pass and can
be merged across partitions or batches without rescanning the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.keys import hash_code, named, quote, to_sql_literal
from evenkeel.functions.skew import QUARTILES
from evenkeel.operators.columns import (
    column_name,
    column_numbers,
    require_columns,
    total,
)

# The KLL parameter k. The rank error stays under 0.04% of the rows with 99% confidence, in a
# sketch of at most 200 KB.
SKETCH_SIZE = 8192

# Partial sketches are first merged into this many buckets, so no task receives one from every scan task.
MERGE_BUCKETS = 256


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add the merge bucket ``_lane``, which is the same for all rows in a Spark partition."""
    return df.withColumn("_lane", F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS)))


def partial_summaries(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute one partial summary per group, merge bucket (``_lane``) and column."""
    require_columns(df, columns)
    group_columns = [named(column) for column in [*by, "_lane"]]
    hash_codes = {
        f"_code_{index}": hash_code(column) for index, column in enumerate(columns)
    }
    summaries = [
        F.expr(f"""struct(
            {to_sql_literal(column)} AS column_name,
            count(*) AS n,
            count(*) - count({quote(column)}) AS null_count,
            avg({hash_column}) AS mean,
            var_pop({hash_column}) AS variance,
            min({hash_column}) AS min,
            max({hash_column}) AS max,
            kll_sketch_agg_bigint({hash_column}, {sketch_size:d}) AS sketch)""")
        for column, hash_column in zip(columns, hash_codes)
    ]
    aggregated = (
        with_merge_bucket(df)
        .withColumns(hash_codes)
        .groupBy(*group_columns)
        .agg(F.array(*summaries).alias("_summaries"))
    )
    return aggregated.select(*group_columns, F.inline("_summaries"))


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute one summary per group and column for a table of any size."""
    partials = partial_summaries(df, columns, by, sketch_size)
    if not by:
        all_columns_df = column_numbers(df.sparkSession, len(columns)).select(
            column_name(columns)
        )
        partials = partials.unionByName(all_columns_df, allowMissingColumns=True)
    return merge(partials, by)


def merge(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine summaries into one per group and column."""
    group_columns = [*map(quote, by), "column_name"]
    group_window = Window.partitionBy(*group_columns)
    n = F.col("n")
    pooled_mean = F.try_divide(
        F.sum(n * F.col("mean")).over(group_window), F.sum(n).over(group_window)
    )
    mean_delta = F.col("mean") - F.col("common_mean")
    return (
        summaries.withColumn("common_mean", pooled_mean)
        .groupBy(*group_columns)
        .agg(
            total("n").alias("n"),
            total("null_count").alias("null_count"),
            F.max("common_mean").alias("mean"),
            F.try_divide(
                F.sum(n * (F.col("variance") + mean_delta * mean_delta)), F.sum(n)
            ).alias("variance"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )


def merge_trailing(
    summaries: DataFrame, partition_column: str, window_size: int
) -> DataFrame:
    """Merge the count, min, max and sketch over each partition and the ``window_size - 1`` preceding ones."""
    window = (
        Window.partitionBy("column_name")
        .orderBy(named(partition_column))
        .rowsBetween(1 - window_size, 0)
    )
    return summaries.select(
        named(partition_column),
        "column_name",
        F.sum("n").over(window).alias("n"),
        F.min("min").over(window).alias("min"),
        F.max("max").over(window).alias("max"),
        F.kll_merge_agg_bigint("sketch").over(window).alias("sketch"),
    )


def with_quartiles(summaries: DataFrame) -> DataFrame:
    """Replace the sketch with its quartiles, which are always hash codes present in the data."""
    probabilities = F.lit([percent / 100 for percent in QUARTILES.values()])
    quartiles = F.when(
        F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    return (
        summaries.withColumn("_quartiles", quartiles)
        .withColumns(
            {name: F.get("_quartiles", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("sketch", "_quartiles")
    )


def finalize_statistics(summaries: DataFrame) -> DataFrame:
    """Derive the quartiles and sample standard deviation from summaries."""
    n = F.col("n")
    variance = F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.col("variance"))
    stddev = F.when(n > 1, F.sqrt(variance * n / (n - 1)))
    return with_quartiles(summaries).withColumn("stddev", stddev).drop("variance")
