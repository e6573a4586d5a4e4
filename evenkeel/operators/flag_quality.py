"""Evaluate the quartile skew flag against ground truth: the share of each column's most frequent value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.keys import hash_code, named, quote
from evenkeel.functions.skew import QUARTILES, SKEW_THRESHOLD, is_skewed
from evenkeel.operators.columns import (
    require_columns,
    stack_columns,
    with_group_columns,
)
from evenkeel.operators.profile import describe_columns, with_code_blocks
from evenkeel.sources.scratch import materialize

THRESHOLDS_PCT = range(5, 100, 5)


def compute_flag_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, the exact quartiles and maximum, and the top value's count (``top_rows``) per group and column.

    Values are counted before being reduced to hash codes, so a hash collision cannot create a false hot key.
    """
    require_columns(df, columns)
    exprs = [
        F.struct(
            named(column).cast("string").alias("text"), hash_code(column).alias("code")
        )
        for column in columns
    ]
    aliased_df, group_aliases = with_group_columns(df, by)
    counts = (
        stack_columns(aliased_df, exprs, "cell", [*group_aliases])
        .groupBy(
            *group_aliases,
            "column_no",
            F.col("cell.text").alias("text"),
            F.col("cell.code").alias("value"),
        )
        .agg(F.count("*").alias("weight"))
        .drop("text")
    )
    weighted_codes = with_code_blocks(materialize(counts, "code_counts")).withColumn(
        "nulls", F.lit(0)
    )
    return (
        describe_columns(weighted_codes, columns, [*group_aliases])
        .select(
            *group_aliases,
            "column_name",
            "n",
            *QUARTILES,
            "max",
            F.col("top_weight").alias("top_rows"),
        )
        .withColumnsRenamed(group_aliases)
    )


def _is_hot(hot_percent: float) -> Column:
    return F.col("top_rows") * 100 >= F.col("n") * hot_percent


def audit_flags(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    hot_percent: float = 5,
) -> DataFrame:
    """Report per group and column whether the skew flag ``caught`` or ``missed`` a hot key.

    A flagged column without a hot key is a ``false_alarm``; a column with neither is ``even``.
    """
    is_hot = _is_hot(hot_percent)
    flagged = is_skewed()
    verdict = (
        F.when(is_hot & flagged, "caught")
        .when(is_hot, "missed")
        .when(flagged, "false_alarm")
        .otherwise("even")
    )
    return compute_flag_statistics(df, columns, by).select(
        *map(quote, by),
        "column_name",
        "n",
        flagged.alias("is_skewed"),
        F.try_divide("top_rows", "n").alias("top_share"),
        verdict.alias("verdict"),
    )


def score_thresholds(
    df: DataFrame,
    columns: Sequence[str],
    partition_column: str,
    hot_percent: float = 20,
    test_partitions: int = 3,
) -> DataFrame:
    """Count each threshold's misclassifications on the earlier (training) and latest (held-out) partitions.

    The threshold with the fewest training errors is marked ``chosen``. Ties go to the threshold closest
    to the default, then to the smaller one.
    """
    recency_window = Window.partitionBy("column_name").orderBy(
        named(partition_column).desc()
    )
    evaluations = (
        compute_flag_statistics(df, columns, [partition_column])
        .withColumn("is_test", F.row_number().over(recency_window) <= test_partitions)
        .withColumn("threshold_pct", F.explode(F.lit(list(THRESHOLDS_PCT))))
        .withColumn(
            "wrong", is_skewed(F.col("threshold_pct") / 100) != _is_hot(hot_percent)
        )
    )
    all_thresholds = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(THRESHOLDS_PCT))).alias("threshold_pct")
    )
    scores = (
        evaluations.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.count_if(F.col("wrong") & ~F.col("is_test")).alias("train_errors"),
            F.count_if(F.col("wrong") & F.col("is_test")).alias("test_errors"),
        )
    )
    sort_key = F.struct(
        "train_errors",
        F.abs(F.col("threshold_pct") - 100 * SKEW_THRESHOLD),
        "threshold_pct",
    )
    scores_with_best = scores.agg(
        F.collect_list(F.struct(*scores.columns)).alias("scores"),
        F.min_by("threshold_pct", sort_key).alias("best"),
    )
    return scores_with_best.select(F.inline("scores"), "best").select(
        *scores.columns, (F.col("threshold_pct") == F.col("best")).alias("chosen")
    )
