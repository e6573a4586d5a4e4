"""Exact ranks and quartiles without sorting an entire column in a single task.

Values are assigned to ordered blocks: every value in a block is less than or equal to every value in
the next. A value's global position is the total size of the preceding blocks plus its position in its block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.keys import quote
from evenkeel.functions.skew import QUARTILES, percentile_rank
from evenkeel.operators.columns import total
from evenkeel.operators.joins import skew_aware_join, equi_join
from evenkeel.sources.scratch import materialize

# Each block holds at most 2^18 sorted rows, regardless of the size of its range partition.
ROW_BLOCK_BITS = 18


def with_positions(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Number each group's rows from 1, ordered by ``value_column`` (unique within the group), nulls first.

    Adds ``position``, an ordered ``block``, and the ``first_position`` and ``first_value`` of the row's
    range partition. The sorted rows are materialized because Spark resamples range boundaries in every
    job. The number of groups must be small: groups are contiguous in the sort order, so the broadcast
    range table has at most one row per shuffle partition plus one per group.
    """
    sorted_df = df.repartitionByRange(group_column, value_column).sortWithinPartitions(
        group_column, value_column
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns), "ordered")

    range_offset = F.sum("size").over(
        Window.partitionBy(group_column).orderBy("range")
    ) - F.col("size")
    ranges = (
        indexed_df.groupBy(group_column, "range")
        .agg(
            F.count("*").alias("size"),
            F.min("serial").alias("first_serial"),
            F.min(value_column).alias("first_value"),
        )
        .withColumn("first_position", range_offset + 1)
    )
    return (
        indexed_df.join(F.broadcast(ranges), [group_column, "range"])
        .withColumn("position", F.expr("first_position + serial - first_serial"))
        .withColumn("block", F.shiftright("serial", ROW_BLOCK_BITS))
        .drop("range", "size", "serial", "first_serial")
    )


def describe_weighted(
    df: DataFrame, group_columns: Sequence[str], all_groups: DataFrame | None = None
) -> DataFrame:
    """Compute exact weighted summary statistics per group in two passes.

    The first pass counts rows per block to locate the blocks that contain the quartiles. The second
    aggregates values into cells: one per distinct value in those blocks, and one per remaining block.
    Only the cells are sorted. Both passes aggregate before shuffling, which keeps shuffle volume low
    for both skewed and high-cardinality data.

    Args:
        df: the group columns, a ``value``, its ordered ``block``, its ``weight``, a count of ``nulls``
            to report, and an ``origin``: one reference number per block, close to the block's
            values. The data must not change between the passes.
        all_groups: an optional DataFrame listing all groups. Each gets a result row even if it has no values.

    Returns:
        The group columns, ``n``, ``null_count``, ``mean``, ``stddev``, ``min``, ``max``, the largest
        single weight ``top_weight``, and ``p25``, ``p50`` and ``p75``.
    """
    on = [*group_columns, "block"]
    blocks = _quartile_blocks(df, group_columns)
    if all_groups is None:
        cells = _cells(
            skew_aware_join(df, materialize(blocks, "quartile_blocks"), on, "left"),
            group_columns,
        )
    else:
        # Safe to broadcast: each listed group has at most three quartile blocks, regardless of data size.
        cells = _cells(equi_join(df, F.broadcast(blocks), on, "left"), group_columns)
        cells = cells.unionByName(all_groups, allowMissingColumns=True)

    quartiles = [
        F.min(
            F.when(
                F.col("reached") >= percentile_rank("among", percent), F.col("least")
            )
        ).alias(name)
        for name, percent in QUARTILES.items()
    ]
    group_sum = F.expr("sum(size * cell_mean)").over(
        Window.partitionBy(*map(quote, group_columns))
    )
    stddev = "CASE WHEN n < 2 THEN NULL WHEN min = max THEN 0 ELSE sqrt(greatest(squares, 0) / (n - 1)) END"
    return (
        _with_running_size(cells, group_columns, order=["block", "least"])
        .withColumn("group_mean", F.try_divide(group_sum, "among"))
        .groupBy(*map(quote, group_columns))
        .agg(
            total("size").alias("n"),
            total("nulls").alias("null_count"),
            F.max("group_mean").alias("mean"),
            F.expr("sum(squares + size * pow(cell_mean - group_mean, 2))").alias(
                "squares"
            ),
            F.min("least").alias("min"),
            F.max("greatest").alias("max"),
            F.max("top_weight").alias("top_weight"),
            *quartiles,
        )
        .withColumn("stddev", F.expr(stddev))
        .drop("squares")
    )


def _with_running_size(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the group total of ``size`` as ``among`` and its cumulative sum as ``reached``."""
    group_window = Window.partitionBy(*map(quote, group_columns))
    size_sum = F.sum("size")
    return df.withColumns(
        {
            "among": size_sum.over(group_window),
            "reached": size_sum.over(group_window.orderBy(*order)),
        }
    )


def _quartile_blocks(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the blocks in each group whose cumulative weight range contains a quartile rank."""
    block_sizes = df.groupBy(*map(quote, group_columns), "block").agg(
        F.sum("weight").alias("size")
    )
    ranks = F.array(
        *(percentile_rank("among", percent) for percent in QUARTILES.values())
    )
    return (
        _with_running_size(block_sizes, group_columns, order=["block"])
        .filter(
            F.exists(
                ranks,
                lambda rank: rank.between(
                    F.expr("reached - size + 1"), F.col("reached")
                ),
            )
        )
        .select(*map(quote, group_columns), "block", F.lit(True).alias("has_quartile"))
    )


def _cells(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the counts, min, max, mean and sum of squared deviations for each cell.

    Values are summed as offsets from their block's origin for numerical stability. Summing the squares
    of the raw values would lose a small variance to floating-point rounding.
    """
    mean_offset = "try_divide(sum(offset * weight), sum(weight))"
    return (
        df.withColumn("offset", F.expr("double(value - origin)"))
        .groupBy(
            *map(quote, group_columns),
            "block",
            F.expr("if(has_quartile, value, origin)").alias("cell"),
        )
        .agg(
            F.sum("weight").alias("size"),
            F.sum("nulls").alias("nulls"),
            F.expr(f"max(origin) + {mean_offset}").alias("cell_mean"),
            F.expr(
                f"sum(offset * offset * weight) - sum(offset * weight) * {mean_offset}"
            ).alias("squares"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.max("weight").alias("top_weight"),
        )
    )
