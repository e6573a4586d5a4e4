"""Profile columns and flag data skew.

Distinct keys have uniformly distributed hash codes, so asymmetric quartiles mean that a few keys
account for many rows. The flag is a cheap heuristic: it misses a hot key whose hash is near the median
and fires on any column with very low cardinality. ``evenkeel.operators.flag_quality`` measures these errors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from evenkeel.errors import InputError
from evenkeel.functions.keys import hash_code, named, quote
from evenkeel.functions.skew import (
    QUARTILES,
    SKEW_THRESHOLD,
    is_skewed,
    quartile_skewness,
)
from evenkeel.functions.text import finite_or_null, parse_number
from evenkeel.operators import summaries
from evenkeel.operators.columns import (
    column_name,
    column_numbers,
    require_columns,
    stack_columns,
    with_group_columns,
)
from evenkeel.operators.encoding import rank_dictionary
from evenkeel.operators.ordering import describe_weighted, with_positions
from evenkeel.operators.sizing import (
    SAMPLE_RATIO,
    SAMPLE_SEED,
    sample_rows,
    sampled_bytes,
    size_estimate_columns,
)
from evenkeel.sources.scratch import materialize

FIVE_NUMBER_COLUMNS = ("min", *QUARTILES, "max")
STATISTIC_COLUMNS = ("n", "null_count", "mean", "stddev", *FIVE_NUMBER_COLUMNS)
FLAG_COLUMNS = ("iqr_skewness", "is_skewed")

# Hash codes fall into 513 ordered blocks of at most 2^22 distinct codes each.
CODE_BLOCK_BITS = 22


def with_skew_flags(
    statistics: DataFrame, threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Add ``iqr_skewness`` and ``is_skewed`` to rows that have quartiles and a maximum."""
    return statistics.withColumns(
        {"iqr_skewness": quartile_skewness(), "is_skewed": is_skewed(threshold)}
    )


def as_profile(
    statistics: DataFrame, by: Sequence[str] = (), threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Select the statistics in profile column order and add the skew flags."""
    return with_skew_flags(
        statistics.select(*map(quote, by), "column_name", *STATISTIC_COLUMNS), threshold
    )


def skewed_columns(profile: DataFrame) -> list[str]:
    """Return the sorted names of the skewed columns in a single slice's profile (one row per column)."""
    return sorted(
        name for (name,) in profile.filter("is_skewed").select("column_name").collect()
    )


def with_code_blocks(values: DataFrame) -> DataFrame:
    """Add the ``block`` and ``origin`` required by ``describe_weighted`` to rows whose ``value`` is a hash code."""
    block = F.shiftright("value", CODE_BLOCK_BITS)
    return values.withColumns(
        {"block": block.cast("int"), "origin": F.shiftleft(block, CODE_BLOCK_BITS)}
    )


def describe_columns(
    values: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``describe_weighted`` on stacked columns. Without ``by``, even a column with no values gets a row."""
    expected_groups = None if by else column_numbers(values.sparkSession, len(columns))
    return describe_weighted(values, [*by, "column_no"], expected_groups).withColumn(
        "column_name", column_name(columns)
    )


def profile_keys(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    quartiles: str = "exact",
    threshold: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Profile the hash codes of key columns of any type, returning one row per ``by`` group and column.

    ``exact`` quartiles scan the columns twice and produce deterministic flags. ``sketch``
    quartiles scan them once and have a rank error within 0.1%.
    """
    require_columns(df, columns)
    input_df, group_aliases = with_group_columns(df, by)
    if quartiles == "exact":
        statistics = describe_columns(
            _stacked_codes(input_df, columns, [*group_aliases]),
            columns,
            [*group_aliases],
        )
    elif quartiles == "sketch":
        statistics = summaries.finalize_statistics(
            summaries.summarize(input_df, columns, [*group_aliases])
        )
    else:
        raise InputError(f"quartiles must be 'exact' or 'sketch', not {quartiles!r}")
    return as_profile(statistics, [*group_aliases], threshold).withColumnsRenamed(
        group_aliases
    )


def profile_keys_and_size(
    df: DataFrame,
    columns: Sequence[str],
    ratio: float = SAMPLE_RATIO,
    threshold: float = SKEW_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Compute exact ``profile_keys`` and ``estimate_size`` results together, with no extra scan for the size.

    Sampled row sizes are aggregated as an additional column. One row per column is collected to the driver.
    """
    require_columns(df, columns)
    is_size = F.col("column_no") == len(columns)
    values = _stacked_codes(
        df.withColumn("_bytes", sampled_bytes(columns, ratio)),
        columns,
        [],
        F.col("_bytes"),
    )
    statistics = describe_columns(
        values.filter(~is_size | F.isnotnull("_code")), [*columns, "_bytes"]
    )
    statistics = df.sparkSession.createDataFrame(
        statistics.toArrow(), statistics.schema
    )
    size = statistics.filter(is_size).select(
        *size_estimate_columns(F.col("n"), F.expr("coalesce(n * mean, 0)"), ratio)
    )
    return as_profile(statistics.filter(~is_size), threshold=threshold), size


def _stacked_codes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], *extra_values: Column
) -> DataFrame:
    """Unpivot the key hash codes, followed by any ``extra_values``, into the ``describe_weighted`` input format."""
    value_exprs = [
        *(F.when(named(column).isNotNull(), hash_code(column)) for column in columns),
        *extra_values,
    ]
    values = stack_columns(df, value_exprs, "_code", by).withColumns(
        {
            "value": F.coalesce("_code", hash_code(F.lit(None))),
            "weight": F.lit(1),
            "nulls": F.isnull("_code").cast("int"),
        }
    )
    return with_code_blocks(values)


def profile_key_ranks(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Profile the dense ranks of key columns using only their distinct values and counts."""
    values = rank_dictionary(df, columns).select(
        "column_no",
        "block",
        F.col("first_position").alias("origin"),
        F.col("position").alias("value"),
        F.col("row_count").alias("weight"),
        F.when(F.isnull("key_value"), F.col("row_count")).alias("nulls"),
    )
    return as_profile(describe_columns(values, columns), threshold=threshold)


def profile_measures(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Profile the values of numeric columns, including numbers stored as strings.

    Nulls, unparseable strings, NaN and infinities are excluded from ``n`` and counted in ``missing_count``.
    """
    require_columns(df, columns)
    numeric_exprs = [
        (
            parse_number(field.name)
            if isinstance(field.dataType, StringType)
            else finite_or_null(field.name)
        )
        for field in df.select(*map(quote, columns)).schema
    ]
    counts = (
        stack_columns(df, numeric_exprs, "value").groupBy("column_no", "value").count()
    )
    values = with_positions(counts, "column_no", "value").withColumns(
        {
            "origin": F.col("first_value"),
            "weight": F.when(F.isnotnull("value"), F.col("count")),
            "nulls": F.when(F.isnull("value"), F.col("count")),
        }
    )
    profile = as_profile(describe_columns(values, columns), threshold=threshold)
    return profile.withColumnRenamed("null_count", "missing_count")


def profile_sample(
    df: DataFrame,
    columns: Sequence[str],
    ratio: float = SAMPLE_RATIO,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Run a quick skew check on key columns using a sample's exact quartiles. Scans the source only once."""
    profile = profile_keys(
        materialize(sample_rows(df, columns, ratio, seed), "sample"), columns
    )
    return profile.select(
        "column_name", F.col("n").alias("sample_rows"), *QUARTILES, "max", *FLAG_COLUMNS
    )


def with_flag_changes(history: DataFrame, partition_column: str) -> DataFrame:
    """Add ``flag_changed``: whether the skew flag differs from the previous partition's (null for the first)."""
    previous_flag = F.lag("is_skewed").over(
        Window.partitionBy("column_name").orderBy(named(partition_column))
    )
    return history.withColumn("flag_changed", F.col("is_skewed") != previous_flag)
