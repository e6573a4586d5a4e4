"""Mitigate lookup skew by joining hot keys separately from all other keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text, quote
from evenkeel.operators.columns import require_unused_column_name
from evenkeel.operators.frequency import keys_above_share
from evenkeel.operators.grouping import require_groupable
from evenkeel.operators.lookups import Lookup, TableProvider, apply_lookups
from evenkeel.sources.files import child_path
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.scratch import materialize

# This threshold allows at most 10,000 hot keys, few enough to inline in a query.
MIN_HOT_PERCENT = 0.01


def split_lookup_by_key(
    base: DataFrame,
    lookup: Lookup,
    tables: TableProvider,
    output: str,
    keep_columns: Sequence[str] | None = None,
    hot_percent: float = 1,
) -> DataFrame:
    """Return the same rows as a regular lookup, with a ``route`` column set to ``hot`` or ``rest``.

    Keys in at least ``hot_percent`` of the base rows are written with their counts to ``output/hot_keys``.
    Their rows are joined only to the dimension rows for those keys. That subset is usually small enough
    to broadcast, which avoids shuffling the hot rows regardless of the dimension's size.
    """
    require_groupable([lookup])
    require_unused_column_name(base, "route")
    if len(lookup.sources) > 1 or hot_percent < MIN_HOT_PERCENT:
        raise InputError(
            f"a split needs a single key column and a share of {MIN_HOT_PERCENT}% or more"
        )
    hot_key_counts_df = replace_table(
        keys_above_share(base, *lookup.sources, hot_percent),
        child_path(output, "hot_keys"),
    )
    hot_keys = [row.key_value for row in hot_key_counts_df.collect()]

    keep_columns = list(base.columns if keep_columns is None else keep_columns)
    is_hot_source = key_text(*lookup.sources).isin(hot_keys)
    routed_df = base.withColumn("route", F.when(is_hot_source, "hot").otherwise("rest"))
    dimension_df = lookup.matchable_rows(tables)

    def join_dimension(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return apply_lookups(
            df,
            [replace(lookup, where=None)],
            {lookup.table: lookup_df},
            [*keep_columns, "route"],
        )

    if not hot_keys or lookup.is_small(tables):
        joined_df = join_dimension(routed_df, dimension_df)
    else:
        is_hot_target = key_text(*lookup.targets).isin(hot_keys)
        hot_df = join_dimension(
            routed_df.filter(is_hot_source),
            materialize(dimension_df.filter(is_hot_target), "hot_dimension"),
        )
        joined_df = hot_df.unionByName(
            join_dimension(
                routed_df.filter(~is_hot_source), dimension_df.filter(~is_hot_target)
            )
        )
    return joined_df.select(
        *map(quote, [*keep_columns, *lookup.added_columns, "route"])
    )
