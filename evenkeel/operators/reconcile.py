"""Find row mismatches caused by joining a grouped table back on its composite key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import COMPOSITE_KEY, named, quote
from evenkeel.operators.grouping import (
    distinct_keys,
    require_groupable,
    with_composite_key,
)
from evenkeel.operators.joins import skew_aware_join, with_file_position
from evenkeel.operators.lookups import (
    Lookup,
    TableProvider,
    apply_lookups,
    source_columns,
    unique_names,
)
from evenkeel.sources.scratch import materialize


def diff_row_counts(
    first_df: DataFrame, second_df: DataFrame, count_columns: tuple[str, str]
) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with both counts."""
    tagged = first_df.withColumn("_is_first", F.lit(True)).unionByName(
        second_df.withColumn("_is_first", F.lit(False))
    )
    return (
        tagged.groupBy(*map(quote, first_df.columns))
        .agg(
            F.count_if("_is_first").alias(count_columns[0]),
            F.count_if(~F.col("_is_first")).alias(count_columns[1]),
        )
        .filter(named(count_columns[0]) != named(count_columns[1]))
    )


def find_composite_join_errors(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    keep: Sequence[str],
) -> DataFrame:
    """Return the rows whose counts differ between direct left lookups and a join back on the composite key.

    Both strategies give the same result for a base row unless its composite key collides with that of another key
    combination. The comparison is therefore limited to rows that share their ``keep`` values with a colliding row.
    """
    require_groupable(lookups)
    if any(lookup.how != "left" for lookup in lookups):
        raise InputError("only left lookups can be reconciled")
    join_keys = source_columns(lookups)
    df = with_composite_key(
        with_file_position(base, unique_names([*keep, *join_keys])), join_keys
    )
    combinations = materialize(
        with_composite_key(distinct_keys(base, join_keys), join_keys), "combinations"
    )
    colliding_keys = (
        combinations.groupBy(COMPOSITE_KEY).count().filter("count > 1").drop("count")
    )
    affected_values = (
        skew_aware_join(df, colliding_keys, [COMPOSITE_KEY])
        .select(*map(quote, keep))
        .distinct()
    )
    df = materialize(
        skew_aware_join(df, materialize(affected_values, "suspects"), keep),
        "suspect_rows",
    )

    outputs = [name for lookup in lookups for name in lookup.added_columns]
    composite_lookup = Lookup("keyed", COMPOSITE_KEY, COMPOSITE_KEY, outputs)
    enriched_keys = materialize(
        apply_lookups(combinations, lookups, tables, [COMPOSITE_KEY]), "keyed"
    )
    return diff_row_counts(
        apply_lookups(df, lookups, tables, keep),
        apply_lookups(df, [composite_lookup], {"keyed": enriched_keys}, keep),
        ("direct_rows", "grouped_rows"),
    )
