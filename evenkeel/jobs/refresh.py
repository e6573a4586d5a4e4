"""Refresh a stored enriched table after a dimension changes."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text, named, quote
from evenkeel.jobs.upsert import get_latest_records
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import semi_join_keys, anti_join_keys
from evenkeel.operators.lookups import Lookup, TableProvider, apply_lookups
from evenkeel.sources.catalog import filter_loads
from evenkeel.sources.scratch import materialize, tidy_scratch
from evenkeel.sources.versioned import VersionedTable, partition_labels


def get_latest_versions(
    dimension: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key of a versioned dimension with the ``columns`` of its latest row, ordered by ``order_by``."""
    require_columns(dimension, [key, *columns], "the dimension")
    latest = F.max_by(F.struct(*map(quote, columns)), F.struct(*map(quote, order_by)))
    return (
        dimension.groupBy(key_text(key).alias(key))
        .agg(latest.alias("_newest"))
        .select(named(key), "_newest.*")
    )


def refresh_lookup(
    table: VersionedTable, lookup: Lookup, tables: TableProvider
) -> DataFrame:
    """Refresh the existing output columns of a left lookup in a stored table and return the changed rows.

    Returned rows keep their old values, with each updated output in ``new_<output>``. The dimension must
    have at most one matchable row per key. Changes are detected on the table's distinct keys and values,
    so full rows are joined only to changed keys and only affected partitions are rewritten. Nothing is
    written if there are no changes. For other lookups, use ``rebuild_changed_keys``, which needs the base table.
    """
    if lookup.how != "left" or lookup.matched_as:
        raise InputError("only the outputs of a left lookup can be refreshed in place")
    stored_df = table.read()
    outputs = list(lookup.selected)
    require_columns(stored_df, outputs, "the stored table")
    if (
        not lookup.matchable_rows(tables)
        .groupBy(*map(lookup.key, lookup.targets))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise InputError(f"{lookup.table} has several matchable rows for one key")

    new_lookup = replace(
        lookup,
        outputs={f"new_{name}": column for name, column in lookup.selected.items()},
    )
    is_changed = ~F.struct(*map(quote, outputs)).eqNullSafe(
        F.struct(*map(quote, new_lookup.selected))
    )
    join_keys = [lookup.key(source).alias(source) for source in lookup.sources]
    old_values_df = stored_df.select(*join_keys, *map(quote, outputs)).distinct()
    new_values_df = (
        apply_lookups(old_values_df, [new_lookup], tables)
        .filter(is_changed)
        .drop(*outputs)
        .distinct()
    )

    patch = replace(
        new_lookup,
        target=lookup.source,
        outputs=list(new_lookup.selected),
        where=None,
        matched_as="_is_new",
    )
    patch_tables = {lookup.table: materialize(new_values_df, "changed_keys")}
    changed_df = apply_lookups(
        stored_df, [replace(patch, how="inner", matched_as=None)], patch_tables
    ).filter(is_changed)
    changed_df = materialize(changed_df, "changed_rows")
    if affected_partitions := partition_labels(changed_df, table.partition_column):
        updates = {
            name: F.when(F.col("_is_new"), named(f"new_{name}")).otherwise(named(name))
            for name in outputs
        }
        updated_df = apply_lookups(
            table.read(affected_partitions), [patch], patch_tables
        ).withColumns(updates)
        table.replace_partitions(updated_df.select(*map(quote, stored_df.columns)))
    return changed_df


@tidy_scratch()
def rebuild_changed_keys(
    table: VersionedTable,
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    dimension: str,
) -> int:
    """Apply dimension changes to a table built by ``merge_new_loads`` and return the number of changed keys.

    A change may add, drop or fan out rows, or restore a row from an earlier load, so all potentially affected keys
    are enriched and merged again from the base table. Only partitions whose contents change are rewritten.
    """
    changed_lookups = [
        lookup for lookup in lookups if lookup.table == dimension.lower()
    ]
    if not changed_lookups:
        raise InputError(f"the table doesn't look up {dimension}")
    stored_df = table.read()
    metadata = table.notes()
    load_column = table.partition_column
    if "loads" not in metadata:
        raise InputError(
            "the table has no record of its loads; merge into it once before refreshing it"
        )
    key, base = metadata["key"], filter_loads(base, load_column, metadata["loads"])

    stale_keys_df = reduce(
        DataFrame.union,
        [
            _find_stale_keys(stored_df, base, lookup, tables, key)
            for lookup in changed_lookups
        ],
    )
    stale_keys_df = materialize(stale_keys_df.distinct(), "suspect_keys")
    enriched_df = materialize(
        apply_lookups(semi_join_keys(base, stale_keys_df), lookups, tables),
        "widened_rows",
    )
    rebuilt_df = materialize(
        get_latest_records(enriched_df, key, load_column), "rebuilt_rows"
    )
    diff_df = _symmetric_difference(
        semi_join_keys(stored_df, stale_keys_df), rebuilt_df
    ).select(named(key), named(load_column))
    diff_df = materialize(diff_df, "differing_rows")
    if affected_partitions := partition_labels(diff_df, load_column):
        merged_df = anti_join_keys(
            table.read(affected_partitions), stale_keys_df
        ).unionByName(filter_loads(rebuilt_df, load_column, affected_partitions))
        table.replace_partitions(merged_df, affected_partitions)
    return diff_df.select(named(key)).distinct().count()


def _find_stale_keys(
    stored_df: DataFrame,
    base: DataFrame,
    lookup: Lookup,
    tables: TableProvider,
    key: str,
) -> DataFrame:
    """Return the ``key`` of each base row whose join key has stored outputs that differ from the current lookup."""
    join_keys = [lookup.key(source).alias(source) for source in lookup.sources]
    join_keys_df = materialize(base.select(*join_keys).distinct(), "source_values")
    old_values_df = stored_df.select(*join_keys, *map(quote, lookup.added_columns))
    stale_df = _symmetric_difference(
        old_values_df, apply_lookups(join_keys_df, [lookup], tables)
    ).select(*map(quote, lookup.sources))
    stale_df = stale_df.toDF(*(f"_source_{i}" for i in range(len(join_keys))))
    base_keys_df = base.select(named(key), *join_keys).toDF(key, *stale_df.columns)
    return semi_join_keys(
        base_keys_df, materialize(stale_df.distinct(), "outdated_values")
    ).select(named(key))


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    union_df = left_df.withColumn("_side", F.lit(1)).unionByName(
        right_df.withColumn("_side", F.lit(2))
    )
    membership_df = union_df.groupBy(*map(quote, left_df.columns)).agg(
        F.bit_or("_side").alias("_side")
    )
    return membership_df.filter("_side < 3").drop("_side")
