"""Upsert loads into a stored table, with later loads superseding earlier ones for the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import named
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import skew_aware_join, anti_join_keys
from evenkeel.operators.lookups import Lookup, TableProvider, apply_lookups
from evenkeel.sources.catalog import filter_loads
from evenkeel.sources.scratch import materialize, tidy_scratch
from evenkeel.sources.versioned import VersionedTable, partition_labels


@tidy_scratch()
def merge_new_loads(
    table: VersionedTable,
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    key: str,
) -> list[str]:
    """Enrich and upsert base loads that are new, late-arriving or have a changed row count, and return their names.

    The table's notes record its ``key`` and its merged ``loads``, with the base row count of each load.
    """
    load_expr = named(table.partition_column)
    row_counts = dict(
        base.groupBy(load_expr)
        .count()
        .select(load_expr.cast("string"), "count")
        .collect()
    )
    if None in row_counts:
        raise InputError(
            f"the base has rows without a {table.partition_column}, which belong to no load"
        )
    merged_counts = table.notes().get("loads", {})
    pending_loads = sorted(
        load
        for load, row_count in row_counts.items()
        if merged_counts.get(load) != row_count
    )
    if pending_loads or not merged_counts:
        merge_loads(
            table,
            apply_lookups(
                filter_loads(base, table.partition_column, pending_loads),
                lookups,
                tables,
            ),
            key,
        )
        table.add_notes(key=key, loads=merged_counts | row_counts)
    return pending_loads


def get_latest_records(rows: DataFrame, key: str, load_column: str) -> DataFrame:
    """Return the distinct rows from each key's latest load."""
    return _drop_superseded_rows(
        rows,
        _find_conflicting_keys(rows, rows.limit(0), key, load_column),
        key,
        load_column,
    )


@tidy_scratch()
def merge_loads(table: VersionedTable, rows: DataFrame, key: str) -> None:
    """Upsert complete loads, keeping only the distinct rows from each key's latest load.

    The table's partition column identifies and orders the loads, which may be replayed or arrive out of order.
    Conflict detection scans only the key and load columns of existing rows. Only partitions that gain or lose
    rows are rewritten, and they are replaced in one atomic update.
    """
    load_column = table.partition_column
    require_columns(rows, [key, load_column], "the load")
    if not table.exists():
        table.replace_partitions(get_latest_records(rows, key, load_column))
        return

    conflicts_df = _find_conflicting_keys(
        rows, _filter_to_key_range(table.read(), rows, key), key, load_column
    )
    upserts_df = materialize(
        _drop_superseded_rows(rows, conflicts_df, key, load_column), "accepted_rows"
    )
    superseded_df = conflicts_df.filter("_arriving >= _standing")
    if affected_partitions := partition_labels(
        upserts_df.select(named(load_column)).union(superseded_df.select("_standing")),
        load_column,
    ):
        unchanged_df = anti_join_keys(
            table.read(affected_partitions), superseded_df.select(named(key))
        )
        table.replace_partitions(
            unchanged_df.unionByName(upserts_df), affected_partitions
        )


def _filter_to_key_range(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Keep existing rows whose key is null or in the incoming range. With increasing keys, this skips most old files."""
    min_key, max_key = incoming_df.agg(F.min(named(key)), F.max(named(key))).first()
    return existing_df.filter(
        named(key).between(min_key, max_key) | named(key).isNull()
    )


def _drop_superseded_rows(
    incoming_df: DataFrame, conflicts_df: DataFrame, key: str, load_column: str
) -> DataFrame:
    """Deduplicate incoming rows and drop those superseded by a later load, whether incoming or existing."""
    is_latest = F.isnull("_arriving") | (
        named(load_column) == F.greatest("_arriving", "_standing")
    )
    joined_df = skew_aware_join(
        incoming_df.distinct(), conflicts_df, [key], "left", left_like=incoming_df
    )
    return joined_df.filter(is_latest).drop("_arriving", "_standing")


def _find_conflicting_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, load_column: str
) -> DataFrame:
    """Return incoming keys that already exist or appear in multiple loads, with their latest load on each side.

    Most keys have no conflict, so the result is much smaller than the loads and can often be broadcast.
    """
    key_loads_df = incoming_df.select(
        named(key), named(load_column).alias("_arriving")
    ).unionByName(
        existing_df.select(named(key), named(load_column).alias("_standing")),
        allowMissingColumns=True,
    )
    conflicts_df = (
        key_loads_df.groupBy(named(key))
        .agg(
            F.max("_arriving").alias("_arriving"),
            F.max("_standing").alias("_standing"),
            F.min("_arriving").alias("_earliest"),
        )
        .filter(
            "_earliest < _arriving OR (_arriving IS NOT NULL AND _standing IS NOT NULL)"
        )
    )
    return materialize(conflicts_df.drop("_earliest"), "contested_keys")
