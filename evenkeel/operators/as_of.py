"""As-of (point-in-time) lookups of the dimension version in effect on each base row's date."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import named
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import with_file_position
from evenkeel.operators.lookups import (
    Lookup,
    TableProvider,
    apply_lookups,
    unique_names,
)
from evenkeel.sources.scratch import materialize


def lookup_as_of(
    base: DataFrame,
    lookup: Lookup,
    tables: TableProvider,
    *,
    time_column: str,
    valid_from: str,
    version: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a left or inner lookup, matching each row to its key's latest version effective on or before its date.

    If several versions start on the same date, the highest ``version`` wins, so the join never fans out. Rows with
    a null ``time_column`` and versions with a null ``valid_from`` never match.

    The version is resolved once per distinct key and date by sorting those dates together with the key's versions.
    The number of calendar days bounds that sort, and the result is equi-joined back to the base, so rows are never
    joined to every version of a hot key.
    """
    if lookup.keeps_dimension:
        raise InputError("only a left or inner lookup can be made as of a day")
    dimension = lookup.dimension(tables).filter(lookup.passes())
    require_columns(base, unique_names([*lookup.sources, time_column]), "the base")
    require_columns(dimension, [valid_from, version], lookup.table)
    join_keys = [f"_source_{position}" for position in range(len(lookup.sources))]
    aliases = {
        name: f"_value_{position}" for position, name in enumerate(lookup.selected)
    }

    payload = F.struct(
        F.lit(True),
        *(named(lookup.selected[name]).alias(alias) for name, alias in aliases.items()),
    )
    versions = (
        dimension.groupBy(
            *map(lookup.key, lookup.targets), F.to_date(named(valid_from))
        )
        .agg(F.max_by(payload, F.struct(named(version))))
        .toDF(*join_keys, "_day", "_version")
    )
    base_with_date = with_file_position(base, base.columns).withColumn(
        "_day", F.to_date(named(time_column))
    )
    lookup_dates = (
        base_with_date.select(*map(lookup.key, lookup.sources), "_day")
        .toDF(*join_keys, "_day")
        .distinct()
    )
    fill_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_day", "_is_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions = (
        versions.unionByName(lookup_dates, allowMissingColumns=True)
        .filter(F.isnotnull("_day"))
        .withColumn("_is_asked", F.isnull("_version"))
        .withColumn("_version", F.last("_version", ignorenulls=True).over(fill_window))
        .filter("_is_asked AND _version IS NOT NULL")
        .select(
            *join_keys, "_day", *(f"_version.{alias}" for alias in aliases.values())
        )
    )
    equi_lookup = replace(
        lookup,
        source=(*lookup.sources, "_day"),
        target=(*join_keys, "_day"),
        outputs=aliases,
        where=None,
    )
    resolved_tables = {
        lookup.table: materialize(effective_versions, "versions_in_force")
    }
    return apply_lookups(
        base_with_date,
        [equi_lookup],
        resolved_tables,
        base.columns if keep is None else keep,
    )
