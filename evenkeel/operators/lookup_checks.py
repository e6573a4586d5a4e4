"""Lookup diagnostics: match rates, unmatched keys and fan-out, computed from key counts instead of joined rows.

Dimensions are first aggregated to one row per key, so keys duplicated on both sides cost no
more than any other key.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import MISSING, key_text, named, quote, spelling
from evenkeel.operators.columns import (
    column_name,
    column_numbers,
    require_columns,
    stack_columns,
    total,
)
from evenkeel.operators.grouping import require_groupable
from evenkeel.operators.joins import (
    skew_aware_join,
    get_broadcast_threshold,
    estimated_bytes,
    mark_candidates,
    prefilter,
    with_file_position,
)
from evenkeel.operators.lookups import (
    Lookup,
    TableProvider,
    apply_lookups,
    source_columns,
)
from evenkeel.operators.sizing import row_bytes
from evenkeel.plans.stages import groupable
from evenkeel.sources.scratch import materialize

# In this module, ``column_no`` is a lookup's index in ``lookups``.
_KEY_COLUMNS = ["column_no", "key_value"]


def _stack_base_keys(
    base: DataFrame, lookups: Sequence[Lookup], extra_columns: Sequence[str] = ()
) -> DataFrame:
    require_columns(base, source_columns(lookups), "the base")
    for lookup in lookups:
        if len(lookup.sources) > 1 or lookup.null_safe:
            raise InputError(
                f"the lookup in {lookup.table} is compound or null-safe; it can't be checked"
            )
    return stack_columns(
        base,
        [key_text(*lookup.sources) for lookup in lookups],
        "key_value",
        extra_columns,
    )


def _stack_dimension_keys(
    lookups: Sequence[Lookup], tables: TableProvider
) -> DataFrame:
    """Return one row per lookup and dimension row, with its key, filter result (``passes``) and size (``bytes``)."""
    dimension_keys = [
        lookup.dimension(tables).select(
            F.lit(index).alias("column_no"),
            key_text(*lookup.targets).alias("key_value"),
            lookup.passes().alias("passes"),
            row_bytes([key_text(*lookup.targets), *lookup.selected.values()]).alias(
                "bytes"
            ),
        )
        for index, lookup in enumerate(lookups)
    ]
    return reduce(DataFrame.union, dimension_keys)


def _source_name(lookups: Sequence[Lookup]) -> Column:
    return column_name([lookup.sources[0] for lookup in lookups])


def _table_name(lookups: Sequence[Lookup]) -> Column:
    return column_name([lookup.table for lookup in lookups]).alias("join_table")


def compute_match_rates(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the match rate and the matched, fanned-out and sentinel-matched row counts per lookup and ``by`` group.

    Each lookup is evaluated independently, regardless of join type. ``lookup_no`` is its zero-based index.
    """
    base_counts = (
        _stack_base_keys(base, lookups, by)
        .groupBy(*map(quote, by), *_KEY_COLUMNS)
        .count()
    )
    dim_counts = (
        _stack_dimension_keys(lookups, tables)
        .filter("passes")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.count("*").alias("partners"))
    )
    row_count = F.col("count")
    is_matched = F.isnotnull("partners")
    matched_rows = total(F.when(is_matched, row_count))
    return (
        base_counts.join(dim_counts, _KEY_COLUMNS, "left")
        .groupBy(
            F.col("column_no").alias("lookup_no"),
            *map(quote, by),
            _table_name(lookups),
        )
        .agg(
            F.sum(row_count).alias("base_rows"),
            matched_rows.alias("matched_rows"),
            total(F.when(F.col("partners") > 1, row_count)).alias("multiplied_rows"),
            total(
                F.when(is_matched & (F.col("key_value") == MISSING), row_count)
            ).alias("sentinel_rows"),
            total(row_count * F.col("partners")).alias("joined_rows"),
            (matched_rows / F.sum(row_count)).alias("match_rate"),
        )
    )


def predict_row_counts(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact output row count of a chain of left and inner lookups without producing the joined rows.

    For each ``by`` group, return ``base_rows`` (input rows), ``dropped_rows`` (input rows with no output),
    ``wide_rows`` (output rows) and ``max_copies`` (the maximum fan-out of a base row).

    Most keys produce exactly one row. The exceptions are found first and the remaining keys are masked before
    grouping, so partial aggregation collapses nearly all base rows before the shuffle, regardless of dimension size.
    """
    require_groupable(lookups)
    df = base
    masked_keys = []
    fanout_lookups = []
    fanout_tables = {}
    for index, lookup in enumerate(lookups):
        name, keys = f"_copies_{index}", tuple(
            f"_key_{index}_{key_index}" for key_index in range(len(lookup.sources))
        )
        fanout_tables[name] = materialize(
            _keys_without_single_match(base, lookup, tables).toDF(*keys, name),
            "exceptional_keys",
        )
        df = df.withColumns(dict(zip(keys, map(key_text, lookup.sources))))
        df = mark_candidates(
            df, fanout_tables[name].drop(name), f"_is_candidate_{index}"
        )
        masked_keys += [
            F.when(F.col(f"_is_candidate_{index}"), F.col(key)).alias(key)
            for key in keys
        ]
        fanout_lookups.append(Lookup(name, keys, keys, [name], null_safe=True))
    key_counts = materialize(
        df.groupBy(*map(quote, by), *masked_keys).agg(F.count("*").alias("_rows")),
        "key_counts",
    )
    fanout = math.prod(
        (F.coalesce(name, F.lit(1)) for name in fanout_tables),
        start=F.lit(1).cast("long"),
    )
    return (
        apply_lookups(key_counts, fanout_lookups, fanout_tables, [*by, "_rows"])
        .groupBy(*map(quote, by))
        .agg(
            total("_rows").alias("base_rows"),
            total(F.when(fanout == 0, F.col("_rows"))).alias("dropped_rows"),
            total(fanout * F.col("_rows")).alias("wide_rows"),
            F.max(fanout).alias("max_copies"),
        )
    )


def _keys_without_single_match(
    base: DataFrame, lookup: Lookup, tables: TableProvider
) -> DataFrame:
    """Return the keys for which a lookup produces zero or multiple rows, with that count as the last column."""
    keys = [f"key_{index}" for index in range(len(lookup.sources))]
    key_occurrences = lookup.matchable_rows(tables).select(
        *map(key_text, lookup.targets), F.lit(1)
    )
    if lookup.how == "inner":
        key_occurrences = key_occurrences.union(
            base.select(*map(key_text, lookup.sources), F.lit(0))
        )
    return (
        key_occurrences.toDF(*keys, "partners")
        .groupBy(*keys)
        .agg(F.sum("partners").alias("copies"))
        .filter("copies != 1")
    )


def advise_routes(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    hot_percent: float = 1,
) -> DataFrame:
    """Profile both sides of each lookup and recommend the cheapest join strategy as ``route``.

    The skew flag only considers the base, but the benefit of grouping also depends on the dimension:

    - ``broadcast``: the matchable dimension rows are small enough for a build to broadcast, so skew is harmless.
    - ``grouped``: the subset used by the base can be broadcast, and a build can group the lookup to avoid the shuffle.
    - ``split``: the base must be shuffled, and a key with at least ``hot_percent`` of its rows needs separate handling.
    - ``shuffle``: a regular shuffle join is sufficient.

    Reported sizes measure the key and output columns as strings. Broadcast eligibility is determined as in a
    build, using Spark's size estimate and the session's broadcast threshold.
    """
    base_counts = _stack_base_keys(base, lookups).select(
        *_KEY_COLUMNS, F.lit(1).alias("base_rows")
    )
    dimension_sizes = (
        _stack_dimension_keys(lookups, tables)
        .filter("passes")
        .select(*_KEY_COLUMNS, "bytes")
    )
    key_stats = (
        base_counts.unionByName(dimension_sizes, allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("base_rows").alias("base_rows"), F.sum("bytes").alias("bytes"))
    )
    lookup_stats = (
        key_stats.unionByName(
            column_numbers(base.sparkSession, len(lookups)), allowMissingColumns=True
        )
        .groupBy("column_no")
        .agg(
            total("base_rows").alias("base_rows"),
            F.count("base_rows").alias("base_keys"),
            (F.max("base_rows") / F.sum("base_rows")).alias("top_share"),
            total("bytes").alias("dimension_bytes"),
            total(F.when(F.isnotnull("base_rows"), F.col("bytes"))).alias("used_bytes"),
        )
    )
    size_estimates = [
        float(estimated_bytes(lookup.matchable_rows(tables))) for lookup in lookups
    ]
    size_estimate = F.get(F.lit(size_estimates), F.col("column_no"))
    threshold = get_broadcast_threshold(base.sparkSession)
    is_groupable = F.col("column_no") < len(groupable(lookups))
    route = (
        F.when(size_estimate <= threshold, "broadcast")
        .when(
            is_groupable
            & (
                size_estimate * F.try_divide("used_bytes", "dimension_bytes")
                <= threshold
            ),
            "grouped",
        )
        .when(F.col("top_share") >= hot_percent / 100, "split")
        .otherwise("shuffle")
    )
    lookup_no = F.col("column_no").alias("lookup_no")
    return lookup_stats.select(
        lookup_no, _table_name(lookups), *lookup_stats.columns[1:], route.alias("route")
    )


def find_unmatched_keys(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    partition_column: str,
) -> DataFrame:
    """Return each lookup's unmatched base keys with their row count, earliest partition and ``cause``.

    The cause is ``filtered`` if all dimension rows with the key fail the filter, ``spelling`` if a
    dimension key differs only in case or padding, and ``absent`` otherwise.
    """
    # Spark uses a sort-based aggregate for min() on strings, so defer it until only unmatched keys remain.
    base_counts = (
        _stack_base_keys(base, lookups, [partition_column])
        .groupBy(*_KEY_COLUMNS, named(partition_column))
        .count()
    )
    dimension = _stack_dimension_keys(lookups, tables)
    dim_counts = dimension.groupBy(*_KEY_COLUMNS).agg(
        F.count_if("passes").alias("partners")
    )
    normalized_keys = dimension.select(
        "column_no",
        spelling("key_value").alias("spelling"),
        F.lit(True).alias("is_spelled"),
    )
    cause = (
        F.when(F.isnotnull("partners"), "filtered")
        .when(F.col("is_spelled"), "spelling")
        .otherwise("absent")
    )
    return (
        base_counts.join(dim_counts, _KEY_COLUMNS, "left")
        .filter(F.coalesce("partners", F.lit(0)) == 0)
        .groupBy(*_KEY_COLUMNS, "partners")
        .agg(
            F.sum("count").alias("row_count"),
            F.min(named(partition_column)).alias("first_load"),
        )
        .withColumn("spelling", spelling("key_value"))
        .join(normalized_keys.distinct(), ["column_no", "spelling"], "left")
        .select(
            F.col("column_no").alias("lookup_no"),
            _source_name(lookups),
            "key_value",
            "row_count",
            "first_load",
            cause.alias("cause"),
        )
    )


def find_unmatched_rows(
    base: DataFrame, lookups: Sequence[Lookup], unmatched_keys: DataFrame
) -> DataFrame:
    """Return the base rows for a materialized ``find_unmatched_keys`` result, once per lookup they fail to match.

    Matched rows are prefiltered during the scan, so few of them are shuffled even with many unmatched keys.
    """
    causes = unmatched_keys.select(
        F.col("lookup_no").alias("column_no"), "key_value", "cause"
    )
    base_with_position = with_file_position(base, base.columns)
    candidates = prefilter(
        _stack_base_keys(base_with_position, lookups, base_with_position.columns),
        causes.select(*_KEY_COLUMNS),
    )
    return skew_aware_join(candidates, causes, _KEY_COLUMNS).select(
        *map(quote, base.columns), _source_name(lookups), "cause"
    )


def find_duplicate_keys(
    base: DataFrame, lookups: Sequence[Lookup], tables: TableProvider
) -> DataFrame:
    """Return duplicate keys among the matchable dimension rows, with the number of extra rows each would produce.

    ``distinct_rows`` distinguishes exact duplicates, which are safe to deduplicate, from conflicting rows.
    """
    base_counts = _stack_base_keys(base, lookups).groupBy(*_KEY_COLUMNS).count()

    def count_identical_rows(index: int, lookup: Lookup) -> DataFrame:
        dimension = lookup.dimension(tables).filter(lookup.passes())
        row_counts = dimension.groupBy(*map(quote, dimension.columns)).agg(
            F.count("*").alias("_copies")
        )
        return row_counts.select(
            F.lit(index).alias("column_no"),
            key_text(*lookup.targets).alias("key_value"),
            "_copies",
        )

    duplicate_keys = (
        reduce(
            DataFrame.union,
            [
                count_identical_rows(index, lookup)
                for index, lookup in enumerate(lookups)
            ],
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("_copies").alias("dim_rows"), F.count("*").alias("distinct_rows"))
        .filter(F.col("dim_rows") > 1)
    )
    base_rows = F.coalesce("count", F.lit(0))
    return duplicate_keys.join(base_counts, _KEY_COLUMNS, "left").select(
        _table_name(lookups),
        "key_value",
        "dim_rows",
        "distinct_rows",
        base_rows.alias("base_rows"),
        (base_rows * (F.col("dim_rows") - 1)).alias("extra_rows"),
    )
