"""Lookup joins that enrich a base table with columns from dimension tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text, named, quote
from evenkeel.functions.text import parse_condition
from evenkeel.operators.columns import require_columns
from evenkeel.operators.common_keys import split_join_on_common_keys
from evenkeel.operators.joins import (
    JOIN_TYPES,
    skew_aware_join,
    equi_join,
    fits_broadcast,
    sample_for_heavy_keys,
    with_file_position,
)
from evenkeel.sources.scratch import materialize

# A right or full lookup against a small dimension reads its input twice. Materialize the intermediate
# result after this many such lookups so that the query plan doesn't grow exponentially.
OUTER_LOOKUPS_PER_PLAN = 2
# The join type that has the same effect on base rows as a right or full lookup.
_BASE_SIDE_JOIN_TYPES = {"right": "inner", "full": "left"}


class TableProvider(Protocol):
    """Provides tables by name, such as a dict of DataFrames or a catalog ``Database``."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Lookup:
    """A join from the base column ``source`` to the column ``target`` of ``table``.

    Keys are compared as exact strings. A base row with multiple matches produces one row per match.

    Attributes:
        source, target: one column each, or two tuples of columns for a compound key.
        outputs: the dimension columns to add, or a mapping from output names to dimension columns.
        how: ``left``, ``inner``, ``right`` or ``full``.
        where: an SQL predicate on the dimension. Rows that fail it never match, but right and
            full lookups preserve them.
        null_safe: if true, null matches only null. Otherwise it is replaced by the ``MISSING`` sentinel.
        matched_as: the name of an extra boolean column indicating whether a dimension row is present.
        common_apart: in a chain with several large dimensions, exclude rows with the most frequent keys from this
            lookup's shuffle. This reads the lookup's input twice, so it only applies to the first large lookup.
    """

    table: str
    source: str | tuple[str, ...]
    target: str | tuple[str, ...]
    outputs: Sequence[str] | Mapping[str, str] = ()
    how: str = "left"
    where: str | None = None
    null_safe: bool = False
    matched_as: str | None = None
    common_apart: bool = False

    def __post_init__(self):
        if self.how not in JOIN_TYPES:
            raise InputError(f"unknown join type {self.how!r} for {self.table}")
        if len(self.sources) != len(self.targets):
            raise InputError(f"the keys of the lookup in {self.table} differ in length")
        if isinstance(self.outputs, str):
            raise InputError(
                f"the outputs of the lookup in {self.table} must be a list or a mapping"
            )

    @property
    def sources(self) -> tuple[str, ...]:
        """The join key columns of the base table."""
        return (self.source,) if isinstance(self.source, str) else self.source

    @property
    def targets(self) -> tuple[str, ...]:
        """The join key columns of the dimension table."""
        return (self.target,) if isinstance(self.target, str) else self.target

    @property
    def selected(self) -> dict[str, str]:
        """A mapping from output names to dimension columns."""
        if isinstance(self.outputs, Mapping):
            return dict(self.outputs)
        return {column: column for column in self.outputs}

    @property
    def added_columns(self) -> list[str]:
        """The names of all columns that the lookup adds."""
        return [*self.selected, *filter(None, [self.matched_as])]

    @property
    def keeps_dimension(self) -> bool:
        """Whether the join preserves unmatched dimension rows."""
        return self.how in ("right", "full")

    def key(self, column: str) -> Column:
        """Return the string join key expression for a base or dimension column."""
        return named(column).cast("string") if self.null_safe else key_text(column)

    def passes(self) -> Column:
        """Return the filter predicate to evaluate against ``dimension``."""
        return parse_condition(self.where) if self.where else F.lit(True)

    def dimension(self, tables: TableProvider) -> DataFrame:
        """Return the dimension, aliased to its table name so that the filter can use qualified columns."""
        df = tables[self.table]
        require_columns(df, self._used_columns, self.table)
        return df.alias(self.table)

    def matchable_rows(self, tables: TableProvider) -> DataFrame:
        """Return the key and output columns of the dimension rows that pass the filter."""
        return (
            self.dimension(tables)
            .filter(self.passes())
            .select(*map(quote, self._used_columns))
        )

    def is_small(self, tables: TableProvider) -> bool:
        """Return whether the matchable rows can be broadcast to avoid a shuffle."""
        return fits_broadcast(self.matchable_rows(tables))

    @property
    def _used_columns(self) -> list[str]:
        return unique_names([*self.targets, *self.selected.values()])


def unique_names(names: Sequence[str]) -> list[str]:
    """Deduplicate names in order of first appearance, ignoring case as Spark does."""
    seen = {}
    for name in names:
        seen.setdefault(name.lower(), name)
    return list(seen.values())


def source_columns(lookups: Sequence[Lookup]) -> list[str]:
    """Return the base columns that the lookups use as join keys."""
    return unique_names([source for lookup in lookups for source in lookup.sources])


def apply_lookups(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply lookups in order and return the base columns in ``keep`` (default: all) plus the lookup outputs.

    Each lookup joins to the intermediate result on a base column. That column is null in rows added
    by a right or full lookup, and later lookups treat it like any other null key.
    """
    keep = list(base.columns if keep is None else keep)
    added_columns = [name for lookup in lookups for name in lookup.added_columns]
    if len(unique_names(keep + added_columns)) < len(keep + added_columns):
        raise InputError(
            f"the result would name a column twice: {', '.join(keep + added_columns)}"
        )
    required_columns = unique_names(keep + source_columns(lookups))
    require_columns(base, required_columns, "the base")

    # Use temporary aliases until the final select, since an output name may collide with a join key still in use.
    aliases = {name: f"_output_{index}" for index, name in enumerate(added_columns)}
    if (
        sum(lookup.keeps_dimension and lookup.is_small(tables) for lookup in lookups)
        > 1
    ):
        base_lookups = [
            replace(lookup, how=_BASE_SIDE_JOIN_TYPES.get(lookup.how, lookup.how))
            for lookup in lookups
        ]
        unmatched = _unmatched_dimension_rows(base, lookups, tables, aliases)
        df = _chain_lookups(
            base, required_columns, base_lookups, tables, aliases
        ).unionByName(unmatched, allowMissingColumns=True)
    else:
        df = _chain_lookups(base, required_columns, lookups, tables, aliases)

    match_flags = {lookup.matched_as for lookup in lookups}
    outputs = [
        (F.col(alias).isNotNull() if name in match_flags else F.col(alias)).alias(name)
        for name, alias in aliases.items()
    ]
    return df.select(*map(quote, keep), *outputs)


def result_schema(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    keep: Sequence[str] | None = None,
) -> StructType:
    """Return the output schema of ``apply_lookups`` without reading data. ``base`` may be a streaming DataFrame."""
    fields = list((base if keep is None else base.select(*map(quote, keep))).schema)
    for lookup in lookups:
        fields += lookup.dimension(tables).select(*_output_columns(lookup, {})).schema
    return StructType(fields).toNullable()


def _output_columns(lookup: Lookup, aliases: Mapping[str, str]) -> list[Column]:
    expressions = {name: named(column) for name, column in lookup.selected.items()}
    if lookup.matched_as:
        expressions[lookup.matched_as] = F.lit(True)
    return [expr.alias(aliases.get(name, name)) for name, expr in expressions.items()]


def _unmatched_dimension_rows(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Return the output columns of all rows added by right and full lookups, scanning the base keys once.

    The unmatched dimension rows depend only on the distinct key combinations of the non-left lookups, up to and
    including the last right or full lookup. The chain runs on those combinations, with all other keys set to null.
    """
    last_outer_index = max(
        index for index, lookup in enumerate(lookups) if lookup.keeps_dimension
    )
    relevant_keys = source_columns(
        [lookup for lookup in lookups[: last_outer_index + 1] if lookup.how != "left"]
    )
    other_keys = unique_names(relevant_keys + source_columns(lookups))[
        len(relevant_keys) :
    ]
    null_columns = dict.fromkeys(other_keys, F.lit(None).cast("string"))
    combinations = (
        base.select(*map(quote, relevant_keys))
        .distinct()
        .withColumns({"_is_base": F.lit(True), **null_columns})
    )
    joined = _chain_lookups(
        materialize(combinations, "combinations"),
        combinations.columns,
        lookups,
        tables,
        aliases,
    )
    return joined.filter(F.isnull("_is_base")).select(*aliases.values())


def _chain_lookups(
    base: DataFrame,
    columns: Sequence[str],
    lookups: Sequence[Lookup],
    tables: TableProvider,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Apply the lookups in sequence. Lookups against large dimensions share one sample for heavy key detection."""
    large_lookups = [
        lookup
        for lookup in lookups
        if not lookup.keeps_dimension and not lookup.is_small(tables)
    ]
    sample = None
    if len(large_lookups) > 1:
        sample = materialize(
            sample_for_heavy_keys(
                base.select(*map(quote, source_columns(large_lookups)))
            ),
            "key_sample",
        )
    df = with_file_position(base, columns)
    outer_lookup_count = 0
    for lookup in lookups:
        if lookup.keeps_dimension:
            if outer_lookup_count and outer_lookup_count % OUTER_LOOKUPS_PER_PLAN == 0:
                df = materialize(df, "lookup_chain")
            outer_lookup_count += 1
        # The sample only contains the join keys of the large lookups.
        lookup_sample = sample if lookup in large_lookups else None
        should_split = (
            lookup.common_apart and sample is not None and lookup is large_lookups[0]
        )
        df = _join_lookup(
            df,
            base,
            lookup_sample,
            lookup,
            tables,
            aliases,
            only_base_keys=not outer_lookup_count,
            apart=should_split,
        )
    return df


def _join_lookup(
    df: DataFrame,
    base: DataFrame,
    sample: DataFrame | None,
    lookup: Lookup,
    tables: TableProvider,
    aliases: Mapping[str, str],
    only_base_keys: bool,
    apart: bool,
) -> DataFrame:
    """Apply one lookup to ``df``, the result of applying the preceding lookups to ``base``."""
    on = [f"_key_{index}" for index in range(len(lookup.sources))]
    source_keys = dict(zip(on, map(lookup.key, lookup.sources)))
    target_keys = [
        lookup.key(target).alias(key) for key, target in zip(on, lookup.targets)
    ]
    dimension = lookup.dimension(tables)
    outputs = _output_columns(lookup, aliases)
    base_keys = base.select(*(expr.alias(key) for key, expr in source_keys.items()))

    candidates = dimension.filter(lookup.passes()).select(*target_keys, *outputs)
    if only_base_keys and not fits_broadcast(candidates) and fits_broadcast(base_keys):
        # For a small slice or batch, prune the large dimension with a broadcast semi-join to avoid shuffling it.
        candidates = materialize(
            equi_join(candidates, base_keys.distinct(), on, "left_semi"), "candidates"
        )

    df = df.withColumns(source_keys)
    sample = None if sample is None else sample.withColumns(source_keys)
    if apart:
        return split_join_on_common_keys(df, candidates, on, lookup.how, sample).drop(
            *on
        )
    joined = skew_aware_join(
        df, candidates, on, lookup.how, left_like=base_keys, left_sample=sample
    ).drop(*on)
    if lookup.keeps_dimension and lookup.where:
        filtered_out = dimension.filter(~lookup.passes().eqNullSafe(True)).select(
            *outputs
        )
        joined = joined.unionByName(filtered_out, allowMissingColumns=True)
    return joined
