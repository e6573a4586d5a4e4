"""Parse a join sheet into lookup definitions."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count, groupby
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import SheetError
from evenkeel.functions.text import parse_condition
from evenkeel.operators.joins import JOIN_TYPES
from evenkeel.operators.lookups import Lookup, unique_names
from evenkeel.operators.sheets import CELL_COLUMNS, clean_sheets


class SheetRow(NamedTuple):
    """A cleaned sheet row, with the ``spec_row`` of its first occurrence."""

    spec_row: int
    base_table: str | None
    join_type: str
    table: str | None
    source: str | None
    target: str | None
    output: str | None
    where: str | None

    def is_lookup(self, base: str) -> bool:
        """Return whether the row defines a join: it has both join keys and a table other than ``base``."""
        return bool(self.table and self.source and self.target) and self.table != base


@dataclass(frozen=True)
class WideTableLayout:
    """The columns and lookups that make up a sheet's wide table.

    Attributes:
        base_columns: the columns selected from the base table.
        lookups: the distinct lookups in sheet order.
        first_rows: the ``spec_row`` at which each lookup first appears.
        columns: all of the table's columns, in order.
    """

    base_columns: list[str]
    lookups: list[Lookup]
    first_rows: list[int]
    columns: list[str]


@dataclass(frozen=True)
class Sheet:
    """The deduplicated rows of one join sheet, in order."""

    name: str
    rows: tuple[SheetRow, ...]

    @property
    def base_table(self) -> str:
        """The table to denormalize. Raises ``SheetError`` unless the sheet specifies exactly one."""
        base_tables = unique_names(
            [row.base_table for row in self.rows if row.base_table]
        )
        if len(base_tables) != 1:
            raise SheetError(
                f"sheet {self.name} must name one base table, not [{', '.join(base_tables)}]"
            )
        return base_tables[0]

    @property
    def key_columns(self) -> list[str]:
        """The distinct source join keys, in order of first appearance."""
        return unique_names([row.source for row in self.rows if row.source])

    @property
    def tables(self) -> list[str]:
        """All base and lookup tables referenced by the sheet."""
        return unique_names(
            [
                table
                for row in self.rows
                for table in (row.base_table, row.table)
                if table
            ]
        )

    @property
    def fingerprint(self) -> str:
        """A hash of the cleaned cells, unaffected by row renumbering or surrounding whitespace."""
        return hashlib.sha256(repr([row[1:] for row in self.rows]).encode()).hexdigest()

    def layout(self, keep: Sequence[str] = ()) -> WideTableLayout:
        """Group the rows into lookups and build the table layout, with the base columns in ``keep`` first.

        Rows that reference the base table itself only select a base column, and incomplete rows are ignored.
        On a name collision, an output is aliased to ``<table>_<column>``, falling back to ``<source>_<column>``.
        """
        base = self.base_table
        base_columns = unique_names(
            [
                *keep,
                *(row.output for row in self.rows if row.table == base and row.output),
            ]
        )
        used_names = {name.lower() for name in base_columns + self.key_columns}
        columns, first_rows, outputs = list(keep), {}, {}
        for row in self.rows:
            if row.table == base:
                columns += filter(None, [row.output])
            elif row.is_lookup(base):
                if row.join_type.lower() not in JOIN_TYPES:
                    raise SheetError(
                        f"sheet {self.name}, row {row.spec_row}: unknown join type {row.join_type}"
                    )
                join_spec = (
                    row.table,
                    row.source,
                    row.target,
                    row.join_type.lower(),
                    row.where,
                )
                first_rows.setdefault(join_spec, row.spec_row)
                selected = outputs.setdefault(join_spec, {})
                if row.output and row.output not in selected.values():
                    name = next(
                        name
                        for name in _candidate_output_names(row)
                        if name not in used_names
                    )
                    used_names.add(name)
                    columns.append(name)
                    selected[name] = row.output
        lookups = [
            Lookup(table, source, target, selected, how, where)
            for (table, source, target, how, where), selected in outputs.items()
        ]
        return WideTableLayout(
            base_columns, lookups, list(first_rows.values()), unique_names(columns)
        )

    def layout_per_load(self, keep: Sequence[str]) -> WideTableLayout:
        """Return the ``layout`` for an incrementally loaded table, rejecting right and full outer joins."""
        layout = self.layout(keep)
        if any(lookup.keeps_dimension for lookup in layout.lookups):
            raise SheetError(
                f"sheet {self.name} has a right or full lookup, whose extra rows belong to no load"
            )
        return layout

    def check(
        self, tables: Mapping[str, DataFrame], *, lookups_only: bool = False
    ) -> None:
        """Validate the sheet against ``tables``, raising a ``SheetError`` that lists all errors found.

        Only schemas are read. Unless ``lookups_only`` is set, rows that define no join are validated too,
        since an error there usually means that the sheet doesn't match its author's intent.
        """
        base = self.base_table
        rows = [row for row in self.rows if row.is_lookup(base) or not lookups_only]
        referenced_tables = unique_names(
            [base, *(row.table for row in rows if row.table)]
        )
        errors = [
            f"unknown table {table}"
            for table in referenced_tables
            if table not in tables
        ]
        for row in rows:
            errors += (
                f"row {row.spec_row}: {error}"
                for error in _iter_row_errors(row, base, tables)
            )
        if errors:
            raise SheetError(f"sheet {self.name}: {'; '.join(errors)}")


def _candidate_output_names(row: SheetRow) -> Iterator[str]:
    preferred = [row.output, f"{row.table}_{row.output}", f"{row.source}_{row.output}"]
    return chain(preferred, (f"{row.output}_{suffix}" for suffix in count(2)))


def _iter_row_errors(
    row: SheetRow, base: str, tables: Mapping[str, DataFrame]
) -> Iterator[str]:
    if row.join_type.lower() not in JOIN_TYPES:
        yield f"unknown join type {row.join_type}"
    for table, column in (
        (base, row.source),
        (row.table, row.target),
        (row.table, row.output),
    ):
        if (
            column
            and table in tables
            and column not in map(str.lower, tables[table].columns)
        ):
            yield f"{table} has no column {column}"
    if row.where and row.is_lookup(base) and row.table in tables:
        try:
            tables[row.table].alias(row.table).filter(parse_condition(row.where))
        except AnalysisException as error:
            yield f"the filter {row.where!r} is not valid for {row.table} ({error.getCondition()})"


def _deduplicate_sheet_rows(sheets: DataFrame, db_name: str) -> DataFrame:
    """Deduplicate rows in Spark, ignoring unused cells, so only values that affect the query are collected.

    The filter is unused if a row defines no join. The target and output columns are unused if it has no join table.
    """
    has_table = F.isnotnull("join_table")
    is_join_candidate = F.expr(
        "join_table IS DISTINCT FROM base_table AND join_column_source IS NOT NULL"
    )
    usage_conditions = {
        "join_column_target": has_table,
        "final_select_column": has_table,
        "filter_join": has_table
        & is_join_candidate
        & F.isnotnull("join_column_target"),
    }
    return (
        clean_sheets(sheets)
        .filter(F.col("db_name") == db_name)
        .withColumns(
            {
                cell: F.when(is_used, F.col(cell))
                for cell, is_used in usage_conditions.items()
            }
        )
        .groupBy("spec_name", *CELL_COLUMNS)
        .agg(F.min("spec_row").alias("spec_row"))
        .select("spec_name", "spec_row", *CELL_COLUMNS)
    )


def read_sheet(sheets: DataFrame, db_name: str, spec_name: str) -> Sheet:
    """Read one sheet from a DataFrame of raw sheet rows."""
    rows = (
        _deduplicate_sheet_rows(sheets, db_name)
        .filter(F.col("spec_name") == spec_name)
        .collect()
    )
    if not rows:
        raise SheetError(f"database {db_name} has no sheet {spec_name}")
    return Sheet(
        spec_name,
        tuple(SheetRow(*row[1:]) for row in sorted(rows, key=lambda row: row.spec_row)),
    )


def iterate_sheets(sheets: DataFrame, db_name: str) -> Iterator[Sheet]:
    """Lazily yield all sheets of a database, ordered by name."""
    rows = (
        _deduplicate_sheet_rows(sheets, db_name)
        .orderBy("spec_name", "spec_row")
        .toLocalIterator()
    )
    for name, sheet_rows in groupby(rows, key=lambda row: row.spec_name):
        yield Sheet(name, tuple(SheetRow(*row[1:]) for row in sheet_rows))
