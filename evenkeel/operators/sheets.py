"""Clean, summarize and validate all join sheets of a warehouse in bulk.

A sheet specifies how to denormalize a base table. It consists of the rows for one ``db_name`` and
``spec_name``, ordered by the unique ``spec_row``. Each row defines one output column of one lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.text import clean_cell
from evenkeel.operators.columns import require_columns
from evenkeel.operators.descriptions import TABLE_KEY, table_columns
from evenkeel.operators.joins import JOIN_TYPES, skew_aware_join, measured
from evenkeel.sources.scratch import materialize

SHEET_KEY = ["db_name", "spec_name"]

# The column headers of a join sheet.
CELL_COLUMNS = (
    "base_table",
    "join_type",
    "join_table",
    "join_column_source",
    "join_column_target",
    "final_select_column",
    "filter_join",
)
SHEET_COLUMNS = ("spec_row", *SHEET_KEY, *CELL_COLUMNS)
SHEET_SCHEMA = ", ".join(
    ["spec_row long", *(f"{name} string" for name in (*SHEET_KEY, *CELL_COLUMNS))]
)
LOOKUP_CELL_COLUMNS = (
    "join_type",
    "join_table",
    "join_column_source",
    "join_column_target",
    "filter_join",
)
DEFAULT_JOIN_TYPE = "LEFT"

# Row-level error conditions. Each is evaluated on only one of the row's three column references.
_VALIDATION_RULES = {
    "mixed_base": "role = 'source' AND base_table <> sheet_base",
    "bad_type": f"role = 'source' AND join_type NOT IN {tuple(map(str.upper, JOIN_TYPES))}",
    "incomplete": """role = 'source' AND join_table IS NOT NULL AND join_table IS DISTINCT FROM base_table
        AND (join_column_source IS NULL OR join_column_target IS NULL)""",
    "unknown_base": "role = 'source' AND has_table IS NULL",
    "unknown_table": "role = 'target' AND has_table IS NULL AND table_name IS NOT NULL",
    "unknown_source": "role = 'source' AND has_table AND has_column IS NULL AND column_name IS NOT NULL",
    "unknown_target": "role = 'target' AND has_table AND has_column IS NULL AND column_name IS NOT NULL",
    "unknown_output": "role = 'output' AND has_table AND has_column IS NULL AND column_name IS NOT NULL",
}


def clean_sheets(sheets: DataFrame) -> DataFrame:
    """Trim all cells, convert blanks to null, lowercase the names and uppercase the join type."""
    require_columns(sheets, SHEET_COLUMNS, "the sheet")
    cells = {cell: F.lower(clean_cell(cell)) for cell in CELL_COLUMNS}
    cells["join_type"] = F.coalesce(
        F.upper(clean_cell("join_type")), F.lit(DEFAULT_JOIN_TYPE)
    )
    cells["filter_join"] = clean_cell("filter_join")
    return sheets.select(
        "spec_row", *SHEET_KEY, *(value.alias(cell) for cell, value in cells.items())
    )


def sheet_bases(sheets: DataFrame) -> DataFrame:
    """Return the base table from each sheet's first row, and whether the sheet has multiple base tables."""
    return (
        clean_sheets(sheets)
        .groupBy(*SHEET_KEY)
        .agg(
            F.min_by("base_table", "spec_row").alias("sheet_base"),
            (~F.min("base_table").eqNullSafe(F.max("base_table"))).alias("mixed_base"),
        )
    )


def resolve_sheet_bases(sheets: DataFrame) -> DataFrame:
    """Return the cleaned rows joined with their sheet's ``sheet_base`` and ``mixed_base``."""
    joined = skew_aware_join(
        clean_sheets(sheets),
        measured(sheet_bases(sheets), "sheet_bases"),
        SHEET_KEY,
        "left",
    )
    return joined.select(*SHEET_COLUMNS, "sheet_base", "mixed_base")


def _ordinal() -> Column:
    """Number a sheet's columns or lookups. Windows stay small: rows are deduplicated and must fit in one query."""
    return (
        F.row_number()
        .over(Window.partitionBy(*SHEET_KEY).orderBy("first_row"))
        .alias("ordinal")
    )


def key_columns(sheets: DataFrame) -> DataFrame:
    """Return each sheet's distinct source join keys, numbered in order of appearance, with their row counts."""
    return (
        clean_sheets(sheets)
        .filter(F.isnotnull("join_column_source"))
        .groupBy(*SHEET_KEY, F.col("join_column_source").alias("column_name"))
        .agg(F.min("spec_row").alias("first_row"), F.count("*").alias("sheet_rows"))
        .select(*SHEET_KEY, "column_name", _ordinal(), "sheet_rows")
    )


def sheet_lookups(sheets: DataFrame) -> DataFrame:
    """Return each sheet's distinct lookups, numbered in order, with their comma-separated ``outputs``.

    Incomplete rows and rows that reference the base table itself are excluded.
    """
    lookup_rows = (
        resolve_sheet_bases(sheets)
        .dropna(subset=["join_table", "join_column_source", "join_column_target"])
        .filter(~F.col("join_table").eqNullSafe(F.col("sheet_base")))
    )
    outputs = lookup_rows.groupBy(
        *SHEET_KEY, *LOOKUP_CELL_COLUMNS, "final_select_column"
    ).agg(F.min("spec_row").alias("first_row"))
    sorted_outputs = F.sort_array(
        F.collect_list(F.struct("first_row", "final_select_column"))
    )["final_select_column"]
    return (
        outputs.groupBy(*SHEET_KEY, *LOOKUP_CELL_COLUMNS)
        .agg(
            F.min("first_row").alias("first_row"),
            F.array_join(sorted_outputs, ",").alias("outputs"),
        )
        .select(*SHEET_KEY, _ordinal(), *LOOKUP_CELL_COLUMNS, "outputs")
    )


def with_lookup_side(cleaned: DataFrame, skewed_columns: list[str]) -> DataFrame:
    """Mark cleaned sheet rows as ``grouped`` if their source column is skewed, otherwise as ``direct``."""
    is_grouped = F.col("join_column_source").isin(
        [column.lower() for column in skewed_columns]
    )
    return cleaned.withColumn("side", F.when(is_grouped, "grouped").otherwise("direct"))


def validate_sheets(sheets: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Validate sheets against catalog metadata, returning one cleaned row per sheet row and ``problem``.

    Columns are only checked in tables that exist, so each error is reported once. Filters are
    not validated here, since that requires access to the tables themselves.
    """
    table = F.lower("table_name").alias("table_name")
    tables = descriptions.select("db_name", table, F.lit(True).alias("has_table"))
    columns = table_columns(descriptions).select(
        "db_name",
        table,
        F.lower("column_name").alias("column_name"),
        F.lit(True).alias("has_column"),
    )
    # Explode each row into its three column references, each paired with the table that should contain it.
    column_refs = F.expr(
        """inline(array(
        struct('source' AS role, base_table AS table_name, join_column_source AS column_name),
        struct('target' AS role, join_table AS table_name, join_column_target AS column_name),
        struct('output' AS role, join_table AS table_name, final_select_column AS column_name)))"""
    )
    refs_df, proxy_df = (
        cleaned.select("*", column_refs)
        for cleaned in (resolve_sheet_bases(sheets), clean_sheets(sheets))
    )
    tables = measured(tables.distinct(), "tables")
    columns = materialize(columns.distinct(), "catalog_columns")
    refs_df = skew_aware_join(refs_df, tables, TABLE_KEY, "left", left_like=proxy_df)
    refs_df = skew_aware_join(
        refs_df, columns, [*TABLE_KEY, "column_name"], "left", left_like=proxy_df
    )

    violations = [
        F.when(F.expr(condition), problem)
        for problem, condition in _VALIDATION_RULES.items()
    ]
    return refs_df.select(
        *SHEET_COLUMNS, F.explode(F.array(*violations)).alias("problem")
    ).filter(F.isnotnull("problem"))
