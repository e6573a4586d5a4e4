"""Load, validate and summarize the warehouse's join specs (sheets)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.warehouse import DB_NAME, SHIPMENT_KEYS, SHIPMENTS, Warehouse
from evenkeel.jobs.quarantine import screen_sheets
from evenkeel.operators import sheets
from evenkeel.operators.build_order import compute_build_waves
from evenkeel.operators.impact import analyze_change_impact
from evenkeel.operators.profile import profile_keys, skewed_columns
from evenkeel.sources.csv_files import read_sheets_csv, write_csv
from evenkeel.sources.scratch import new_results_folder


def load_join_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all join specs through CSV, then clean them and resolve each spec's base table."""
    csv_dir = new_results_folder(spark, "sheets")
    write_csv(Warehouse(spark, data_dir).sheets(), csv_dir)
    return sheets.resolve_sheet_bases(read_sheets_csv(spark, csv_dir))


RESOLVED_SHEETS_SQL = f"SELECT * FROM {sql.RESOLVED_SHEETS}"


def validate_join_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for each join spec row, quarantining invalid rows and accepting error-free specs."""
    warehouse = Warehouse(spark, data_dir)
    errors_df = screen_sheets(
        warehouse.sheets(),
        warehouse["catalog_descriptions"],
        new_results_folder(spark, "screening"),
    )
    return errors_df.select("spec_row", "problem", "db_name", "spec_name")


SHEET_PROBLEMS_SQL = f"""
WITH lines AS (
    SELECT db_name, lower(table_name) AS name, lower({sql.cell("col_name")}) AS column_name,
           bool_or({sql.cell("col_name")} IS NULL) OVER (PARTITION BY db_name, table_name ORDER BY line_no) AS ended
    FROM catalog_descriptions
), known AS (
    SELECT db_name, name,
           coalesce(list(column_name) FILTER (NOT ended AND NOT starts_with(column_name, '#')), []) AS names
    FROM lines GROUP BY ALL
), problems AS (
    SELECT spec_row, unnest([
        CASE WHEN base_table <> sheet_base THEN 'mixed_base' END,
        CASE WHEN join_type NOT IN ('LEFT', 'INNER', 'RIGHT', 'FULL') THEN 'bad_type' END,
        CASE WHEN b.name IS NULL THEN 'unknown_base' END,
        CASE WHEN join_table IS NOT NULL AND j.name IS NULL THEN 'unknown_table' END,
        CASE WHEN join_table IS NOT NULL AND join_table IS DISTINCT FROM base_table
              AND (join_column_source IS NULL OR join_column_target IS NULL) THEN 'incomplete' END,
        CASE WHEN NOT list_contains(b.names, join_column_source) THEN 'unknown_source' END,
        CASE WHEN NOT list_contains(j.names, join_column_target) THEN 'unknown_target' END,
        CASE WHEN NOT list_contains(j.names, final_select_column) THEN 'unknown_output' END
    ]) AS problem, s.db_name, spec_name
    FROM {sql.RESOLVED_SHEETS} s
    LEFT JOIN known b ON b.db_name = s.db_name AND b.name = base_table
    LEFT JOIN known j ON j.db_name = s.db_name AND j.name = join_table
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""


def sheet_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key columns to profile for each join spec, in order of first appearance."""
    return sheets.key_columns(Warehouse(spark, data_dir)["join_spec"])


SHEET_KEY_COLUMNS_SQL = f"""
SELECT db_name, spec_name, join_column_source AS column_name,
       row_number() OVER (PARTITION BY db_name, spec_name ORDER BY min(spec_row))::INT AS ordinal,
       count(*) AS sheet_rows
FROM {sql.CLEAN_SHEETS} WHERE join_column_source IS NOT NULL
GROUP BY db_name, spec_name, join_column_source
"""


def distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each join spec's distinct lookups in order, with all of their output columns."""
    return sheets.sheet_lookups(Warehouse(spark, data_dir)["join_spec"])


_LOOKUP_CELLS = ", ".join(sheets.LOOKUP_CELL_COLUMNS)

SHEET_LOOKUPS_SQL = f"""
WITH outputs AS (
    SELECT db_name, spec_name, {_LOOKUP_CELLS}, final_select_column, min(spec_row) AS first_row
    FROM {sql.RESOLVED_SHEETS}
    WHERE join_table IS NOT NULL AND join_column_source IS NOT NULL AND join_column_target IS NOT NULL
      AND join_table IS DISTINCT FROM sheet_base
    GROUP BY ALL
)
SELECT db_name, spec_name,
       row_number() OVER (PARTITION BY db_name, spec_name ORDER BY min(first_row))::INT AS ordinal,
       {_LOOKUP_CELLS}, coalesce(string_agg(final_select_column, ',' ORDER BY first_row), '') AS outputs
FROM outputs GROUP BY db_name, spec_name, {_LOOKUP_CELLS}
"""


def split_sheet_by_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each shipment spec row as grouped if its source column is skewed in the latest partition, else direct."""
    warehouse = Warehouse(spark, data_dir)
    skewed_keys = skewed_columns(
        profile_keys(warehouse.latest_slice(SHIPMENTS).rows, SHIPMENT_KEYS)
    )
    specs_df = sheets.clean_sheets(warehouse["join_spec"])
    shipment_specs_df = specs_df.filter(
        (F.col("db_name") == DB_NAME) & (F.col("base_table") == SHIPMENTS)
    )
    return sheets.with_lookup_side(shipment_specs_df, skewed_keys).select(
        "spec_row", "spec_name", "join_column_source", "side"
    )


SHEET_SKEW_SPLIT_SQL = f"""
SELECT spec_row, spec_name, join_column_source, CASE WHEN is_skewed THEN 'grouped' ELSE 'direct' END AS side
FROM {sql.CLEAN_SHEETS}
LEFT JOIN {sql.quartiles(sql.with_text_hash(sql.key_values(sql.LATEST_SHIPMENTS)))} ON column_name = join_column_source
WHERE db_name = 'freight' AND base_table = 'fact_shipment_daily'
"""


def resolve_sheet_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each join spec a build wave (topological level), or null if a circular dependency blocks it."""
    return compute_build_waves(Warehouse(spark, data_dir)["join_spec"])


# A dependency path with as many edges as its database has join specs must contain a cycle.
BUILD_WAVES_SQL = f"""
WITH RECURSIVE cells AS {sql.RESOLVED_SHEETS},
sheets AS (
    SELECT *, count(*) OVER (PARTITION BY db_name) AS sheet_count
    FROM (SELECT DISTINCT db_name, spec_name, 'final_opti_' || {sql.tag("sheet_base")} AS final_table FROM cells)
), needs AS (
    SELECT DISTINCT c.db_name, c.spec_name, s.spec_name AS needed
    FROM cells c JOIN sheets s ON s.db_name = c.db_name AND s.final_table = c.join_table
    WHERE s.spec_name <> c.spec_name
), walks AS (
    SELECT db_name, spec_name, sheet_count, 0 AS steps FROM sheets
    UNION
    SELECT n.db_name, n.spec_name, sheet_count, steps + 1
    FROM walks w JOIN needs n ON n.db_name = w.db_name AND n.needed = w.spec_name
    WHERE steps < sheet_count
)
SELECT db_name, spec_name, final_table,
       (SELECT count(*) FROM needs n WHERE n.db_name = s.db_name AND n.spec_name = s.spec_name) AS needs,
       nullif((SELECT max(steps) FROM walks w WHERE w.db_name = s.db_name AND w.spec_name = s.spec_name),
              sheet_count)::INT AS wave
FROM sheets s
"""


def table_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream join specs to rebuild when each input table changes, with their dependency distance."""
    return analyze_change_impact(Warehouse(spark, data_dir)["join_spec"])


# Bound the recursion: a shortest path is no longer than the number of final tables in its database plus one.
CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE reads AS MATERIALIZED (
    SELECT *, count(DISTINCT writes) OVER (PARTITION BY db_name) AS final_tables
    FROM (SELECT DISTINCT db_name, spec_name, unnest([base_table, join_table]) AS table_name,
                 'final_opti_' || {sql.tag("sheet_base")} AS writes FROM {sql.RESOLVED_SHEETS})
    WHERE table_name IS NOT NULL
), walks AS (
    SELECT db_name, table_name, spec_name, writes, 1 AS steps FROM reads
    UNION
    SELECT w.db_name, w.table_name, r.spec_name, r.writes, steps + 1
    FROM walks w JOIN reads r ON r.db_name = w.db_name AND r.table_name = w.writes WHERE steps <= final_tables
)
SELECT db_name, table_name, spec_name, min(steps) AS distance FROM walks GROUP BY ALL
"""
