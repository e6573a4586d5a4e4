"""Join diagnostics for shipment lookups: match rates, unmatched keys and fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.dimensions import (
    active_product_lookup,
    current_account_lookup,
    depot_lookup,
    product_lookup,
    promotion_lookup,
    service_lookup,
)
from evenkeel.freight.warehouse import LOAD_COLUMN, SHIPMENTS, Warehouse
from evenkeel.jobs.quarantine import quarantine_unmatched
from evenkeel.operators.lookup_checks import (
    advise_routes,
    find_duplicate_keys,
    compute_match_rates,
    predict_row_counts,
)
from evenkeel.operators.reconcile import find_composite_join_errors
from evenkeel.plans.sheet import WideTableLayout
from evenkeel.sources.scratch import new_results_folder


def _label_by_spec_row(report_df: DataFrame, layout: WideTableLayout) -> DataFrame:
    """Replace ``lookup_no`` with the lookup's first ``spec_row`` so authors can find it in the join spec."""
    spec_row = F.get(F.lit(layout.first_rows), "lookup_no").cast("long")
    return report_df.select(spec_row.alias("spec_row"), "*").drop("lookup_no")


# The lookups in the shipment_wide join spec, and the dimension rows that pass their filters, with output values.
_SHEET_LOOKUPS = f"""(
    SELECT join_table, join_column_source AS column_name, min(spec_row) AS spec_row
    FROM {sql.CLEAN_SHEETS}
    WHERE db_name = 'freight' AND spec_name = 'shipment_wide' AND join_column_source IS NOT NULL GROUP BY ALL)"""

_MATCHABLE_ROWS = f"""(
    SELECT 'dim_account' AS join_table, {sql.key("account_no")} AS key_value, [account_name, account_segment] AS outputs
    FROM dim_account WHERE is_current = 'Y'
    UNION ALL SELECT 'dim_product', {sql.key("product_code")}, [product_group] FROM dim_product WHERE is_active = 1
    UNION ALL SELECT 'dim_depot', {sql.key("depot_code")}, [depot_name] FROM dim_depot
    UNION ALL SELECT 'dim_service', {sql.key("service_code")}, [service_name, transit_days::VARCHAR] FROM dim_service
    UNION ALL SELECT 'dim_code', {sql.key("code_value")}, [code_label] FROM dim_code WHERE code_type = 'PROMO')"""


def lookup_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate and fan-out of each ``shipment_wide`` lookup per load date."""
    warehouse = Warehouse(spark, data_dir)
    layout = warehouse.sheet("shipment_wide").layout()
    return _label_by_spec_row(
        compute_match_rates(
            warehouse[SHIPMENTS], layout.lookups, warehouse, [LOAD_COLUMN]
        ),
        layout,
    )


MATCH_RATES_SQL = f"""
WITH partners AS (SELECT join_table, key_value, count(*) AS partners FROM {_MATCHABLE_ROWS} GROUP BY ALL)
SELECT spec_row, load_date, join_table, count(*) AS base_rows, count(partners) AS matched_rows,
       count(*) FILTER (partners > 1) AS multiplied_rows,
       count(partners) FILTER (key_value = 'MISSING') AS sentinel_rows,
       coalesce(sum(partners), 0)::BIGINT AS joined_rows, count(partners) / count(*) AS match_rate
FROM {sql.key_values()} JOIN {_SHEET_LOOKUPS} USING (column_name) LEFT JOIN partners USING (join_table, key_value)
GROUP BY ALL
"""


def predict_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact dropped and output row counts per load date for ``shipment_wide`` without building it."""
    warehouse = Warehouse(spark, data_dir)
    return predict_row_counts(
        warehouse[SHIPMENTS],
        warehouse.sheet("shipment_wide").layout().lookups,
        warehouse,
        [LOAD_COLUMN],
    )


WIDE_ROW_COUNTS_SQL = f"""
WITH s AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM fact_shipment_daily)
SELECT load_date, count(*) AS base_rows, count(*) - count(copies) AS dropped_rows,
       coalesce(sum(copies), 0)::BIGINT AS wide_rows, coalesce(max(copies), 0) AS max_copies
FROM s LEFT JOIN (SELECT row_no, count(*) AS copies FROM s {sql.SHIPMENT_WIDE_JOINS} GROUP BY 1) USING (row_no)
GROUP BY 1
"""


def recommend_join_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a broadcast, grouped, split or shuffle join for each ``shipment_wide`` lookup across all loads."""
    warehouse = Warehouse(spark, data_dir)
    layout = warehouse.sheet("shipment_wide").layout()
    return _label_by_spec_row(
        advise_routes(warehouse[SHIPMENTS], layout.lookups, warehouse), layout
    )


# SQL has no access to Spark's size estimates, so this query assumes every dimension file is small enough to broadcast.
JOIN_STRATEGIES_SQL = f"""
WITH keys AS (SELECT column_name, key_value, count(*) AS row_count FROM {sql.key_values()} GROUP BY ALL),
base AS (
    SELECT column_name, sum(row_count)::BIGINT AS row_count, count(*) AS key_count, max(row_count) AS top_rows
    FROM keys GROUP BY ALL
), dimensions AS (
    SELECT join_table, sum(bytes)::BIGINT AS all_bytes, (sum(bytes) FILTER (row_count > 0))::BIGINT AS needed_bytes
    FROM (SELECT *, strlen(array_to_string([key_value] || outputs, '|')) AS bytes FROM {_MATCHABLE_ROWS})
    JOIN {_SHEET_LOOKUPS} USING (join_table) LEFT JOIN keys USING (column_name, key_value) GROUP BY ALL
)
SELECT spec_row, join_table, coalesce(row_count, 0) AS base_rows, coalesce(key_count, 0) AS base_keys,
       top_rows / row_count AS top_share, coalesce(all_bytes, 0) AS dimension_bytes,
       coalesce(needed_bytes, 0) AS used_bytes,
       'broadcast' AS route
FROM {_SHEET_LOOKUPS} LEFT JOIN base USING (column_name) LEFT JOIN dimensions USING (join_table)
"""


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine shipments with unmatched account or product keys, and return each key with the cause."""
    warehouse = Warehouse(spark, data_dir)
    lookups = [current_account_lookup(), active_product_lookup()]
    unmatched_df = quarantine_unmatched(
        warehouse[SHIPMENTS],
        lookups,
        warehouse,
        LOAD_COLUMN,
        new_results_folder(spark, "unmatched"),
    )
    return unmatched_df.drop("lookup_no")


UNMATCHED_KEYS_SQL = f"""
WITH known AS (
    SELECT 'account_no' AS name, {sql.key("account_no")} AS value, is_current = 'Y' AS passes FROM dim_account
    UNION ALL SELECT 'product_code', {sql.key("product_code")}, is_active = 1 FROM dim_product
), used AS (
    SELECT column_name, key_value, count(*) AS row_count, min(load_date) AS first_load
    FROM {sql.key_values(columns=["account_no", "product_code"])} GROUP BY ALL
)
SELECT *, CASE WHEN key_value IN (SELECT value FROM known WHERE name = column_name) THEN 'filtered'
               WHEN upper(trim(key_value, ' ')) IN (SELECT upper(trim(value, ' ')) FROM known WHERE name = column_name)
               THEN 'spelling' ELSE 'absent' END AS cause
FROM used WHERE key_value NOT IN (SELECT value FROM known WHERE name = column_name AND passes)
"""


def dimension_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account, product and depot keys, and count the extra rows each adds when joined to shipments."""
    warehouse = Warehouse(spark, data_dir)
    return find_duplicate_keys(
        warehouse[SHIPMENTS],
        [current_account_lookup(), product_lookup(), depot_lookup("origin_depot")],
        warehouse,
    )


DUPLICATE_KEYS_SQL = f"""
WITH repeated AS (
    SELECT 'dim_account' AS join_table, 'account_no' AS column_name, {sql.key("account_no")} AS key_value,
           count(*) AS dim_rows, count(DISTINCT d) AS distinct_rows
    FROM dim_account d WHERE is_current = 'Y' GROUP BY ALL
    UNION ALL SELECT 'dim_product', 'product_code', {sql.key("product_code")}, count(*), count(DISTINCT d)
    FROM dim_product d GROUP BY ALL
    UNION ALL SELECT 'dim_depot', 'origin_depot', {sql.key("depot_code")}, count(*), count(DISTINCT d)
    FROM dim_depot d GROUP BY ALL
)
SELECT join_table, key_value, dim_rows, distinct_rows, count(load_date) AS base_rows,
       count(load_date) * (dim_rows - 1) AS extra_rows
FROM repeated LEFT JOIN {sql.key_values()} USING (column_name, key_value)
WHERE dim_rows > 1 GROUP BY join_table, key_value, dim_rows, distinct_rows
"""


def reconcile_grouped_with_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where joining service and promotion on their composite key differs from joining them directly."""
    warehouse = Warehouse(spark, data_dir)
    lookups = [service_lookup("service_name"), promotion_lookup("code_label")]
    return find_composite_join_errors(
        warehouse[SHIPMENTS], lookups, warehouse, ["shipment_id"]
    )


COMPOSITE_JOIN_ERRORS_SQL = f"""
WITH base AS (
    SELECT shipment_id, {sql.keys("service_code", "promo_code")},
           {sql.composite_key("service_code", "promo_code")} AS concated
    FROM fact_shipment_daily
), pairs AS (
    SELECT p.*, service_name, code_label
    FROM (SELECT DISTINCT service_code, promo_code, concated FROM base) p
    LEFT JOIN dim_service v ON p.service_code = {sql.key("v.service_code")}
    LEFT JOIN dim_code ON promo_code = {sql.key("code_value")} AND code_type = 'PROMO'
)
SELECT shipment_id, service_name, code_label,
       count(*) FILTER (b.service_code = p.service_code) AS direct_rows, count(*) AS grouped_rows
FROM base b JOIN pairs p USING (concated)
GROUP BY shipment_id, service_name, code_label HAVING direct_rows <> grouped_rows
"""
