"""Dimension lookups on the full shipments table, covering each join type and strategy."""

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
    status_lookup,
)
from evenkeel.freight.warehouse import LOAD_COLUMN, SHIPMENTS, Warehouse
from evenkeel.functions.names import stage_names
from evenkeel.jobs.hot_split import split_lookup_by_key
from evenkeel.jobs.wide_table import enrich_per_key, save_grouped_stages
from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.operators.totals import aggregate_by_lookups
from evenkeel.sources.catalog import OutputPlace
from evenkeel.sources.scratch import new_results_folder


def lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join shipments to promotion labels. Half of the join keys are null, and null keys match each other."""
    warehouse = Warehouse(spark, data_dir)
    lookup = promotion_lookup("code_label", matched_as="is_matched")
    return apply_lookups(
        warehouse[SHIPMENTS],
        [lookup],
        warehouse,
        ["shipment_id", LOAD_COLUMN, "promo_code"],
    )


PROMOTION_LABELS_SQL = f"""
SELECT shipment_id, load_date, promo_code, code_label, code_type IS NOT NULL AS is_matched
FROM fact_shipment_daily LEFT JOIN dim_code ON {sql.join_condition("promo_code", "code_value")} AND code_type = 'PROMO'
"""


def lookup_inner_numeric_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join shipments to the carrier's in-house couriers on a nullable integer key."""
    warehouse = Warehouse(spark, data_dir)
    lookup = Lookup(
        "dim_courier",
        "courier_id",
        "courier_id",
        ["call_sign", "fleet"],
        "inner",
        "fleet <> 'contractor'",
    )
    return apply_lookups(
        warehouse[SHIPMENTS],
        [lookup],
        warehouse,
        ["shipment_id", LOAD_COLUMN, "courier_id"],
    )


OWN_FLEET_SHIPMENTS_SQL = """
SELECT shipment_id, load_date, courier_id, call_sign, fleet
FROM fact_shipment_daily JOIN dim_courier USING (courier_id) WHERE fleet <> 'contractor'
"""


def lookup_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join shipments to products. Unmatched and inactive product rows appear once, with null shipment columns."""
    warehouse = Warehouse(spark, data_dir)
    lookup = active_product_lookup(
        "product_code", "product_group", "is_active", how="right"
    )
    return apply_lookups(
        warehouse[SHIPMENTS], [lookup], warehouse, ["shipment_id", LOAD_COLUMN]
    )


PRODUCT_SHIPMENTS_SQL = f"""
SELECT shipment_id, load_date, p.product_code, product_group, is_active
FROM fact_shipment_daily s
RIGHT JOIN dim_product p ON {sql.join_condition("s.product_code", "p.product_code")} AND is_active = 1
"""


def lookup_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join shipments to accounts, matching only current account versions."""
    warehouse = Warehouse(spark, data_dir)
    lookup = current_account_lookup("account_sk", "account_segment", how="full")
    return apply_lookups(
        warehouse[SHIPMENTS],
        [lookup],
        warehouse,
        ["shipment_id", LOAD_COLUMN, "account_no"],
    )


SHIPMENTS_AND_ACCOUNTS_SQL = f"""
SELECT shipment_id, load_date, s.account_no, account_sk, account_segment
FROM fact_shipment_daily s
FULL JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")} AND is_current = 'Y'
"""


def lookup_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add status labels to shipments with a null-safe join, since the null sentinel ``MISSING`` is a valid status."""
    warehouse = Warehouse(spark, data_dir)
    lookup = status_lookup("code_label", null_safe=True)
    return apply_lookups(
        warehouse[SHIPMENTS],
        [lookup],
        warehouse,
        ["shipment_id", LOAD_COLUMN, "status_code"],
    )


STATUS_LABELS_SQL = """
SELECT shipment_id, load_date, status_code, code_label
FROM fact_shipment_daily LEFT JOIN dim_code ON status_code IS NOT DISTINCT FROM code_value AND code_type = 'STATUS'
"""


def lookup_same_dimension_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the name and country of each shipment's origin depot (if open) and destination depot."""
    warehouse = Warehouse(spark, data_dir)
    origin_columns = {"origin_name": "depot_name", "origin_country": "country_code"}
    dest_columns = {"dest_name": "depot_name", "dest_country": "country_code"}
    lookups = [
        Lookup(
            "dim_depot",
            "origin_depot",
            "depot_code",
            origin_columns,
            where="is_open = 1",
        ),
        Lookup("dim_depot", "dest_depot", "depot_code", dest_columns),
    ]
    return apply_lookups(
        warehouse[SHIPMENTS], lookups, warehouse, ["shipment_id", LOAD_COLUMN]
    )


ORIGINS_AND_DESTINATIONS_SQL = f"""
SELECT shipment_id, load_date, o.depot_name AS origin_name, o.country_code AS origin_country,
       d.depot_name AS dest_name, d.country_code AS dest_country
FROM fact_shipment_daily
LEFT JOIN dim_depot o ON {sql.join_condition("origin_depot", "o.depot_code")} AND o.is_open = 1
LEFT JOIN dim_depot d ON {sql.join_condition("dest_depot", "d.depot_code")}
"""


def lookup_with_hot_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join shipments to all account versions, joining hot keys (at least 1% of rows) separately."""
    warehouse = Warehouse(spark, data_dir)
    lookup = Lookup(
        "dim_account", "account_no", "account_no", ["account_sk", "account_segment"]
    )
    keep_columns = ["shipment_id", "account_no"]
    return split_lookup_by_key(
        warehouse[SHIPMENTS],
        lookup,
        warehouse,
        new_results_folder(spark, "split"),
        keep_columns,
        hot_percent=1,
    )


ROUTED_ACCOUNT_VERSIONS_SQL = f"""
SELECT shipment_id, s.account_no, account_sk, account_segment, route
FROM (SELECT *, if(100 * count(*) OVER (PARTITION BY {sql.key("account_no")}) >= count(*) OVER (),
                   'hot', 'rest') AS route
      FROM fact_shipment_daily) s
LEFT JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")}
"""


def aggregate_enriched_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct shipments and sum charges by account segment, product group and destination country."""
    warehouse = Warehouse(spark, data_dir)
    lookups = [
        current_account_lookup("account_segment", common_apart=True),
        product_lookup("product_group"),
        depot_lookup("dest_depot", "country_code"),
    ]
    measures = [
        F.count("*").alias("row_count"),
        F.count_distinct("shipment_id").alias("shipments"),
        F.sum("charge").alias("total_charge"),
    ]
    return aggregate_by_lookups(
        warehouse[SHIPMENTS], lookups, warehouse, ["shipment_id", "charge"], measures
    )


ENRICHED_TOTALS_SQL = f"""
SELECT account_segment, product_group, country_code, count(*) AS row_count,
       count(DISTINCT shipment_id) AS shipments, sum(charge)::DECIMAL(22, 2) AS total_charge
FROM fact_shipment_daily s
LEFT JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")} AND is_current = 'Y'
LEFT JOIN dim_product p ON {sql.join_condition("s.product_code", "p.product_code")}
LEFT JOIN dim_depot ON {sql.join_condition("dest_depot", "depot_code")}
GROUP BY ALL
"""


def build_grouped_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed staging table of dimension values for each combination of origin, service and promotion."""
    warehouse = Warehouse(spark, data_dir)
    lookups = [
        depot_lookup("origin_depot", "depot_name", where="is_open = 1"),
        service_lookup("service_name", how="inner"),
        promotion_lookup("code_label"),
    ]
    output_location = OutputPlace.new(spark, "grouped_lookups")
    return save_grouped_stages(
        warehouse[SHIPMENTS],
        lookups,
        warehouse,
        output_location,
        stage_names(SHIPMENTS),
    )


KEYED_TABLE_SQL = f"""
SELECT concat_ws('_', origin_depot, c.service_code, promo_code) AS concated, c.*, depot_name, service_name, code_label
FROM (SELECT DISTINCT {sql.keys("origin_depot", "service_code", "promo_code")} FROM fact_shipment_daily) c
LEFT JOIN dim_depot ON origin_depot = {sql.key("depot_code")} AND is_open = 1
JOIN dim_service v ON c.service_code = {sql.key("v.service_code")}
LEFT JOIN dim_code ON promo_code = {sql.key("code_value")} AND code_type = 'PROMO'
"""


def enrich_per_distinct_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich shipments of active products with account, product and service, looking up each distinct key once."""
    warehouse = Warehouse(spark, data_dir)
    lookups = [
        current_account_lookup("account_name"),
        active_product_lookup("product_group", how="inner"),
        service_lookup("service_name"),
    ]
    return enrich_per_key(
        warehouse[SHIPMENTS],
        lookups,
        warehouse,
        new_results_folder(spark, "per_key"),
        ["shipment_id", LOAD_COLUMN],
    )


ENRICHED_SHIPMENTS_SQL = f"""
SELECT shipment_id, load_date, account_name, product_group, service_name
FROM fact_shipment_daily s
LEFT JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")} AND is_current = 'Y'
JOIN dim_product p ON {sql.join_condition("s.product_code", "p.product_code")} AND is_active = 1
LEFT JOIN dim_service v ON {sql.join_condition("s.service_code", "v.service_code")}
"""
