"""Streaming jobs that process all shipments as a file stream."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.dimensions import (
    active_product_lookup,
    current_account_lookup,
    depot_lookup,
    service_lookup,
)
from evenkeel.freight.warehouse import LOAD_COLUMN, SHIPMENT_KEYS, SHIPMENTS, Warehouse
from evenkeel.operators.joins import estimated_bytes, get_shuffle_partitions
from evenkeel.operators.lookups import source_columns
from evenkeel.sources.scratch import new_results_folder, tidy_scratch
from evenkeel.streaming.enrich import CombinationStream, EnrichStream
from evenkeel.streaming.monitors import HotKeyStream, ProfileStream

MONITORED_KEYS = ("account_no", "product_code", "origin_depot")

# Table bytes per state partition for exact key counts. At least one partition per core is requested.
TABLE_BYTES_PER_STATE_PARTITION = 128 * 2**20


@tidy_scratch()
def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich shipments of active products with segment, transit days and product group, partitioned by load."""
    warehouse = Warehouse(spark, data_dir)
    keep_columns = ["shipment_id", LOAD_COLUMN]
    lookups = [
        current_account_lookup("account_segment"),
        service_lookup("transit_days"),
        active_product_lookup("product_group", how="inner"),
    ]
    shipments_df = warehouse.replay(
        SHIPMENTS, [*keep_columns, *source_columns(lookups)]
    )
    # Join order: transit days are narrower than a service code, and rows without an active product need no account lookup.
    segment_lookup, transit_lookup, group_lookup = lookups
    stream = EnrichStream(
        shipments_df,
        [transit_lookup, group_lookup, segment_lookup],
        warehouse,
        LOAD_COLUMN,
        new_results_folder(spark, "enriched"),
        keep_columns,
    )
    stream.start().awaitTermination()
    return stream.read().select(
        *keep_columns, "account_segment", "transit_days", "product_group"
    )


ENRICHED_STREAM_SQL = f"""
SELECT shipment_id, load_date, account_segment, transit_days, product_group
FROM fact_shipment_daily s
LEFT JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")} AND is_current = 'Y'
LEFT JOIN dim_service v ON {sql.join_condition("s.service_code", "v.service_code")}
JOIN dim_product p ON {sql.join_condition("s.product_code", "p.product_code")} AND is_active = 1
"""


@tidy_scratch()
def stream_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key profile and skew flags for each load, republishing them after every micro-batch."""
    shipments_df = Warehouse(spark, data_dir).replay(
        SHIPMENTS, [LOAD_COLUMN, *SHIPMENT_KEYS]
    )
    stream = ProfileStream(
        shipments_df,
        SHIPMENT_KEYS,
        LOAD_COLUMN,
        new_results_folder(spark, "running_profile"),
    )
    stream.start().awaitTermination()
    return stream.read()


@tidy_scratch()
def stream_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, products and origins with at least 2% of a day's bookings, including late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    partitions_by_size = (
        estimated_bytes(warehouse[SHIPMENTS]) // TABLE_BYTES_PER_STATE_PARTITION
    )
    stream = HotKeyStream(
        warehouse.replay(SHIPMENTS, ["booked_at", *MONITORED_KEYS]),
        MONITORED_KEYS,
        "booked_at",
        new_results_folder(spark, "daily_hot_keys"),
        hot_percent=2,
        state_partitions=min(
            max(partitions_by_size, spark.sparkContext.defaultParallelism),
            get_shuffle_partitions(spark),
        ),
    )
    stream.start().awaitTermination()
    return stream.read().withColumnRenamed("day", "booked_day")


DAILY_HOT_KEYS_SQL = f"""
SELECT booked_at::DATE AS booked_day, column_name, key_value, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY booked_day, column_name))::BIGINT AS day_rows
FROM {sql.key_values(columns=MONITORED_KEYS)} WHERE booked_at IS NOT NULL
GROUP BY booked_day, column_name, key_value
QUALIFY 50 * row_count >= day_rows
"""


@tidy_scratch()
def stream_key_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grouped table of origin, service and promotion, adding new combinations from each micro-batch."""
    warehouse = Warehouse(spark, data_dir)
    columns = ["origin_depot", "service_code", "promo_code"]
    lookups = [
        depot_lookup("origin_depot", "country_code"),
        service_lookup("transit_days"),
    ]
    shipments_df = warehouse.replay(SHIPMENTS, columns)
    stream = CombinationStream(
        shipments_df,
        columns,
        lookups,
        warehouse,
        new_results_folder(spark, "combinations"),
    )
    stream.start().awaitTermination()
    return stream.read()


LOOKED_UP_COMBINATIONS_SQL = f"""
SELECT c.*, country_code, transit_days
FROM (SELECT DISTINCT {sql.keys("origin_depot", "service_code", "promo_code")} FROM fact_shipment_daily) c
LEFT JOIN dim_depot ON origin_depot = {sql.key("depot_code")}
LEFT JOIN dim_service v ON c.service_code = {sql.key("v.service_code")}
"""
