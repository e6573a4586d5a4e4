"""Jobs that keep enriched shipment tables up to date with corrections and account changes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.dimensions import status_lookup
from evenkeel.freight.warehouse import LOAD_COLUMN, SHIPMENTS, Warehouse
from evenkeel.jobs.refresh import get_latest_versions, refresh_lookup
from evenkeel.jobs.upsert import merge_loads
from evenkeel.operators.as_of import lookup_as_of
from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.scratch import materialize, new_results_folder, tidy_scratch
from evenkeel.sources.versioned import VersionedTable

# The stored segments come from account versions with a valid_from before this date.
SEGMENTS_STORED_ON = datetime.date(2025, 11, 28)


def upsert_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest load into a table of earlier loads and return each shipment's latest status and charge."""
    warehouse = Warehouse(spark, data_dir)
    keep_columns = ["shipment_id", LOAD_COLUMN, "status_code", "charge"]
    partition, latest_df = warehouse.latest_slice(SHIPMENTS)
    earlier_df = (
        warehouse[SHIPMENTS].filter(F.col(LOAD_COLUMN) < partition[LOAD_COLUMN])
        if partition
        else latest_df
    )
    table = VersionedTable(spark, new_results_folder(spark, "standing"), LOAD_COLUMN)
    for loads_df in (earlier_df, latest_df):
        merge_loads(
            table,
            apply_lookups(
                loads_df, [status_lookup("code_label")], warehouse, keep_columns
            ),
            "shipment_id",
        )
    return table.read()


LATEST_STATUSES_SQL = f"""
SELECT DISTINCT shipment_id, load_date, status_code, charge, code_label
FROM fact_shipment_daily LEFT JOIN dim_code ON {sql.join_condition("status_code", "code_value")} AND code_type = 'STATUS'
QUALIFY load_date = max(load_date) OVER (PARTITION BY shipment_id)
"""


def refresh_after_dimension_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newer account versions and return the shipments whose stored account segment changes."""
    warehouse = Warehouse(spark, data_dir)
    keep_columns = ["shipment_id", LOAD_COLUMN, "account_no"]
    segment_lookup = Lookup(
        "dim_account", "account_no", "account_no", {"segment": "account_segment"}
    )

    def build_account_snapshot(versions_df: DataFrame) -> dict[str, DataFrame]:
        latest_df = get_latest_versions(
            versions_df, "account_no", ["valid_from", "account_sk"], ["account_segment"]
        )
        return {"dim_account": materialize(latest_df, "accounts")}

    dated_versions_df = warehouse["dim_account"].filter(F.isnotnull("valid_from"))
    earlier_versions_df = dated_versions_df.filter(
        F.col("valid_from") < SEGMENTS_STORED_ON
    )
    table = VersionedTable(spark, new_results_folder(spark, "segments"), LOAD_COLUMN)
    table.replace_partitions(
        apply_lookups(
            warehouse[SHIPMENTS],
            [segment_lookup],
            build_account_snapshot(earlier_versions_df),
            keep_columns,
        )
    )
    changed_df = refresh_lookup(
        table, segment_lookup, build_account_snapshot(dated_versions_df)
    )
    return changed_df.select(
        *keep_columns, F.col("segment").alias("old_segment"), "new_segment"
    )


SEGMENT_CHANGES_SQL = f"""
WITH segments AS (
    SELECT {sql.key("account_no")} AS account,
           first(account_segment ORDER BY valid_from DESC, account_sk DESC)
               FILTER (valid_from < DATE '{SEGMENTS_STORED_ON}') AS old_segment,
           first(account_segment ORDER BY valid_from DESC, account_sk DESC) AS new_segment
    FROM dim_account WHERE valid_from IS NOT NULL GROUP BY 1
)
SELECT shipment_id, load_date, account_no, old_segment, new_segment
FROM fact_shipment_daily JOIN segments ON account = {sql.key("account_no")}
WHERE old_segment IS DISTINCT FROM new_segment
"""


@tidy_scratch()
def enrich_as_of_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the version of its payer's account in effect on the booking date (as-of join)."""
    warehouse = Warehouse(spark, data_dir)
    output_columns = ["account_sk", "valid_from", "account_segment", "credit_limit"]
    enriched_df = lookup_as_of(
        warehouse[SHIPMENTS],
        Lookup("dim_account", "account_no", "account_no", output_columns),
        warehouse,
        time_column="booked_at",
        valid_from="valid_from",
        version="account_sk",
        keep=["shipment_id", LOAD_COLUMN, "account_no"],
    )
    return replace_table(enriched_df, new_results_folder(spark, "as_booked"))


ACCOUNTS_AS_BOOKED_SQL = f"""
SELECT shipment_id, load_date, s.account_no, account_sk, valid_from, account_segment, credit_limit
FROM (SELECT *, row_number() OVER () AS row_no FROM fact_shipment_daily) s
LEFT JOIN dim_account a ON {sql.join_condition("s.account_no", "a.account_no")} AND valid_from <= booked_at::DATE
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY valid_from DESC, account_sk DESC) = 1
"""
