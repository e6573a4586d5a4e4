"""Analyze the distribution of shipment join keys and identify which keys benefit from grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.warehouse import (
    CLAIMS,
    LOAD_COLUMN,
    SHIPMENT_KEYS,
    SHIPMENTS,
    Warehouse,
)
from evenkeel.operators import combinations, frequency, grouping, sketches
from evenkeel.operators.joins import join_on_key

GROUPING_CANDIDATES = (
    "account_no",
    "origin_depot",
    "promo_code",
    "service_code",
    "status_code",
)

_KEY_COUNTS = f"(SELECT column_name, key_value, count(*) AS row_count FROM {sql.key_values()} GROUP BY ALL)"
_TOTAL_ROWS = "(SELECT count(*) FROM fact_shipment_daily)"


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each join key, with their share of total rows."""
    return frequency.top_keys(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, places=20
    )


TOP_KEYS_SQL = f"""
SELECT column_name, (row_number() OVER ranking)::INT AS place, key_value, row_count,
       row_count / {_TOTAL_ROWS} AS share, sum(row_count) OVER ranking / {_TOTAL_ROWS} AS running_share
FROM {_KEY_COUNTS}
WINDOW ranking AS (PARTITION BY column_name ORDER BY row_count DESC, key_value)
QUALIFY place <= 20
"""


def summarize_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the skew in each join key's frequency distribution."""
    return frequency.frequency_summary(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS
    )


FREQUENCY_SUMMARY_SQL = f"""
SELECT column_name, k AS key_count, count(*) FILTER (row_count = 1) AS single_keys,
       min(row_count) FILTER (2 * place >= k) AS median_rows,
       min(row_count) FILTER (100 * place >= 99 * k) AS p99_rows, max(row_count) AS max_rows,
       sum((2 * place - k - 1) * row_count) / (k * sum(row_count)) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count) AS place,
             count(*) OVER (PARTITION BY column_name) AS k
      FROM {_KEY_COUNTS})
GROUP BY column_name, k
"""


def hash_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each join key would distribute rows across 100 hash buckets."""
    return frequency.bucket_balance(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, buckets=100
    )


BUCKET_BALANCE_SQL = f"""
SELECT column_name, bucket_no::INT AS bucket_no, coalesce(sum(k.row_count), 0)::BIGINT AS row_count,
       count(key_value) AS key_count, coalesce(max(k.row_count), 0) AS top_key_rows,
       100 * coalesce(sum(k.row_count), 0) / nullif({_TOTAL_ROWS}, 0) AS load_ratio
FROM (SELECT column_name, unnest(range(100)) AS bucket_no FROM {sql.column_names()})
LEFT JOIN (SELECT *, (hash % 100 + 100) % 100 AS bucket_no FROM {sql.with_text_hash(_KEY_COUNTS, "key_value")}) k
    USING (column_name, bucket_no)
GROUP BY column_name, bucket_no
"""


def measure_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each join key's distribution between consecutive loads."""
    return frequency.key_drift(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, LOAD_COLUMN
    )


KEY_DRIFT_SQL = f"""
WITH shares AS (
    SELECT load_date, column_name, key_value,
           count(*) / sum(count(*)) OVER (PARTITION BY load_date, column_name) AS share
    FROM {sql.key_values()} GROUP BY load_date, column_name, key_value
), loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load
    FROM (SELECT DISTINCT load_date FROM fact_shipment_daily)
), pairs AS (
    SELECT l.load_date, column_name, previous_load, key_value,
           coalesce(max(share) FILTER (s.load_date = l.load_date), 0) AS now,
           coalesce(max(share) FILTER (s.load_date = previous_load), 0) AS earlier
    FROM loads l JOIN shares s ON s.load_date IN (l.load_date, previous_load)
    WHERE previous_load IS NOT NULL GROUP BY ALL
)
SELECT load_date, column_name, previous_load, sum(abs(now - earlier)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_keys, count(*) FILTER (now = 0) AS lost_keys
FROM pairs GROUP BY ALL
"""


def key_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, literal sentinel values, blanks, and case or whitespace variants in each join key."""
    return frequency.key_quality_report(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS
    )


KEY_QUALITY_SQL = rf"""
WITH cells AS {sql.key_values()}, variants AS (
    SELECT column_name FROM cells GROUP BY column_name, upper(trim(value, ' ')) HAVING count(DISTINCT value) > 1
)
SELECT column_name, count(key_value) - count(value) AS null_rows,
       count(*) FILTER (value = 'MISSING') AS sentinel_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_rows,
       (SELECT count(*) FROM variants WHERE variants.column_name = names.column_name) AS variant_groups,
       max(strlen(value))::INT AS max_bytes
FROM {sql.column_names()} names LEFT JOIN cells USING (column_name) GROUP BY column_name
"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each join key, per load and overall."""
    return sketches.estimate_distinct_keys(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, LOAD_COLUMN
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 1% of rows, in a single pass with fixed memory."""
    return sketches.estimate_hot_keys(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, share=0.01
    )


def join_size_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many rows each account would contribute to a join of shipments and claims."""
    warehouse = Warehouse(spark, data_dir)
    join_sizes_df = frequency.predict_join_size(
        warehouse[SHIPMENTS], "account_no", warehouse[CLAIMS], "account_no"
    )
    return join_sizes_df.withColumnsRenamed(
        {"left_rows": "shipment_rows", "right_rows": "claim_rows"}
    )


JOIN_SIZE_SQL = f"""
SELECT *, shipment_rows * claim_rows AS joined_rows, joined_rows / sum(joined_rows) OVER () AS share
FROM (SELECT {sql.key("account_no")} AS key_value, count(*) AS shipment_rows FROM fact_shipment_daily GROUP BY 1)
JOIN (SELECT {sql.key("account_no")} AS key_value, count(*) AS claim_rows FROM fact_claim_daily GROUP BY 1)
    USING (key_value)
"""


def summarize_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment, claim and version counts for each account present in all three tables."""
    warehouse = Warehouse(spark, data_dir)
    aggs_by_table = {
        SHIPMENTS: [
            F.count("*").alias("shipment_rows"),
            F.max(LOAD_COLUMN).alias("last_load"),
        ],
        CLAIMS: [F.count("*").alias("claim_rows")],
        "dim_account": [F.count("*").alias("versions")],
    }
    aggregated_dfs = [
        warehouse[table].groupBy("account_no").agg(*aggs)
        for table, aggs in aggs_by_table.items()
    ]
    return join_on_key(aggregated_dfs, "account_no")


ACCOUNT_ACTIVITY_SQL = """
SELECT *
FROM (SELECT account_no, count(*) AS shipment_rows, max(load_date) AS last_load FROM fact_shipment_daily GROUP BY 1)
JOIN (SELECT account_no, count(*) AS claim_rows FROM fact_claim_daily GROUP BY 1) USING (account_no)
JOIN (SELECT account_no, count(*) AS versions FROM dim_account GROUP BY 1) USING (account_no)
"""


def distinct_key_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of origin, service, promotion and status, with nulls as ``MISSING``."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    return grouping.distinct_keys(
        shipments_df, ["origin_depot", "service_code", "promo_code", "status_code"]
    )


KEY_COMBINATIONS_SQL = f"""
SELECT DISTINCT {sql.keys("origin_depot", "service_code", "promo_code", "status_code")} FROM fact_shipment_daily
"""


def add_shipment_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a composite key of origin, service and promotion to each shipment row."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    return grouping.with_composite_key(
        shipments_df, ["origin_depot", "service_code", "promo_code"]
    )


COMPOSITE_KEY_ROWS_SQL = f"""
SELECT {sql.composite_key("origin_depot", "service_code", "promo_code")} AS concated, * FROM fact_shipment_daily
"""


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find composite key collisions between distinct combinations of service, promotion and status."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    return combinations.find_composite_key_collisions(
        shipments_df, ["service_code", "promo_code", "status_code"]
    )


COMPOSITE_COLLISIONS_SQL = f"""
SELECT {sql.composite_key("service_code", "promo_code", "status_code")} AS concated,
       count(DISTINCT [service_code, promo_code, status_code]) AS combinations, count(*) AS row_count,
       if(count(DISTINCT [{sql.key("service_code")}, {sql.key("promo_code")}, {sql.key("status_code")}]) = 1,
          'sentinel', 'separator') AS cause
FROM fact_shipment_daily GROUP BY 1 HAVING combinations > 1
"""


def compute_grouping_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row reduction from grouping by each non-empty subset of the five candidate keys."""
    return combinations.compare_groupings(
        Warehouse(spark, data_dir)[SHIPMENTS], GROUPING_CANDIDATES
    )


def _grouping_set_sizes_sql(columns: tuple[str, ...]) -> str:
    name_exprs = ", ".join(
        f"CASE WHEN grouping({column}) = 0 THEN '{column}' END" for column in columns
    )
    return f"""(
        SELECT column_set, count(*) AS combinations, max(row_count) AS max_rows
        FROM (SELECT concat_ws(',', {name_exprs}) AS column_set, count(*) AS row_count
              FROM (SELECT {sql.keys(*columns)} FROM fact_shipment_daily) GROUP BY CUBE ({", ".join(columns)}))
        WHERE column_set <> '' GROUP BY 1)"""


GROUPING_BENEFIT_SQL = f"""
SELECT *, {_TOTAL_ROWS} / combinations AS rows_per_combination FROM {_grouping_set_sizes_sql(GROUPING_CANDIDATES)}
"""


def choose_grouping_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select join keys to group by, stopping when combinations would average fewer than 10 rows."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    return combinations.choose_grouping(
        shipments_df, SHIPMENT_KEYS, min_rows_per_combination=10
    )


GROUPING_CHOICE_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT string_split(column_set, ',') AS names, combinations FROM {_grouping_set_sizes_sql(SHIPMENT_KEYS)}
), steps AS (
    SELECT 0 AS step_no, '' AS column_name, 0::BIGINT AS combinations, true AS accepted, []::VARCHAR[] AS chosen
    UNION ALL
    SELECT step_no + 1, added, size, 10 * size <= {_TOTAL_ROWS}, names
    FROM (SELECT step_no, names, sets.combinations AS size,
                 list_filter(names, lambda name: NOT list_contains(chosen, name))[1] AS added
          FROM steps JOIN sets ON accepted AND len(names) = step_no + 1 AND list_has_all(names, chosen))
    QUALIFY row_number() OVER (ORDER BY size, added) = 1
)
SELECT step_no, column_name, combinations, accepted FROM steps WHERE step_no > 0
"""
