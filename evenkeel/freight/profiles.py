"""Column profiling and skew detection for shipments and claims."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.warehouse import (
    CLAIMS,
    LOAD_COLUMN,
    SHIPMENT_KEYS,
    SHIPMENTS,
    Warehouse,
)
from evenkeel.functions.skew import QUARTILES
from evenkeel.jobs import profiling
from evenkeel.operators import encoding, flag_quality, profile
from evenkeel.sources.files import child_path
from evenkeel.sources.scratch import materialize, new_results_folder

CLAIM_KEYS = ("shipment_id", "courier_id", "severity", "filed_on", "reason_code")
MEASURES = ("weight_kg", "charge", "declared_value")

_HASH_CODES = sql.with_text_hash(sql.key_values())
_LATEST_HASH_CODES = sql.with_text_hash(sql.key_values(sql.LATEST_SHIPMENTS))


def profile_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join keys in the latest partition and export the CSV profile, skewed column list and size."""
    with Warehouse(spark, data_dir).as_database(SHIPMENTS) as database:
        return profiling.profile_table(
            database, SHIPMENTS, SHIPMENT_KEYS, new_results_folder(spark, "reports")
        ).profile


LATEST_PROFILE_SQL = sql.profile(_LATEST_HASH_CODES)


def find_skewed_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source columns in the ``shipment_wide`` join spec that are skewed in the latest partition."""
    warehouse = Warehouse(spark, data_dir)
    join_spec = warehouse.sheet("shipment_wide")
    with warehouse.as_database(join_spec.base_table) as database:
        skewed_keys_df = profiling.find_skewed_sheet_keys(join_spec, database).select(
            "column_name", *QUARTILES, "max"
        )
        return materialize(skewed_keys_df, "skewed_keys")


SKEWED_SHEET_KEYS_SQL = f"""
SELECT column_name, p25, p50, p75, "max" FROM {sql.quartiles(_LATEST_HASH_CODES)}
WHERE is_skewed AND column_name IN (
    SELECT join_column_source FROM {sql.CLEAN_SHEETS} WHERE db_name = 'freight' AND spec_name = 'shipment_wide')
"""


def build_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a histogram of each join key in the latest partition, binned by its exported five-number summary."""
    latest_df = Warehouse(spark, data_dir).latest_slice(SHIPMENTS).rows
    output_dir = new_results_folder(spark, "distribution")
    profiling.export_profile(
        profile.profile_keys(latest_df, SHIPMENT_KEYS),
        child_path(output_dir, "profile"),
    )
    return profiling.write_histogram(
        latest_df, child_path(output_dir, "profile"), output_dir
    )


QUARTILE_HISTOGRAM_SQL = f"""
WITH codes AS {_LATEST_HASH_CODES}, bins AS (
    SELECT column_name, unnest([1, 2, 3, 4]) AS bin, unnest(["min", p25, p50, p75]) AS lower_edge,
           unnest([p25, p50, p75, "max"]) AS upper_edge, n
    FROM {sql.quartiles("codes")}
)
SELECT column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (code >= lower_edge AND (code < upper_edge OR bin = 4)) AS row_count, n
FROM bins JOIN codes USING (column_name) GROUP BY ALL
"""


def encode_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shipment row a unique ID and hash-encode its join keys."""
    return encoding.hash_encode(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, keep=["shipment_id"]
    )


def encode_keys_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each shipment row's join keys as exact dense ranks."""
    return encoding.rank_encode(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, keep=["shipment_id"]
    )


DENSE_RANKS_SQL = f"""
SELECT shipment_id,
       {", ".join(f"dense_rank() OVER (ORDER BY {key} NULLS FIRST) AS {key}_rank" for key in SHIPMENT_KEYS)}
FROM fact_shipment_daily
"""


def key_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join keys across all loads, with exact quartiles."""
    return profile.profile_keys(Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS)


KEY_PROFILE_SQL = sql.profile(_HASH_CODES)


def key_profile_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join keys across all loads in one scan, with approximate quartiles (at most 0.1% rank error)."""
    return profile.profile_keys(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, quartiles="sketch"
    )


def key_profile_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join keys by dense rank so the result doesn't depend on a hash function."""
    return profile.profile_key_ranks(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS
    )


RANK_PROFILE_SQL = sql.profile(f"""(
    SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS code
    FROM {sql.key_values()})""")


def key_profile_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the key profile history by load date, marking changes in the skew flag."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    history_df = profiling.update_history(
        shipments_df,
        SHIPMENT_KEYS,
        LOAD_COLUMN,
        new_results_folder(spark, "profile_history"),
    )
    return history_df.select(
        LOAD_COLUMN,
        "column_name",
        "n",
        *QUARTILES,
        "max",
        *profile.FLAG_COLUMNS,
        "flag_changed",
    )


PROFILE_HISTORY_SQL = f"""
SELECT load_date, column_name, n, p25, p50, p75, "max", iqr_skewness, is_skewed,
       is_skewed <> lag(is_skewed) OVER (PARTITION BY column_name ORDER BY load_date) AS flag_changed
FROM {sql.quartiles(_HASH_CODES, "load_date, column_name")}
"""


def key_profile_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the integer, date and string claim keys, hashing each in its native data type."""
    return profile.profile_keys(Warehouse(spark, data_dir)[CLAIMS], CLAIM_KEYS)


_CLAIM_BLOCKS = f"""(
    SELECT column_name, number::VARCHAR AS value, CASE WHEN number IS NOT NULL THEN width END AS bytes,
           [number & 4294967295, (number >> 32) & 4294967295][:width // 4]::UBIGINT[] AS blocks
    FROM (SELECT unnest(['shipment_id', 'courier_id', 'severity', 'filed_on']) AS column_name,
                 unnest([shipment_id, courier_id, severity, filed_on - DATE '1970-01-01']) AS number,
                 unnest([8, 8, 4, 4]) AS width
          FROM fact_claim_daily)
    UNION ALL
    SELECT 'reason_code', reason_code, strlen(reason_code), {sql.text_blocks("reason_code")}
    FROM fact_claim_daily)"""

CLAIM_KEY_PROFILE_SQL = sql.profile(sql.with_hash(_CLAIM_BLOCKS), CLAIM_KEYS)


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile weight, charge and the manually entered declared value, counting invalid numbers as missing."""
    return profile.profile_measures(Warehouse(spark, data_dir)[SHIPMENTS], MEASURES)


_MEASURE_VALUES = r"""(
    SELECT column_name, CASE WHEN isfinite(number) THEN number END AS value, value AS code
    FROM (SELECT unnest(['weight_kg', 'charge', 'declared_value']) AS column_name,
                 unnest([weight_kg, charge::DOUBLE,
                         CASE WHEN regexp_full_match(declared_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                              THEN try_cast(declared_value AS DOUBLE) END]) AS number
          FROM fact_shipment_daily))"""

MEASURE_PROFILE_SQL = sql.profile(_MEASURE_VALUES, MEASURES, nulls="missing_count")


def skew_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the skew flag detects hot keys (at least 5% of rows) for each load date and key column."""
    return flag_quality.audit_flags(
        Warehouse(spark, data_dir)[SHIPMENTS],
        SHIPMENT_KEYS,
        [LOAD_COLUMN],
        hot_percent=5,
    )


_FLAG_EVIDENCE = f"""(
    SELECT * FROM {sql.quartiles(_HASH_CODES, "load_date, column_name")}
    JOIN (SELECT load_date, column_name, max(row_count) AS top_rows
          FROM (SELECT load_date, column_name, value, count(*) AS row_count FROM {sql.key_values()} GROUP BY ALL)
          GROUP BY ALL) USING (load_date, column_name))"""

FLAG_AUDIT_SQL = f"""
SELECT load_date, column_name, n, is_skewed, top_rows / n AS top_share,
       CASE WHEN 20 * top_rows >= n THEN if(is_skewed, 'caught', 'missed')
            ELSE if(is_skewed, 'false_alarm', 'even') END AS verdict
FROM {_FLAG_EVIDENCE}
"""


def learn_skew_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the skew threshold to detect hot keys (at least 20% of a load), testing on the last three loads."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    return flag_quality.score_thresholds(
        shipments_df, SHIPMENT_KEYS, LOAD_COLUMN, hot_percent=20, test_partitions=3
    )


THRESHOLD_SCORES_SQL = f"""
WITH examples AS (
    SELECT *, dense_rank() OVER (ORDER BY load_date DESC) <= 3 AS is_test FROM {_FLAG_EVIDENCE}
), trials AS (
    SELECT t::INT AS threshold_pct, is_test,
           (100 * abs(p75 + p25 - 2 * p50) > t * (p75 - p25) OR (p75 = p25 AND "max" > p50))
               <> (5 * top_rows >= n) AS wrong
    FROM range(5, 100, 5) thresholds(t) LEFT JOIN examples ON true
), scores AS (
    SELECT threshold_pct, count(*) FILTER (wrong AND NOT is_test) AS train_errors,
           count(*) FILTER (wrong AND is_test) AS test_errors
    FROM trials GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY train_errors, abs(threshold_pct - 50), threshold_pct) = 1 AS chosen
FROM scores
"""


def rolling_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join keys over a trailing window of seven loads, using stored summaries."""
    shipments_df = Warehouse(spark, data_dir)[SHIPMENTS]
    summaries = profiling.update_summaries(
        shipments_df, SHIPMENT_KEYS, LOAD_COLUMN, new_results_folder(spark, "summaries")
    )
    return profiling.compute_rolling_profile(summaries, LOAD_COLUMN, length=7)


def sampled_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate join key skew from a 1% sample of all loads."""
    return profile.profile_sample(Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS)
