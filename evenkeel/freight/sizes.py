"""Size reports for shipment key columns and tuning recommendations for every table in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.freight.warehouse import LOAD_COLUMN, SHIPMENT_KEYS, SHIPMENTS, Warehouse
from evenkeel.operators import sizing

# (executor memory, memory overhead) for each container type; None means the setting is unset.
CONTAINERS = {
    "default": (None, None),
    "small": ("7g", "1024"),
    "medium": ("20480m", "2560"),
    "large": ("96G", None),
    "unreadable": ("plenty", "1024"),
}


def partition_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the exact size in bytes of the key columns per load date."""
    return sizing.measure_size(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, [LOAD_COLUMN]
    )


KEY_BYTES_SQL = f"""
SELECT load_date, count(*) AS row_count, sum(bytes)::BIGINT AS key_bytes, max(bytes) AS max_row_bytes,
       sum(bytes) / 2 ** 30 AS size_gb
FROM (SELECT load_date, strlen(concat_ws('|', {", ".join(SHIPMENT_KEYS)})) AS bytes FROM fact_shipment_daily)
GROUP BY ALL
"""


def sample_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns for a reproducible 1% sample of shipments."""
    return sizing.sample_rows(
        Warehouse(spark, data_dir)[SHIPMENTS],
        ["shipment_id", LOAD_COLUMN, *SHIPMENT_KEYS],
    )


def estimate_slice_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the key columns per load date from a 1% sample."""
    return sizing.estimate_size(
        Warehouse(spark, data_dir)[SHIPMENTS], SHIPMENT_KEYS, [LOAD_COLUMN]
    )


def recommend_table_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend memory, shuffle partitions and column batch size from each table's latest measured partition."""
    sizes_df = sizing.latest_measured_size(
        Warehouse(spark, data_dir)["catalog_partitions"]
    )
    return sizing.with_tuning_advice(sizes_df, limit_gb=sizing.CONTAINER_LIMIT_GB)


TUNING_ADVICE_SQL = """
SELECT db_name, table_name, partition_path, total_bytes / 2 ** 30 AS size_gb,
       least(39, greatest(4, ceil(1.2 * size_gb)))::INT AS executor_memory_gb,
       (52 - executor_memory_gb) * 1024 AS overhead_mb,
       greatest(4, ceil(0.1 * size_gb))::INT AS driver_memory_gb,
       least(400, greatest(100, floor(10 * size_gb)))::INT AS shuffle_partitions,
       CASE WHEN size_gb <= 2 THEN 10 WHEN size_gb <= 5 THEN 5 WHEN size_gb <= 10 THEN 3 ELSE 2 END AS batch_size
FROM catalog_partitions WHERE total_bytes >= 0
QUALIFY partition_path = max(partition_path) OVER (PARTITION BY db_name, table_name)
"""


def infer_memory_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each container type's memory limit and recommend per-table memory settings within that limit."""
    container_limits = [
        F.struct(
            F.lit(name).alias("container"),
            F.lit(sizing.container_limit_gb(*settings)).alias("limit_gb"),
        )
        for name, settings in CONTAINERS.items()
    ]
    sizes_df = sizing.latest_measured_size(
        Warehouse(spark, data_dir)["catalog_partitions"]
    )
    tuning_df = sizing.with_tuning_advice(
        sizes_df.select("*", F.inline(F.array(*container_limits))),
        limit_gb=F.col("limit_gb"),
    )
    return tuning_df.select(
        "db_name",
        "table_name",
        "container",
        "size_gb",
        "limit_gb",
        "executor_memory_gb",
        "overhead_mb",
    )


CONTAINER_ADVICE_SQL = f"""
SELECT * EXCLUDE (heap), floor(heap)::INT AS executor_memory_gb, floor((limit_gb - heap) * 1024)::INT AS overhead_mb
FROM (SELECT db_name, table_name, container, size_gb, gb::DOUBLE AS limit_gb,
             least(0.75 * limit_gb, greatest(4, ceil(1.2 * size_gb))) AS heap
      FROM ({TUNING_ADVICE_SQL}),
           (VALUES ('default', 4.5), ('small', 8), ('medium', 22.5), ('large', 96.5), ('unreadable', 52))
           AS containers(container, gb))
"""


def forecast_partition_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's daily partition growth and forecast its partition size 30 days ahead."""
    return sizing.forecast_size(
        Warehouse(spark, data_dir)["catalog_partitions"], days_ahead=30
    )


SIZE_FORECAST_SQL = """
SELECT db_name, table_name, count(*) AS partition_count, regr_slope(y, x) AS gb_per_day,
       greatest(0, regr_intercept(y, x) + 30 * regr_slope(y, x)) AS forecast_gb
FROM (SELECT db_name, table_name, total_bytes / 2 ** 30 AS y,
             created_at::DATE - max(created_at::DATE) OVER (PARTITION BY db_name, table_name) AS x
      FROM catalog_partitions WHERE total_bytes >= 0)
GROUP BY db_name, table_name HAVING min(x) < 0
"""
