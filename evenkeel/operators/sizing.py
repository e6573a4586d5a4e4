"""Measure and forecast data sizes, and recommend Spark resource settings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import named, quote
from evenkeel.operators.columns import require_columns, total

GIB = 2**30
SAMPLE_RATIO = 0.01
SAMPLE_SEED = 42

# Sizing rules: memory in GB per GB of data, shuffle partition count, and columns per batch by size in GB.
CONTAINER_LIMIT_GB = 52
DEFAULT_MEMORY, DEFAULT_OVERHEAD = "4096m", "512"
HEAP_SHARE_OF_CONTAINER = 0.75
MIN_MEMORY_GB = 4
MEMORY_PER_GB = {"executor_memory_gb": 1.2, "driver_memory_gb": 0.1}
PARTITIONS_PER_GB = 10
MIN_PARTITIONS, MAX_PARTITIONS = 100, 400
BATCH_SIZE_BY_MAX_GB = {2: 10, 5: 5, 10: 3}
MIN_BATCH_SIZE = 2


def _check_ratio(ratio: float) -> None:
    if not 0 < ratio <= 1:
        raise InputError(f"the sample ratio must be above 0 and at most 1, not {ratio}")


def row_bytes(columns: Sequence[str | Column]) -> Column:
    """Return the UTF-8 byte length of a row's non-null values, concatenated with a one-byte separator."""
    return F.octet_length(
        F.concat_ws("|", *(named(column).cast("string") for column in columns))
    ).cast("long")


def sample_rows(
    frame: DataFrame,
    columns: Sequence[str],
    ratio: float = SAMPLE_RATIO,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample each row with probability ``ratio``. The result is reproducible for the same seed and files."""
    require_columns(frame, columns)
    _check_ratio(ratio)
    return frame.select(*map(quote, columns)).sample(float(ratio), seed)


def measure_size(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact size in bytes of the columns serialized as text, per ``by`` group."""
    require_columns(frame, columns)
    sizes = frame.select(*map(quote, by), row_bytes(columns).alias("_bytes"))
    return sizes.groupBy(*map(quote, by)).agg(
        F.count("*").alias("row_count"),
        total("_bytes").alias("key_bytes"),
        F.max("_bytes").alias("max_row_bytes"),
        (total("_bytes") / GIB).alias("size_gb"),
    )


def estimate_size(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    ratio: float = SAMPLE_RATIO,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate the size reported by ``measure_size`` from a sample.

    Rows are marked as sampled rather than filtered, so groups with no sampled rows are still
    reported in the same pass.
    """
    require_columns(frame, columns)
    sizes = frame.select(
        *map(quote, by), sampled_bytes(columns, ratio, seed).alias("_bytes")
    )
    return sizes.groupBy(*map(quote, by)).agg(
        *size_estimate_columns(F.count("_bytes"), total("_bytes"), ratio)
    )


def sampled_bytes(
    columns: Sequence[str], ratio: float, seed: int = SAMPLE_SEED
) -> Column:
    """Return ``row_bytes`` for rows sampled with probability ``ratio``, and null for all others."""
    _check_ratio(ratio)
    return F.when(F.rand(seed) < ratio, row_bytes(columns))


def size_estimate_columns(
    sample_rows: Column, sample_bytes: Column, ratio: float
) -> list[Column]:
    """Build the size report columns by extrapolating from sample totals."""
    estimate = F.round(sample_bytes / ratio).cast("long")
    return [
        sample_rows.alias("sample_rows"),
        estimate.alias("est_bytes"),
        (estimate / GIB).alias("est_gb"),
    ]


def container_limit_gb(memory: str | None, overhead: str | None) -> float:
    """Return executor memory plus overhead in GB, or ``CONTAINER_LIMIT_GB`` if either can't be parsed.

    Each setting is a whole number of GB (``g``) or MB (``m``, or no unit), or None to use its default.
    """
    settings = (
        DEFAULT_MEMORY if memory is None else memory,
        DEFAULT_OVERHEAD if overhead is None else overhead,
    )
    sizes = [
        re.fullmatch(r"([0-9]+)(?:([gm])b?)?", setting.strip().lower())
        for setting in settings
    ]
    if not all(sizes):
        return float(CONTAINER_LIMIT_GB)
    return sum(int(size[1]) / (1 if size[2] == "g" else 1024) for size in sizes)


def session_limit_gb(spark: SparkSession) -> float:
    """Return ``container_limit_gb`` for the running session's executor settings."""
    memory, overhead = (
        spark.conf.get(key, None)
        for key in ("spark.executor.memory", "spark.executor.memoryOverhead")
    )
    return container_limit_gb(memory, overhead)


def with_tuning_advice(
    sizes: DataFrame,
    size_column: str = "size_gb",
    limit_gb: float | Column | None = None,
) -> DataFrame:
    """Add recommended launch settings based on each row's size in GB.

    ``limit_gb`` is the memory limit per executor container and defaults to that of the session's
    executors. The settings are only reported: memory cannot be changed in a running session.
    """
    if limit_gb is None:
        limit_gb = session_limit_gb(sizes.sparkSession)
    if not isinstance(limit_gb, Column) and limit_gb <= 0:
        raise InputError(f"the memory limit must be positive, not {limit_gb}")
    size = named(size_column)
    memory = {
        name: F.greatest(F.ceil(size * factor), F.lit(MIN_MEMORY_GB))
        for name, factor in MEMORY_PER_GB.items()
    }
    heap = F.least(
        memory["executor_memory_gb"], F.lit(limit_gb * HEAP_SHARE_OF_CONTAINER)
    )
    num_partitions = F.greatest(
        F.floor(size * PARTITIONS_PER_GB), F.lit(MIN_PARTITIONS)
    )
    batch_sizes = [
        F.when(size <= max_gb, batch_size)
        for max_gb, batch_size in BATCH_SIZE_BY_MAX_GB.items()
    ]
    recommendations = {
        "executor_memory_gb": heap,
        "overhead_mb": (limit_gb - heap) * 1024,
        "driver_memory_gb": memory["driver_memory_gb"],
        "shuffle_partitions": F.least(num_partitions, F.lit(MAX_PARTITIONS)),
        "batch_size": F.coalesce(*batch_sizes, F.lit(MIN_BATCH_SIZE)),
    }
    return sizes.withColumns(
        {name: value.cast("int") for name, value in recommendations.items()}
    )


def _filter_measured_partitions(partitions: DataFrame) -> DataFrame:
    """Drop partitions without size statistics, for which the catalog reports a null or negative size."""
    return partitions.filter(F.col("total_bytes") >= 0)


def latest_measured_size(partitions: DataFrame) -> DataFrame:
    """Return the path and size of each table's lexicographically last partition that has size statistics."""
    latest = F.max(F.struct("partition_path", "total_bytes")).alias("latest")
    return (
        _filter_measured_partitions(partitions)
        .groupBy("db_name", "table_name")
        .agg(latest)
        .select(
            "db_name",
            "table_name",
            "latest.partition_path",
            (F.col("latest.total_bytes") / GIB).alias("size_gb"),
        )
    )


def forecast_size(partitions: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Forecast each table's partition size ``days_ahead`` days past its last measured partition.

    Uses linear regression on the creation date. Tables with only one date have no trend and are excluded.
    """
    points = _filter_measured_partitions(partitions).withColumns(
        {
            "day": F.unix_date(F.to_date("created_at")),
            "size_gb": F.col("total_bytes") / GIB,
        }
    )
    slope = F.regr_slope("size_gb", "day")
    # A least-squares line passes through the mean of the points.
    forecast = F.avg("size_gb") + slope * (F.max("day") + days_ahead - F.avg("day"))
    return (
        points.groupBy("db_name", "table_name")
        .agg(
            F.count("*").alias("partition_count"),
            slope.alias("gb_per_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_gb"),
            (F.max("day") > F.min("day")).alias("has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )
