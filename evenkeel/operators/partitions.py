"""Find the latest partition of every table in a warehouse.

``partitions`` is the catalog's partition list: one row per ``db_name``, ``table_name`` and
``partition_path``. The latest partition is computed with ``max``, which Spark partially aggregates
in each task, so even a very long partition list is never sorted or shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.paths import (
    NULL_PARTITION,
    level_name,
    level_value,
    path_filter,
    path_levels,
    stored_value,
    unescape_partition_value,
)
from evenkeel.operators.descriptions import TABLE_KEY, integer_columns
from evenkeel.operators.joins import skew_aware_join, measured

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def parse_partition_values(partitions: DataFrame) -> DataFrame:
    """Return one row per partition path level, with its ``ordinal``, column name and decoded value."""
    level = F.col("level")
    levels = F.posexplode(path_levels("partition_path")).alias("depth", "level")
    return partitions.select(*TABLE_KEY, "partition_path", levels).select(
        *TABLE_KEY,
        "partition_path",
        (F.col("depth") + 1).alias("ordinal"),
        level_name(level).alias("column_name"),
        level_value(level).alias("partition_value"),
    )


def latest_partition_by_text(partitions: DataFrame) -> DataFrame:
    """Return each table's lexicographically greatest path and the matching partition filter.

    This is the latest partition only if values are zero-padded and non-null: ``mon=9`` sorts after ``mon=10``.
    """
    return (
        partitions.groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("partition_count"),
            F.max("partition_path").alias("latest_path"),
        )
        .withColumn("partition_filter", path_filter("latest_path"))
    )


def latest_partition_by_type(
    partitions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return each table's latest path, comparing integer partition columns numerically.

    Paths with a null or malformed level are ignored and counted in ``skipped``. ``text_order_differs``
    flags the tables for which ``latest_partition_by_text`` returns a different partition.
    """
    # A table has only a few distinct partition schemes, such as yr/mon, so resolve types once per scheme.
    partition_scheme = F.lower(F.regexp_replace("partition_path", "=[^/]*", ""))
    paths = partitions.select(
        *TABLE_KEY, "partition_path", partition_scheme.alias("names")
    )
    integer_positions = measured(
        _integer_level_positions(paths, descriptions), "integer_depths"
    )
    values = F.transform(path_levels("partition_path"), stored_value)
    ranked = skew_aware_join(
        paths, integer_positions, [*TABLE_KEY, "names"], "left"
    ).withColumn("ranks", F.transform(values, _rank))
    # Arrays compare element by element, and a path sorts before any longer path that it is a prefix of.
    candidate = F.when(
        F.forall("ranks", F.isnotnull), F.struct("ranks", "partition_path")
    )
    latest = F.max("candidate")["partition_path"]
    return (
        ranked.withColumn("candidate", candidate)
        .groupBy(*TABLE_KEY)
        .agg(
            latest.alias("latest_path"),
            F.count_if(F.isnull("candidate")).alias("skipped"),
            (~latest.eqNullSafe(F.max("partition_path"))).alias("text_order_differs"),
        )
    )


def _integer_level_positions(paths: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the positions of the integer-typed levels for each table and partition scheme (``names``)."""
    partition_schemes = paths.select(*TABLE_KEY, "names").distinct()
    levels = partition_schemes.select(
        "*", F.posexplode(path_levels("names")).alias("depth", "column_name")
    )
    return (
        skew_aware_join(
            levels,
            measured(integer_columns(descriptions), "integer_columns"),
            [*TABLE_KEY, "column_name"],
        )
        .groupBy(*TABLE_KEY, "names")
        .agg(F.collect_list("depth").alias("integer_depths"))
    )


def _rank(stored: Column, depth: Column) -> Column:
    """Return a partition value's sort key, or null if it is invalid. Nulls sort first, so numbers precede strings."""

    def build_sort_key(text: Column, number: Column) -> Column:
        return F.struct(
            text.cast("string").alias("text"), number.cast("long").alias("number")
        )

    numeric_key = F.when(
        stored.rlike(_INTEGER_PATTERN), build_sort_key(F.lit(None), stored)
    )
    string_key = F.when(
        stored != NULL_PARTITION,
        build_sort_key(unescape_partition_value(stored), F.lit(None)),
    )
    return F.when(F.array_contains("integer_depths", depth), numeric_key).otherwise(
        string_key
    )
