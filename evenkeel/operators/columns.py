"""Helpers to validate column lists and to unpivot columns so that one aggregation covers them all."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.functions.keys import named, quote


def require_columns(
    df: DataFrame, columns: Sequence[str], label: str = "the input"
) -> None:
    """Raise ``InputError`` unless ``columns`` is a non-empty list of distinct columns of ``df``."""
    if isinstance(columns, str) or not columns:
        raise InputError(f"a list of at least one column of {label} is needed")
    if len({column.lower() for column in columns}) < len(columns):
        raise InputError(f"a column is listed twice: {', '.join(columns)}")
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise InputError(f"{label} has no column {', '.join(missing)}")


def require_unused_column_name(df: DataFrame, name: str) -> None:
    """Raise ``InputError`` if the output column ``name`` would collide with an existing column."""
    if name.lower() in map(str.lower, df.columns):
        raise InputError(
            f"the column name {name} is needed for the result; rename the input's column"
        )


def with_group_columns(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Copy the ``by`` columns to aliases that avoid internal column names; also return the alias-to-name mapping."""
    group_aliases = {f"_group_{index}": column for index, column in enumerate(by)}
    return (
        df.withColumns(
            {alias: named(column) for alias, column in group_aliases.items()}
        ),
        group_aliases,
    )


def stack_columns(
    df: DataFrame, exprs: Sequence[Column], alias: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``exprs`` into rows holding the ``by`` columns, a zero-based ``column_no`` and the value.

    An index is cheaper to group by than a name; ``column_name`` restores the names afterwards.
    """
    return df.select(
        *map(quote, by), F.posexplode(F.array(*exprs)).alias("column_no", alias)
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` of a stacked DataFrame back to its column name."""
    return F.get(F.lit(list(columns)), F.col("column_no")).alias("column_name")


def column_numbers(spark: SparkSession, num_columns: int) -> DataFrame:
    """Return one ``column_no`` row per column, so that aggregating empty input still yields every group."""
    return spark.range(num_columns, numPartitions=1).select(
        F.col("id").cast("int").alias("column_no")
    )


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery that reads none of its columns."""
    return df.select(F.count("*")).scalar()


def small_frame(spark: SparkSession, rows: Sequence[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from a few result rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
