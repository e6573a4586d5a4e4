"""Path-based Parquet tables with full or per-partition overwrite."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.functions.keys import quote
from evenkeel.sources import files


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, even a partially written one, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """A folder with one subfolder per table, for tables not registered in a catalog."""

    spark: SparkSession
    folder: str

    def save(self, df: DataFrame, table: str) -> DataFrame:
        """Create or overwrite a table and read it back."""
        return replace_table(df, files.child_path(self.folder, table))

    def clear(self, table: str) -> None:
        """Truncate the table if it exists, preserving its schema."""
        path = files.child_path(self.folder, table)
        if any(
            name.endswith(".parquet") for name in files.list_names(self.spark, path)
        ):
            self.save(
                empty_frame(self.spark, self.spark.read.parquet(path).schema), table
            )


def replace_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=list(columns)
    )


def replace_listed_partitions(
    df: DataFrame, path: str, column: str, values: Collection[str]
) -> None:
    """Like ``replace_partitions``, but also truncate partitions in ``values`` that have no rows in ``df``."""
    spark = df.sparkSession
    folders = [
        f"{path}/{name}"
        for value, name in partition_folders(spark, path, column).items()
        if value in values
    ]
    previous_files = {folder: files.list_names(spark, folder) for folder in folders}
    replace_partitions(df, path, [column])
    for folder, file_names in previous_files.items():
        if files.list_names(spark, folder) == file_names:
            empty_frame(spark, df.drop(column).schema).write.parquet(
                folder, mode="overwrite"
            )


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each stored value of the top-level partition column, as a string, to its folder name."""
    folders = {}
    for name in files.list_names(spark, path):
        key, _, value = name.partition("=")
        if unquote(key).lower() == column.lower():
            folders[unquote(value)] = name
    return folders


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in schema order, or return an empty DataFrame if it doesn't exist.

    The schema is explicit because Spark would otherwise infer partition column types from
    the folder names and read ``2025-12-01`` as a date.
    """
    if not files.exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(quote, schema.names))
