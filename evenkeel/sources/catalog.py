"""Catalog table utilities: find and read the latest partition, and save results."""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import dropwhile
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import InputError, NoPartitionError
from evenkeel.functions.keys import named, quote, to_sql_literal
from evenkeel.functions.paths import PARTITION_HEADING, level_value, path_levels
from evenkeel.operators.columns import require_columns
from evenkeel.sources import files
from evenkeel.sources.parquet import empty_frame
from evenkeel.sources.scratch import new_results_folder

log = logging.getLogger(__name__)

_TABLE_ENTRY_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*(\.parquet)?")

# Partition spec: maps each partition column to its string value, outermost column first.
Partition = Mapping[str, str]


class PartitionSlice(NamedTuple):
    """A table's latest partition spec and its rows, or None and an empty DataFrame before the first load."""

    partition: Partition | None
    rows: DataFrame


class PartitionedTables(Protocol):
    """A named collection of tables loaded by partition, which need not be registered in a catalog."""

    spark: SparkSession
    name: str

    def __getitem__(self, table: str) -> DataFrame: ...

    def __contains__(self, table: str) -> bool: ...

    def latest_slice(self, table: str) -> PartitionSlice: ...


def filter_partition(df: DataFrame, partition: Partition) -> DataFrame:
    """Filter to one partition. Values are cast to the column types to enable partition pruning."""
    for column, value in partition.items():
        (field,) = df.select(named(column)).schema
        df = df.filter(named(column) == F.lit(value).cast(field.dataType))
    return df


def filter_loads(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Filter to rows whose partition column matches one of ``values``, given as strings."""
    (field,) = df.select(named(column)).schema
    return df.filter(
        named(column).isin([F.lit(value).cast(field.dataType) for value in values])
    )


def _max_partition(df: DataFrame) -> Partition | None:
    """Return the maximum partition with no null values. Comparison is typed, so day 10 sorts after day 9."""
    cols = [named(column) for column in df.columns]
    non_null_df = df.filter(
        " AND ".join(f"{quote(column)} IS NOT NULL" for column in df.columns)
    )
    sorted_df = non_null_df.orderBy(*(col.desc() for col in cols)).select(
        *(col.cast("string") for col in cols)
    )
    rows = sorted_df.take(1)
    return dict(zip(df.columns, rows[0])) if rows else None


def latest_slice(df: DataFrame, columns: Sequence[str]) -> PartitionSlice:
    """Return the latest slice when the partition columns are regular columns, scanning only those to find it."""
    partition = (
        _max_partition(df.select(*map(quote, columns)).distinct()) if columns else {}
    )
    return PartitionSlice(
        partition, df.limit(0) if partition is None else filter_partition(df, partition)
    )


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are read with ``database[table]``."""

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, folder: str) -> "Database":
        """Return the database, creating it in ``folder`` if it doesn't exist."""
        location = to_sql_literal(files.qualify_path(spark, folder))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {location}")
        return cls(spark, name)

    @classmethod
    def from_folder(cls, spark: SparkSession, name: str, folder: str) -> "Database":
        """Return a database with a table registered for each ``<table>`` or ``<table>.parquet`` in ``folder``.

        Use this to query a folder of Parquet tables without a metastore. Tables already in the
        database are left unchanged.
        """
        entries = [
            entry
            for entry in files.list_names(spark, folder)
            if _TABLE_ENTRY_PATTERN.fullmatch(entry)
        ]
        if not entries:
            raise InputError(f"there is no table in {folder}")
        database = cls.create(spark, name, folder)
        for entry in entries:
            table = entry.removesuffix(".parquet")
            if table not in database:
                database.register(table, f"{folder}/{entry}")
        return database

    def register(
        self,
        table: str,
        path: str,
        schema_ddl: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register an external Parquet table. Declaring the schema and partitioning skips schema inference."""
        location = to_sql_literal(files.qualify_path(self.spark, path))
        columns = f"({schema_ddl})" if schema_ddl else ""
        layout = (
            f"PARTITIONED BY ({', '.join(map(quote, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} {columns} USING parquet {layout} LOCATION {location}"
        )
        if partition_by or (not schema_ddl and self.partition_columns(table)):
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{quote(self.name)}.{quote(table)}"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self._existing(table))

    def __contains__(self, table: str) -> bool:
        try:
            return self.spark.catalog.tableExists(self.qualified(table))
        except AnalysisException:
            return False

    def _existing(self, table: str) -> str:
        if table not in self:
            raise InputError(f"database {self.name} has no table {table}")
        return self.qualified(table)

    def partition_columns(self, table: str) -> list[str]:
        """Return the table's partition columns, outermost first."""
        # Unlike Catalog.listColumns, DESCRIBE TABLE does not trigger a Spark job.
        lines = [
            row.col_name
            for row in self.spark.sql(
                f"DESCRIBE TABLE {self._existing(table)}"
            ).collect()
        ]
        partition_section = dropwhile(lambda line: line != PARTITION_HEADING, lines)
        return [line for line in partition_section if not line.startswith("# ")]

    def partitions(self, table: str, columns: Sequence[str]) -> DataFrame:
        """List the table's partitions from the catalog, with one typed column per partition column.

        No data files are read. The null partition and values that cannot be cast to the
        column type are returned as null.
        """
        schema = self[table].schema
        levels = path_levels("partition")
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").select(
            *(
                level_value(F.get(levels, depth))
                .try_cast(schema[column].dataType)
                .alias(column)
                for depth, column in enumerate(columns)
            )
        )

    def latest_partition(self, table: str) -> Partition:
        """Return the latest partition spec. For an unpartitioned table it is empty and matches every row."""
        columns = self.partition_columns(table)
        if not columns:
            return {}
        partition = _max_partition(self.partitions(table, columns))
        if partition is None:
            raise NoPartitionError(
                f"{self.name}.{table} has no partition without a null value"
            )
        return partition

    def latest_slice(self, table: str) -> PartitionSlice:
        """Return the latest slice for a scheduled job. Unlike ``read_latest``, this accepts a table not yet loaded."""
        try:
            partition = self.latest_partition(table)
        except NoPartitionError as error:
            log.warning("%s, so its latest slice is empty", error)
            return PartitionSlice(None, self[table].limit(0))
        return PartitionSlice(partition, filter_partition(self[table], partition))

    def read_latest(
        self, table: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table's latest partition, optionally selecting only ``columns``."""
        df = filter_partition(self[table], self.latest_partition(table))
        if columns is None:
            return df
        require_columns(df, columns, f"{self.name}.{table}")
        return df.select(*map(quote, columns))


@dataclass(frozen=True)
class OutputPlace:
    """A job's output location: a database for table metadata and a folder for data files."""

    database: Database
    folder: str

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> "OutputPlace":
        """Create an empty database in its own ``new_results_folder`` to isolate each run."""
        folder = new_results_folder(spark, prefix)
        return cls(
            Database.create(spark, f"{prefix}_{uuid.uuid4().hex[:12]}", folder), folder
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator["OutputPlace"]:
        """Yield a ``new`` output location and drop it on exit. Files of tables that were only registered are kept."""
        output = cls.new(spark, prefix)
        try:
            yield output
        finally:
            spark.sql(f"DROP DATABASE {quote(output.database.name)} CASCADE")

    def save(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite a Parquet table, even a partially written one, and read it back."""
        spark = self.database.spark
        df.write.saveAsTable(
            self.database.qualified(table),
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=files.qualify_path(spark, files.child_path(self.folder, table)),
            partitionOverwriteMode="static",
        )
        if partition_by:
            # Without statistics, Spark assumes a partitioned table is too large to broadcast.
            spark.sql(
                f"ANALYZE TABLE {self.database.qualified(table)} COMPUTE STATISTICS NOSCAN"
            )
        return self.database[table]

    def clear(self, table: str) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if table in self.database:
            self.save(
                empty_frame(self.database.spark, self.database[table].schema), table
            )
