"""Streaming skew monitors: a running key profile and daily hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text, named, quote
from evenkeel.operators import summaries
from evenkeel.operators.columns import column_name, require_columns, stack_columns
from evenkeel.operators.lookups import unique_names
from evenkeel.operators.profile import as_profile
from evenkeel.sources.parquet import empty_frame
from evenkeel.sources.scratch import materialize
from evenkeel.sources.versioned import VersionedTable, partition_labels
from evenkeel.streaming.runner import start, table_path

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ProfileStream:
    """Incrementally updates the key profile of each partition.

    The output table holds one bounded summary per partition and column. Each batch is reduced to partial summaries,
    so no single task processes a whole partition. These are merged with the summaries of affected partitions only.
    """

    rows: DataFrame
    columns: Sequence[str]
    partition_column: str
    output: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        require_columns(self.rows, self.columns)
        input_df = self.rows.select(
            *map(quote, unique_names([self.partition_column, *self.columns]))
        )
        return start(input_df, self.output, self.write_batch, interval=interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the profiles affected by a micro-batch, unless the batch is already committed."""
        table = self._table()
        group_by = [self.partition_column]
        if table.notes().get("batch_id") == batch_id:
            return
        partials_df = materialize(
            summaries.partial_summaries(batch_df, self.columns, group_by), "lanes"
        )
        existing_df = table.read(
            partition_labels(partials_df, self.partition_column),
            default=partials_df.schema,
        )
        merged_df = summaries.merge(
            partials_df.unionByName(existing_df, allowMissingColumns=True), group_by
        )
        table.replace_partitions(merged_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the latest committed profiles."""
        group_by = [self.partition_column]
        empty_df = empty_frame(self.rows.sparkSession, self.rows.schema)
        summaries_df = self._table().read(
            default=summaries.summarize(empty_df, self.columns, group_by).schema
        )
        return as_profile(summaries.finalize_statistics(summaries_df), group_by)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.rows.sparkSession, table_path(self.output), self.partition_column
        )


@dataclass(frozen=True)
class HotKeyStream:
    """Publishes the keys that account for at least ``hot_percent`` of a day's rows, by event time.

    The streaming state holds exact counts per day and key. A key's share can only increase in a batch that
    contains it, so each batch evaluates only the updated keys and the previous hot keys.
    ``state_partitions`` defaults to the session's shuffle partition count and is fixed at the first start.
    """

    rows: DataFrame
    columns: Sequence[str]
    time_column: str
    output: str
    hot_percent: float = 2
    state_partitions: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        if not 0 < self.hot_percent <= 100:
            raise InputError(
                f"the share must be above 0 and at most 100 percent, not {self.hot_percent}"
            )
        settings = _rocksdb_settings(
            self.rows.sparkSession
        ) | _state_partition_settings(self.state_partitions)
        return start(
            self._counts(),
            self.output,
            self.write_batch,
            mode="update",
            interval=interval,
            settings=settings,
        )

    def write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Recompute and publish the hot keys from a micro-batch's updated counts."""
        day_total = F.when(F.isnull("column_name"), F.col("row_count"))
        counts_df = (
            materialize(updates_df, "updated_counts")
            .withColumn("day_rows", day_total)
            .unionByName(self.read())
        )
        # Counts only increase, so the maximum is the latest. One row per day keeps the broadcast small.
        daily_totals_df = counts_df.groupBy("day").agg(
            F.max("day_rows").alias("day_rows")
        )
        hot_keys_df = (
            counts_df.drop("day_rows")
            .join(F.broadcast(daily_totals_df), "day")
            .filter(
                F.isnotnull("column_name")
                & (F.col("row_count") * 100 >= F.col("day_rows") * self.hot_percent)
            )
            .repartition("column_name")
            .groupBy("day", "column_name", "key_value")
            .agg(
                F.max("row_count").alias("row_count"),
                F.max("day_rows").alias("day_rows"),
            )
        )
        self._table().replace_partitions(hot_keys_df, self.columns)

    def read(self) -> DataFrame:
        """Read the latest committed hot keys."""
        return self._table().read(default=self._schema())

    def _counts(self) -> DataFrame:
        """Count rows per day, column and key. The row with a null ``column_name`` holds the daily total."""
        require_columns(self.rows, self.columns)
        dated_df = self.rows.withColumn(
            "_day", F.to_date(named(self.time_column))
        ).filter(F.isnotnull("_day"))
        return (
            stack_columns(
                dated_df,
                [*map(key_text, self.columns), F.lit("")],
                "key_value",
                ["_day"],
            )
            .groupBy("_day", "column_no", "key_value")
            .agg(F.count("*").alias("row_count"))
            .select(
                F.col("_day").alias("day"),
                column_name(self.columns),
                "key_value",
                "row_count",
            )
        )

    def _schema(self) -> StructType:
        return self._counts().withColumn("day_rows", F.col("row_count")).schema

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.rows.sparkSession, table_path(self.output), "column_name"
        )


def _state_partition_settings(num_partitions: int | None) -> dict[str, str]:
    """Return the state partition count setting. Each partition writes files every batch; Spark never coalesces them."""
    return (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )


def _rocksdb_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings that are not already set on the session.

    The default state store keeps all state on the heap, and exact counts grow with key cardinality.
    """
    return {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
