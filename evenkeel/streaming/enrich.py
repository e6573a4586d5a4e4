"""Streaming enrichment: apply lookups to every row, or once per new key combination."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.errors import InputError
from evenkeel.functions.keys import quote
from evenkeel.operators.columns import require_unused_column_name
from evenkeel.operators.grouping import distinct_keys, require_groupable
from evenkeel.operators.joins import with_file_position, anti_join_keys
from evenkeel.operators.lookups import (
    Lookup,
    TableProvider,
    apply_lookups,
    result_schema,
    source_columns,
    unique_names,
)
from evenkeel.sources.parquet import partition_folders
from evenkeel.sources.versioned import PARTS_PER_MERGE, WRITE_ID_COLUMN, VersionedTable
from evenkeel.streaming.runner import start, table_path

_TIER_COLUMN = "compaction_tier"


@dataclass(frozen=True)
class EnrichStream:
    """Enriches incoming rows and appends them to a partitioned table.

    Each micro-batch uses batch joins, so hot keys are salted if a dimension is large. Small batches are compacted
    ``parts_per_merge`` at a time, so the number of folders to scan grows with table size rather than age.
    """

    rows: DataFrame
    lookups: Sequence[Lookup]
    tables: TableProvider
    partition_column: str
    output: str
    keep: Sequence[str] | None = None
    parts_per_merge: int = PARTS_PER_MERGE

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        if any(lookup.keeps_dimension for lookup in self.lookups):
            raise InputError(
                "a stream never knows that a dimension row stays unmatched; use left or inner lookups"
            )
        if self.partition_column not in self._kept:
            raise InputError(
                f"the partition column {self.partition_column} must be among the kept columns"
            )
        if partition_folders(
            self.rows.sparkSession, table_path(self.output), self.partition_column
        ):
            raise InputError(
                f"{table_path(self.output)} holds a table without versions; give the stream a new output"
            )
        # File metadata is unavailable inside a micro-batch, so capture file positions first.
        input_df = with_file_position(
            self.rows, unique_names([*self._kept, *source_columns(self.lookups)])
        )
        require_unused_column_name(input_df, WRITE_ID_COLUMN)
        return start(input_df, self.output, self.write_batch, interval=interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich and append a micro-batch unless it is already committed, then compact the table."""
        table = self.table()
        if table.notes().get("batch_id") != batch_id:
            table.append(
                apply_lookups(batch_df, self.lookups, self.tables, self._kept),
                batch_id=batch_id,
            )
        table.compact(self.parts_per_merge)

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        return self.table().read(
            default=result_schema(self.rows, self.lookups, self.tables, self._kept)
        )

    def table(self) -> VersionedTable:
        """Return the output table, for reading individual partitions or listing folders replaced by compaction."""
        return VersionedTable(
            self.rows.sparkSession, table_path(self.output), self.partition_column
        )

    @property
    def _kept(self) -> Sequence[str]:
        return self.rows.columns if self.keep is None else self.keep


@dataclass(frozen=True)
class CombinationStream:
    """Incrementally updates a grouped table by looking up only new key combinations.

    The table itself tracks which keys have been seen. Each batch is reduced to its distinct combinations
    before any shuffle, whereas streaming deduplication would send all rows of a hot key to one task.
    Batches are compacted into power-of-two tiers, so a million batches need at most twenty folders.
    """

    rows: DataFrame
    columns: Sequence[str]
    lookups: Sequence[Lookup]
    tables: TableProvider
    output: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        require_groupable(self.lookups)
        keys_df = self.rows.select(*map(quote, self.columns))
        require_unused_column_name(keys_df, _TIER_COLUMN)
        return start(keys_df, self.output, self.write_batch, interval=interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert a micro-batch's new key combinations, unless the batch is already committed."""
        table = self._table()
        if table.notes().get("batch_id") == batch_id:
            return
        seen_df = self.read().select(*map(quote, self.columns))
        new_df = apply_lookups(
            anti_join_keys(distinct_keys(batch_df, self.columns), seen_df),
            self.lookups,
            self.tables,
        )
        target_tier = (batch_id ^ (batch_id + 1)).bit_length() - 1
        tiers_to_merge = [str(tier) for tier in range(target_tier + 1)]
        merged_df = new_df.unionByName(self._stored(tiers_to_merge)).withColumn(
            _TIER_COLUMN, F.lit(target_tier)
        )
        table.replace_partitions(
            merged_df.hint("rebalance"), tiers_to_merge, batch_id=batch_id
        )

    def read(self) -> DataFrame:
        """Read all key combinations committed so far, with their lookup results."""
        return self._stored()

    def _stored(self, tiers: Sequence[str] | None = None) -> DataFrame:
        schema = result_schema(
            distinct_keys(self.rows, self.columns), self.lookups, self.tables
        )
        return self._table().read(tiers, default=schema).drop(_TIER_COLUMN)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.rows.sparkSession, table_path(self.output), _TIER_COLUMN
        )
