"""Hash-partitioned count tables that aggregate key counts across blocks and join the totals back.

Each row is a cell: the sorted keys of one block in one hash bucket, compressed to about four bytes each, along
with their counts. Storing one row per key would take several times the size of the corpus.

A block is split into at most ``fan_out`` cells; otherwise cells would shrink to single keys as the corpus grows.
When more buckets are needed, groups of blocks are aggregated within each coarse bucket and repartitioned, and the
totals propagate back through the same levels. Each task therefore holds only a few blocks' worth of keys, regardless
of corpus size.
"""

import math
from dataclasses import dataclass, replace
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenkeel.llm.words import mark_run_starts

# Approximate size of a leaf bucket, in blocks' worth of keys per table.
BLOCKS_PER_BUCKET = 3
# Size of the hash space within a leaf bucket. A few keys per million collide, regardless of corpus size.
KEYS_PER_BUCKET = 2**40

_CELL_KEY_FIELDS = {"table_no": pa.int32(), "bucket": pa.int64(), "block": pa.int64()}
CELL_SCHEMA = pa.schema(
    {**_CELL_KEY_FIELDS, "keys": pa.binary(), "counts": pa.binary()}
)
_JOINED_SCHEMA = pa.schema({**_CELL_KEY_FIELDS, "counts": pa.binary()})


@dataclass(frozen=True)
class Partitioning:
    """A scheme that splits the key space ``levels`` times into ``fan`` ranges, with ``span`` keys per leaf bucket."""

    fan: int
    levels: int
    span: int

    @classmethod
    def for_blocks(cls, num_blocks: int, fan_out: int) -> Self:
        """Create a partitioning with enough buckets for ``num_blocks``, using as few levels as possible."""
        num_buckets = math.ceil(num_blocks / BLOCKS_PER_BUCKET)
        levels = next(levels for levels in count(1) if fan_out**levels >= num_buckets)
        branching_factor = next(
            factor for factor in count(1) if factor**levels >= num_buckets
        )
        return cls(
            branching_factor,
            levels,
            min(KEYS_PER_BUCKET, 2**63 // branching_factor**levels),
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes into the key space."""
        return (hashes % (self.fan**self.levels * self.span)).view(np.int64)

    def cells(
        self, table_no: int, block: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a block's sorted, distinct keys and their counts into one ``CELL_SCHEMA`` row per bucket."""
        buckets = keys // (self.fan ** (self.levels - 1) * self.span)
        rows = []
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(buckets)), len(keys)]
        ):
            packed = _pack(np.diff(keys[start:end], prepend=0)), _pack(
                counts[start:end]
            )
            rows.append(
                dict(zip(CELL_SCHEMA.names, (table_no, buckets[start], block, *packed)))
            )
        return pa.Table.from_pylist(rows, CELL_SCHEMA)

    def join_totals(self, cells_df: DataFrame) -> DataFrame:
        """Return the ``counts`` of each ``CELL_SCHEMA`` row's keys summed over all blocks; see ``unpack_joined_counts``."""
        joined_schema = from_arrow_schema(_JOINED_SCHEMA)
        if self.levels == 1:
            return cells_df.groupBy("table_no", "bucket").applyInArrow(
                lambda group: _CountAccumulator(group).join(), joined_schema
            )
        next_level = replace(self, levels=self.levels - 1)
        group_keys = ["table_no", "coarse_bucket", "group"]

        def sum_and_split(group: pa.Table) -> pa.Table:
            acc = _CountAccumulator(group)
            return next_level.cells(
                group["table_no"][0].as_py(),
                group["group"][0].as_py(),
                acc.keys,
                acc.counts(),
            )

        groups = cells_df.withColumns(
            {"coarse_bucket": F.col("bucket"), "group": F.expr(f"block div {self.fan}")}
        )
        groups = groups.repartition(*group_keys).groupBy(*group_keys)
        totals_df = next_level.join_totals(
            groups.applyInArrow(sum_and_split, from_arrow_schema(CELL_SCHEMA))
        )
        totals_df = totals_df.withColumns(
            {"coarse_bucket": F.expr(f"bucket div {self.fan}"), "group": F.col("block")}
        )
        return groups.cogroup(totals_df.groupBy(*group_keys)).applyInArrow(
            lambda group, joined: _CountAccumulator(group).join(
                unpack_joined_counts(joined)
            ),
            joined_schema,
        )


def unpack_joined_counts(joined: pa.Table) -> np.ndarray:
    """Unpack the ``join_totals`` rows for one block and table into one total per key, in key order."""
    return np.concatenate(
        [_unpack(cell) for cell in joined.sort_by("bucket")["counts"].to_pylist()]
    )


class _CountAccumulator:
    """Aggregates counts by key across cells from the same bucket."""

    def __init__(self, cells: pa.Table):
        keys = [np.cumsum(_unpack(cell)) for cell in cells["keys"].to_pylist()]
        self._cells = cells
        self._ends = np.cumsum([len(cell_keys) for cell_keys in keys])
        self.keys, self._entries = np.unique(np.concatenate(keys), return_inverse=True)

    def counts(self) -> np.ndarray:
        return np.bincount(
            self._entries,
            np.concatenate(
                [_unpack(cell) for cell in self._cells["counts"].to_pylist()]
            ),
        )

    def join(self, totals: np.ndarray | None = None) -> pa.Table:
        """Look up each cell's keys in ``totals``, which aligns with ``self.keys`` and defaults to the local counts."""
        totals = self.counts() if totals is None else totals
        packed_totals = [
            _pack(totals[indices])
            for indices in np.split(self._entries, self._ends[:-1])
        ]
        return self._cells.select(list(_CELL_KEY_FIELDS)).append_column(
            "counts", [packed_totals]
        )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance lets unused high bytes compress away."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
