"""Backfill a sheet's wide table for every load of its base table."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from evenkeel.errors import InputError
from evenkeel.functions.keys import named, quote
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import estimated_bytes
from evenkeel.operators.lookups import TableProvider, apply_lookups, result_schema
from evenkeel.plans.sheet import WideTableLayout, Sheet
from evenkeel.sources.catalog import filter_loads
from evenkeel.sources.files import Journal, child_path
from evenkeel.sources.parquet import read_table, replace_listed_partitions
from evenkeel.sources.scratch import tidy_scratch
from evenkeel.sources.sessions import rebind_to_session, clone_session

log = logging.getLogger(__name__)

LOADS_PER_BATCH = 16
# Each lookup in a large dimension shuffles a batch's rows to executor disks, at several times their stored size.
# In that case, loads are batched only up to this many stored bytes per core.
STEP_BYTES_PER_CORE = 2**25

# Without this, a completed batch's shuffle files remain on disk until garbage collection frees them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


def backfill(
    sheet: Sheet,
    tables: TableProvider,
    partition_column: str,
    output: str,
    *,
    rebuild: Iterable[str] = (),
    loads_per_step: int = LOADS_PER_BATCH,
) -> DataFrame:
    """Build the pending loads into ``output/table``, then read back and return the full table.

    The table has all base columns and the sheet's outputs, and is partitioned like the base table. Completed
    loads are checkpointed in ``output/progress``. Each load overwrites its own partition, so retrying a partial
    write adds no duplicates and other partitions are never modified. Editing the sheet invalidates all
    completed loads. Files are compressed with zstd unless the session configures a codec.

    Args:
        rebuild: completed loads to rebuild, as strings. They must still exist in the base table.
        loads_per_step: maximum loads per batch. A batch is one Spark job with one pass over the dimensions.
            Batches hold fewer loads if these are large and need a shuffle. An interruption loses at most one batch.
    """
    if loads_per_step < 1:
        raise InputError(f"a step must hold at least one load, not {loads_per_step}")
    base = tables[sheet.base_table]
    require_columns(base, [partition_column], sheet.base_table)
    layout = sheet.layout_per_load(base.columns)

    row_counts = _count_rows_per_load(base, partition_column)
    rebuild = set(rebuild)
    if unknown_loads := sorted(rebuild - row_counts.keys()):
        raise InputError(f"{sheet.base_table} has no load {', '.join(unknown_loads)}")

    journal = Journal(base.sparkSession, child_path(output, "progress"))
    path = child_path(output, "table")
    progress = journal.latest() or {"sheet": sheet.fingerprint, "finished": []}
    completed_loads = (
        set(progress["finished"]) - rebuild
        if progress["sheet"] == sheet.fingerprint
        else set()
    )

    def save_checkpoint() -> None:
        journal.append(
            {"sheet": sheet.fingerprint, "finished": sorted(completed_loads)}
        )

    if completed_loads != set(progress["finished"]):
        # Checkpoint first so that the next run resumes an interrupted rebuild.
        save_checkpoint()
    pending_row_counts = {
        load: row_count
        for load, row_count in row_counts.items()
        if load not in completed_loads
    }
    for batch in _batch_loads(
        pending_row_counts,
        loads_per_step,
        _max_batch_fraction(base, layout, tables) * sum(row_counts.values()),
    ):
        _write_loads(base, layout, tables, partition_column, batch, path)
        completed_loads.update(batch)
        save_checkpoint()
        log.info("sheet %s: finished loads %s to %s", sheet.name, batch[0], batch[-1])

    wide_df = read_table(
        base.sparkSession, path, result_schema(base, layout.lookups, tables)
    )
    return wide_df.select(*map(quote, layout.columns))


def _count_rows_per_load(base: DataFrame, column: str) -> dict[str, int]:
    """Return the row count of each base partition, keyed by its partition value as a string."""
    row_counts = dict(base.groupBy(named(column).cast("string")).count().collect())
    if None in row_counts or "" in row_counts:
        raise InputError(
            f"the base has rows without a {column}, which belong to no load"
        )
    return row_counts


def _max_batch_fraction(
    base: DataFrame, layout: WideTableLayout, tables: TableProvider
) -> float:
    """Return the maximum fraction of the base table per batch, or 1 if no lookup needs a shuffle."""
    large_dimensions = [
        lookup.matchable_rows(tables)
        for lookup in layout.lookups
        if not lookup.is_small(tables)
    ]
    if not large_dimensions:
        return 1
    # Every batch reshuffles these dimensions, so the batch size limit is never below their combined size.
    cores = base.sparkSession.sparkContext.defaultParallelism
    return max(
        STEP_BYTES_PER_CORE * cores, sum(map(estimated_bytes, large_dimensions))
    ) / max(estimated_bytes(base), 1)


def _batch_loads(
    row_counts: Mapping[str, int], max_loads: int, max_rows: float
) -> Iterator[list[str]]:
    """Yield sorted loads in batches within both limits. A load that exceeds ``max_rows`` gets its own batch."""
    batch, batch_row_count = [], 0
    for load, row_count in sorted(row_counts.items()):
        if batch and (
            len(batch) == max_loads or batch_row_count + row_count > max_rows
        ):
            yield batch
            batch, batch_row_count = [], 0
        batch.append(load)
        batch_row_count += row_count
    if batch:
        yield batch


@tidy_scratch()
def _write_loads(
    base: DataFrame,
    layout: WideTableLayout,
    tables: TableProvider,
    column: str,
    loads: Sequence[str],
    path: str,
) -> None:
    wide_df = apply_lookups(
        filter_loads(base, column, loads), layout.lookups, tables
    ).select(*map(quote, layout.columns))
    spark = base.sparkSession
    write_session = clone_session(
        spark,
        _SHUFFLE_CLEANUP_CONF
        | {_CODEC_CONF_KEY: spark.conf.get(_CODEC_CONF_KEY, "zstd")},
    )
    replace_listed_partitions(
        rebind_to_session(write_session, wide_df), path, column, loads
    )
