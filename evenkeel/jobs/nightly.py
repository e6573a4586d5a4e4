"""Nightly job that builds the wide table for every sheet in a database."""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError, SheetError
from evenkeel.functions.names import FINAL_PREFIX, stage_names
from evenkeel.jobs.concurrency import run_concurrently
from evenkeel.jobs.wide_table import choose_sides, save_stages
from evenkeel.operators.build_order import compute_build_waves
from evenkeel.operators.columns import small_frame
from evenkeel.plans.sheet import Sheet, iterate_sheets
from evenkeel.sources.catalog import PartitionedTables
from evenkeel.sources.files import Journal, child_path, exists
from evenkeel.sources.parquet import TableFolder, replace_table
from evenkeel.sources.scratch import tidy_scratch

log = logging.getLogger(__name__)

# The default number of concurrent sheet builds, and the maximum number of prefetched sheets.
MAX_CONCURRENT_SHEETS = 8
MAX_PENDING_SHEETS = 256

# SQLSTATE class 22 (data exception): an expression failed on a value, such as an invalid string-to-number cast.
_DATA_EXCEPTION = re.compile(r"SQLSTATE: 22")


class BuildOutcome(NamedTuple):
    """The result of a sheet build: ``built``, or ``rejected`` with a reason."""

    spec_name: str
    outcome: str
    row_count: int | None = None
    location: str | None = None
    build_id: str | None = None
    reason: str | None = None


_OUTCOME_SCHEMA = "spec_name string, outcome string, row_count long, location string, build_id string, reason string"


@tidy_scratch()
def build_all_sheets(
    sheets: DataFrame,
    database: PartitionedTables,
    output: str,
    *,
    night: str | None = None,
    at_once: int = MAX_CONCURRENT_SHEETS,
) -> DataFrame:
    """Build every sheet in a database and return one ``BuildOutcome`` row per sheet.

    Each sheet writes to its own directory under ``output/sheets``, since sheets with the same base table share
    output table names. A sheet that depends on another's final table is built after it. Invalid sheets are
    recorded in ``output/quarantine`` with the reason and don't block the others. Any other error, such as
    a full disk, is raised after the remaining sheets finish and leaves the run incomplete.

    The next call resumes an incomplete run, regardless of how much time has passed. It skips sheets that the
    run already built from the same definition, latest partition and upstream final tables.

    Args:
        night: the ID of a run to resume, or a new ID to rebuild everything.
        at_once: the maximum number of sheets to build concurrently.
    """
    run_journal = Journal(database.spark, child_path(output, "runs"))
    night = night or (run_journal.latest() or {}).get("unfinished") or uuid.uuid4().hex
    run_journal.append({"unfinished": night})
    run = _NightlyRun(database, child_path(output, "sheets"), night, at_once)
    dependent_sheets: dict[str, Sheet] = {}

    def iter_independent_sheets() -> Iterator[Sheet]:
        for sheet in iterate_sheets(sheets, database.name):
            if any(table.startswith(FINAL_PREFIX) for table in sheet.tables):
                dependent_sheets[sheet.name] = sheet
            else:
                yield sheet

    run.build(iter_independent_sheets())
    if dependent_sheets:
        run.build_in_waves(
            dependent_sheets,
            compute_build_waves(sheets.filter(F.col("db_name") == database.name)),
        )

    report_df = small_frame(
        database.spark, sorted(run.outcomes.values()), _OUTCOME_SCHEMA
    )
    rejected_df = report_df.filter(F.col("outcome") != "built").select(
        "spec_name", "outcome", "reason"
    )
    replace_table(rejected_df, child_path(output, "quarantine"))
    if run.errors:
        raise ExceptionGroup(
            f"could not build {', '.join(sorted(run.errors))}",
            list(run.errors.values()),
        )
    run_journal.append({"finished": night})
    return report_df


@dataclass
class _NightlyRun:
    """A nightly run that tracks each sheet's outcome or error and the sheets that write each final table."""

    database: PartitionedTables
    folder: str
    night: str
    at_once: int
    outcomes: dict[str, BuildOutcome] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)
    writers: dict[str, set[str]] = field(default_factory=dict)

    def build(self, sheets: Iterable[Sheet]) -> None:
        for batch in batched(sheets, MAX_PENDING_SHEETS):
            build_jobs = [partial(self._attempt, sheet) for sheet in batch]
            for outcome in filter(
                None, run_concurrently(self.database.spark, build_jobs, self.at_once)
            ):
                self.outcomes[outcome.spec_name] = outcome

    def build_in_waves(
        self, sheets: Mapping[str, Sheet], build_order_df: DataFrame
    ) -> None:
        waves = defaultdict(list)
        for row in build_order_df.toLocalIterator():
            self.writers.setdefault(row.final_table, set()).add(row.spec_name)
            if row.spec_name in sheets:
                waves[row.wave].append(sheets[row.spec_name])
        for sheet in waves.pop(None, []):
            reason = f"sheet {sheet.name} waits for sheets that look each other up in a circle"
            self.outcomes[sheet.name] = BuildOutcome(
                sheet.name, "rejected", reason=reason
            )
        for wave in sorted(waves):
            self.build(waves[wave])

    @tidy_scratch()
    def _attempt(self, sheet: Sheet) -> BuildOutcome | None:
        try:
            tables = self._tables_of(sheet)
            sheet.check(tables)
            return self._build(sheet, tables)
        except InputError as error:
            log.warning("rejected: %s", error)
            return BuildOutcome(sheet.name, "rejected", reason=str(error))
        except (PySparkException, Py4JJavaError) as error:
            log.error("sheet %s: %s", sheet.name, error)
            if any(row.where for row in sheet.rows) and _DATA_EXCEPTION.search(
                str(error)
            ):
                return BuildOutcome(
                    sheet.name,
                    "rejected",
                    reason=f"a filter of sheet {sheet.name} fails on a row: {error}",
                )
            self.errors[sheet.name] = error
            return None

    def _tables_of(self, sheet: Sheet) -> dict[str, DataFrame]:
        """Resolve the existing tables a sheet references, preferring this run's final tables over the catalog's."""
        tables = {}
        for table in [sheet.base_table, *sheet.tables]:
            upstream_sheets = self.writers.get(table, set()) - {sheet.name}
            if upstream_sheets and table != sheet.base_table:
                upstream_build = self.outcomes.get(min(upstream_sheets))
                if (
                    len(upstream_sheets) > 1
                    or not upstream_build
                    or upstream_build.outcome != "built"
                ):
                    raise SheetError(
                        f"sheet {sheet.name} needs {table}, which is not built by exactly one sheet"
                    )
                tables[table] = self.database.spark.read.parquet(
                    upstream_build.location
                )
            elif table not in tables and table in self.database:
                tables[table] = self.database[table]
        return tables

    def _build(self, sheet: Sheet, tables: dict[str, DataFrame]) -> BuildOutcome:
        partition, base = self.database.latest_slice(sheet.base_table)
        upstream_sheets = {
            writer for table in tables for writer in self.writers.get(table, ())
        } & self.outcomes.keys()
        inputs = {
            "night": self.night,
            "sheet": sheet.fingerprint,
            "partition": partition,
            "builds": {name: self.outcomes[name].build_id for name in upstream_sheets},
        }

        sheet_dir = child_path(self.folder, sheet.name)
        location = child_path(sheet_dir, stage_names(sheet.base_table).final_table)
        journal = Journal(self.database.spark, child_path(sheet_dir, "progress"))
        state = journal.latest() or {}
        if state.get("inputs") != inputs or not exists(self.database.spark, location):
            if state:
                # Clear the checkpoint before overwriting, so an interrupted build is not treated as complete.
                journal.append({})
            row_count = _save_tables(sheet, base, tables, sheet_dir).count()
            state = {
                "inputs": inputs,
                "row_count": row_count,
                "build_id": uuid.uuid4().hex,
            }
            journal.append(state)
        return BuildOutcome(
            sheet.name, "built", state["row_count"], location, state["build_id"]
        )


def _save_tables(
    sheet: Sheet, base: DataFrame, tables: dict[str, DataFrame], sheet_dir: str
) -> DataFrame:
    """Write a sheet's stages to ``sheet_dir`` and return its final table."""
    layout = sheet.layout()
    if not layout.columns:
        # A sheet with no output columns only filters rows. Keep the base columns, since a table needs at least one.
        layout = sheet.layout(base.columns)
    sides = choose_sides(base, layout.lookups)
    output = TableFolder(base.sparkSession, sheet_dir)
    return save_stages(
        base, layout, sides, tables, output, stage_names(sheet.base_table)
    )
