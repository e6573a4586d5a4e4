"""Profile a table's latest partition and maintain a profile history."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from evenkeel.errors import SheetError
from evenkeel.functions.keys import named
from evenkeel.functions.skew import SKEW_THRESHOLD
from evenkeel.jobs.concurrency import run_concurrently
from evenkeel.operators import summaries
from evenkeel.operators.columns import require_columns
from evenkeel.operators.histogram import quartile_histogram
from evenkeel.operators.profile import (
    FIVE_NUMBER_COLUMNS,
    profile_keys,
    profile_keys_and_size,
    with_flag_changes,
    with_skew_flags,
)
from evenkeel.operators.sizing import SAMPLE_RATIO, estimate_size, with_tuning_advice
from evenkeel.plans.sheet import Sheet
from evenkeel.sources.catalog import Database
from evenkeel.sources.csv_files import read_profile_csv, write_csv
from evenkeel.sources.files import child_path
from evenkeel.sources.parquet import read_table, replace_partitions, replace_table
from evenkeel.sources.scratch import tidy_scratch

log = logging.getLogger(__name__)


class TableProfile(NamedTuple):
    """The three CSV reports written by ``profile_table``, read back as DataFrames."""

    profile: DataFrame
    skewed: DataFrame
    size: DataFrame


def export_profile(profile_df: DataFrame, path: str) -> DataFrame:
    """Write a profile (one row per column) as a single CSV file."""
    return write_csv(
        profile_df.repartition(1).sortWithinPartitions("column_name"), path
    )


@tidy_scratch()
def profile_table(
    database: Database,
    table: str,
    columns: Sequence[str],
    output: str,
    *,
    sample_ratio: float = SAMPLE_RATIO,
    limit_gb: float | None = None,
    quartiles: str = "exact",
    threshold: float = SKEW_THRESHOLD,
) -> TableProfile:
    """Profile the key columns of a table's latest partition.

    Writes three CSV directories under ``output``: the ``profile``, its ``skewed`` rows, and the partition's
    ``size`` estimated from a sample. The size report recommends Spark settings within ``limit_gb`` per executor,
    which defaults to the session's executor memory.
    """
    rows = database.latest_slice(table).rows
    require_columns(rows, columns, f"{database.name}.{table}")
    if quartiles == "exact":
        profile_df, size_df = profile_keys_and_size(
            rows, columns, sample_ratio, threshold
        )
    else:
        profile_df = profile_keys(
            rows, columns, quartiles=quartiles, threshold=threshold
        )
        size_df = estimate_size(rows, columns, ratio=sample_ratio)
    size_df = with_tuning_advice(size_df, "est_gb", limit_gb)

    def write_size_report() -> DataFrame:
        report_df = write_csv(size_df, child_path(output, "size"))
        log.info(
            "latest slice of %s.%s: %s",
            database.name,
            table,
            report_df.first().asDict(),
        )
        return report_df

    def write_profile_reports() -> tuple[DataFrame, DataFrame]:
        exported_df = export_profile(profile_df, child_path(output, "profile"))
        return exported_df, write_csv(
            exported_df.filter("is_skewed"), child_path(output, "skewed")
        )

    profile_reports, size_report = run_concurrently(
        database.spark, [write_profile_reports, write_size_report]
    )
    return TableProfile(*profile_reports, size_report)


def find_skewed_sheet_keys(
    sheet: Sheet, database: Database, quartiles: str = "exact"
) -> DataFrame:
    """Profile a sheet's join key columns in the latest base partition and return the rows flagged as skewed."""
    base_table = sheet.base_table
    columns = sheet.key_columns
    if not columns:
        raise SheetError(f"sheet {sheet.name} has no key column")
    rows = database.latest_slice(base_table).rows
    require_columns(rows, columns, f"{database.name}.{base_table}")
    return profile_keys(rows, columns, quartiles=quartiles).filter("is_skewed")


def write_histogram(rows: DataFrame, profile_csv: str, output: str) -> DataFrame:
    """Write a histogram of ``rows`` to ``output/bins``, using the bin edges from an exported profile."""
    histogram_df = quartile_histogram(
        rows, read_profile_csv(rows.sparkSession, profile_csv)
    )
    return replace_table(histogram_df, child_path(output, "bins"))


@tidy_scratch()
def update_history(
    rows: DataFrame, columns: Sequence[str], partition_column: str, path: str
) -> DataFrame:
    """Write a profile of each partition in ``rows`` to the history at ``path`` and return the full history.

    Existing profiles for those partitions are overwritten. ``flag_changed`` is computed on read,
    since overwriting one partition also affects its value for the next.
    """
    profiles_df = profile_keys(rows, columns, by=[partition_column])
    replace_partitions(profiles_df, path, [partition_column])
    return with_flag_changes(
        read_table(rows.sparkSession, path, profiles_df.schema), partition_column
    )


def update_summaries(
    rows: DataFrame, columns: Sequence[str], partition_column: str, path: str
) -> DataFrame:
    """Write a bounded-size summary of each partition in ``rows`` and return all stored summaries."""
    new_summaries_df = summaries.summarize(rows, columns, [partition_column])
    replace_partitions(new_summaries_df, path, [partition_column])
    return read_table(rows.sparkSession, path, new_summaries_df.schema)


def compute_rolling_profile(
    summaries_df: DataFrame, partition_column: str, length: int = 7
) -> DataFrame:
    """Profile a rolling window of each partition and the preceding ``length - 1``, using only summaries."""
    rolling_df = summaries.with_quartiles(
        summaries.merge_trailing(summaries_df, partition_column, length)
    )
    return with_skew_flags(
        rolling_df.select(
            named(partition_column), "column_name", "n", *FIVE_NUMBER_COLUMNS
        )
    )
