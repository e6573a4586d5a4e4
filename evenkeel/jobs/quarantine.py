"""Data quality checks that quarantine invalid rows for review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.operators.joins import anti_join_keys
from evenkeel.operators.lookup_checks import find_unmatched_keys, find_unmatched_rows
from evenkeel.operators.lookups import Lookup, TableProvider
from evenkeel.operators.sheets import SHEET_KEY, clean_sheets, validate_sheets
from evenkeel.sources.files import child_path
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.scratch import tidy_scratch


@tidy_scratch()
def screen_sheets(sheets: DataFrame, descriptions: DataFrame, output: str) -> DataFrame:
    """Validate all sheets against the catalog and return the invalid rows with their errors.

    Invalid rows are written to ``output/quarantine``, and the cleaned rows of sheets with no errors
    to ``output/accepted``.
    """
    invalid_df = replace_table(
        validate_sheets(sheets, descriptions), child_path(output, "quarantine")
    )
    replace_table(
        anti_join_keys(clean_sheets(sheets), invalid_df.select(*SHEET_KEY)),
        child_path(output, "accepted"),
    )
    return invalid_df


@tidy_scratch()
def quarantine_unmatched(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    partition_column: str,
    output: str,
) -> DataFrame:
    """Return the unmatched lookup keys with the reason each failed to match.

    The keys are written to ``output/unmatched_keys``, and their base rows to ``output/quarantine``.
    """
    unmatched_keys_df = replace_table(
        find_unmatched_keys(base, lookups, tables, partition_column),
        child_path(output, "unmatched_keys"),
    )
    replace_table(
        find_unmatched_rows(base, lookups, unmatched_keys_df),
        child_path(output, "quarantine"),
    )
    return unmatched_keys_df
