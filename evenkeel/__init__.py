"""Detect skewed join keys and build wide tables from join sheets with Spark.

This module exports the core API. Reports, maintenance jobs and streaming jobs are in the subpackages.
"""

from evenkeel.errors import InputError
from evenkeel.jobs.nightly import build_all_sheets
from evenkeel.jobs.profiling import profile_table
from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.operators.profile import profile_keys, skewed_columns
from evenkeel.plans.sheet import read_sheet
from evenkeel.sources.catalog import Database, OutputPlace
from evenkeel.sources.csv_files import read_sheets_csv
from evenkeel.sources.scratch import tidy_scratch
from evenkeel.sources.workbooks import read_sheets_xlsx

__all__ = [
    "Database",
    "InputError",
    "Lookup",
    "OutputPlace",
    "apply_lookups",
    "build_all_sheets",
    "profile_keys",
    "profile_table",
    "read_sheet",
    "read_sheets_csv",
    "read_sheets_xlsx",
    "skewed_columns",
    "tidy_scratch",
]
