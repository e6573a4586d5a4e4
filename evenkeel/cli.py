"""Command-line interface. Run ``python -m evenkeel <command> --help`` for details on each job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from evenkeel import commands
from evenkeel.commands import SHEET_FORMATS
from evenkeel.errors import InputError
from evenkeel.freight import discover_freight_jobs
from evenkeel.functions.skew import SKEW_THRESHOLD
from evenkeel.jobs.backfill import LOADS_PER_BATCH
from evenkeel.jobs.nightly import MAX_CONCURRENT_SHEETS
from evenkeel.operators.sizing import SAMPLE_RATIO
from evenkeel.sources.catalog import Database
from evenkeel.sources.scratch import tidy_scratch
from evenkeel.streaming.monitors import HotKeyStream

# Required options shared by several commands, mapped to their help text.
COMMON_OPTIONS = {
    "--database": "the catalog database",
    "--table": "the table in that database",
    "--columns": "the key columns",
    "--partition-column": "the column that names a row's load",
    "--sheets": "a file, folder or table of join sheets",
    "--sheet": "the name of one sheet; for a workbook, its file name without .xlsx",
    "--arrivals": "the folder in which new Parquet files of the table arrive",
    "--output": "the folder under which results are written",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, creating one if needed, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"evenkeel {args.command}")
    spark = (
        SparkSession.getActiveSession()
        or (builder.enableHiveSupport() if args.hive else builder).getOrCreate()
    )
    try:
        if args.tables:
            Database.from_folder(spark, args.database, args.tables)
        with tidy_scratch():
            return args.run(spark, args) or 0
    except (InputError, AnalysisException) as error:
        print(f"evenkeel: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "evenkeel", description="Find skewed join keys and build wide tables."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler, tables=None)
        for option in options:
            nargs = "+" if option == "--columns" else None
            sub.add_argument(
                option, required=True, nargs=nargs, help=COMMON_OPTIONS[option]
            )
        if "--database" in options:
            sub.add_argument(
                "--tables", help="a folder of Parquet tables to open as that database"
            )
        if "--sheets" in options:
            sub.add_argument(
                "--format",
                choices=SHEET_FORMATS,
                help="of the sheets; by default their suffix, or csv",
            )
        if "--arrivals" in options:
            sub.add_argument(
                "--interval",
                help="keep looking this often, such as '5 minutes', instead of once",
            )
        return sub

    table_key_options = ("--database", "--table", "--columns")
    sub = add_command("profile", commands.run_profile, *table_key_options, "--output")
    sub.add_argument(
        "--sample-ratio", type=float, default=SAMPLE_RATIO, help="for the size estimate"
    )
    sub.add_argument(
        "--limit-gb",
        type=float,
        help="the most memory per executor; by default the session's",
    )
    sub.add_argument("--quartiles", choices=("exact", "sketch"), default="exact")
    sub.add_argument(
        "--threshold",
        type=float,
        default=SKEW_THRESHOLD,
        help="the skewness above which to flag",
    )

    sub = add_command(
        "histogram", commands.run_histogram, "--database", "--table", "--output"
    )
    sub.add_argument(
        "--profile", required=True, help="the CSV that the profile command wrote"
    )

    add_command(
        "history",
        commands.run_history,
        *table_key_options,
        "--partition-column",
        "--output",
    )
    add_command(
        "watch-profile",
        commands.run_watch_profile,
        *table_key_options,
        "--partition-column",
        "--arrivals",
        "--output",
    )
    sub = add_command(
        "watch-hot-keys",
        commands.run_watch_hot_keys,
        *table_key_options,
        "--arrivals",
        "--output",
    )
    sub.add_argument(
        "--time-column",
        required=True,
        help="the column that says which day a row belongs to",
    )
    sub.add_argument(
        "--hot-percent",
        type=float,
        default=HotKeyStream.hot_percent,
        help="the least share of a day",
    )

    sheet_options = ("--database", "--sheets", "--sheet")
    add_command("skewed-keys", commands.run_skewed_keys, *sheet_options)
    add_command("check-lookups", commands.run_check_lookups, *sheet_options)

    build_parser = add_command("build", commands.run_build, *sheet_options, "--output")
    build_parser.add_argument(
        "--output-database",
        help="where the tables are registered; by default --database",
    )
    for sub in (
        build_parser,
        add_command("dry-run", commands.run_dry_run, *sheet_options),
    ):
        sub.add_argument(
            "--keep-unmatched",
            action="store_true",
            help="grouped inner lookups drop no base row",
        )
        sub.add_argument(
            "--skewed", nargs="*", help="the columns to group, instead of profiling"
        )
        sub.add_argument(
            "--keep",
            nargs="*",
            default=(),
            help="base columns to add to those the sheet selects",
        )

    sub = add_command(
        "nightly", commands.run_nightly, "--database", "--sheets", "--output"
    )
    sub.add_argument(
        "--at-once",
        type=int,
        default=MAX_CONCURRENT_SHEETS,
        help="how many sheets to build side by side",
    )
    sub.add_argument(
        "--night",
        help="the name of the run to start or resume; by default the unfinished one",
    )

    add_command("impact", commands.run_impact, "--database", "--sheets", "--table")

    sub = add_command(
        "backfill",
        commands.run_backfill,
        *sheet_options,
        "--partition-column",
        "--output",
    )
    sub.add_argument(
        "--rebuild", nargs="*", default=(), help="finished loads to build again"
    )
    sub.add_argument(
        "--loads-per-step",
        type=int,
        default=LOADS_PER_BATCH,
        help="how many loads share one Spark job",
    )

    sub = add_command(
        "merge", commands.run_merge, *sheet_options, "--partition-column", "--output"
    )
    sub.add_argument(
        "--key",
        required=True,
        help="the column by which a later load corrects an earlier one",
    )

    sub = add_command(
        "refresh",
        commands.run_refresh,
        *sheet_options,
        "--partition-column",
        "--output",
    )
    sub.add_argument("--dimension", required=True, help="the table that has changed")

    add_command(
        "stream",
        commands.run_stream,
        *sheet_options,
        "--partition-column",
        "--arrivals",
        "--output",
    )

    sub = add_command("check-sheets", commands.run_check_sheets, "--sheets", "--output")
    sub.add_argument(
        "--descriptions",
        required=True,
        help="a Parquet export of the tables' descriptions",
    )
    sub.add_argument("--database", help="the database that workbooks are for")

    sub = add_command("freight", commands.run_freight)
    sub.add_argument(
        "job",
        choices=sorted(discover_freight_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    sub.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    sub.add_argument("--output", help="a folder under which to keep the result")
    return parser
