"""CLI command handlers. Each handler's docstring is used as its help text. Handlers may return an exit status."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.freight import discover_freight_jobs
from evenkeel.jobs import profiling, wide_table
from evenkeel.jobs.backfill import backfill
from evenkeel.jobs.nightly import build_all_sheets
from evenkeel.jobs.quarantine import screen_sheets
from evenkeel.jobs.refresh import rebuild_changed_keys
from evenkeel.jobs.upsert import merge_new_loads
from evenkeel.operators import lookup_checks
from evenkeel.operators.impact import analyze_change_impact
from evenkeel.operators.sheets import SHEET_SCHEMA
from evenkeel.plans.sheet import Sheet, read_sheet
from evenkeel.plans.statements import as_block
from evenkeel.sources.catalog import Database, OutputPlace
from evenkeel.sources.csv_files import read_sheets_csv
from evenkeel.sources.files import child_path
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.versioned import VersionedTable
from evenkeel.sources.workbooks import read_sheets_xlsx
from evenkeel.streaming.enrich import EnrichStream
from evenkeel.streaming.monitors import HotKeyStream, ProfileStream
from evenkeel.streaming.runner import read_file_stream

SHEET_FORMATS = ("csv", "xlsx", "parquet", "json", "table")
PREVIEW_ROWS = 20


def _load_sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    suffix = args.sheets.rstrip("/").rpartition(".")[2].lower()
    sheet_format = args.format or (suffix if suffix in SHEET_FORMATS else "csv")
    if sheet_format == "csv":
        return read_sheets_csv(spark, args.sheets)
    if sheet_format == "xlsx":
        if not args.database:
            raise InputError(
                "workbooks don't say which database they are for; give --database"
            )
        return read_sheets_xlsx(spark, args.sheets, args.database)
    if sheet_format == "table":
        return spark.table(args.sheets)
    return spark.read.load(
        args.sheets,
        sheet_format,
        schema=SHEET_SCHEMA if sheet_format == "json" else None,
    )


def _load_sheet(spark: SparkSession, args: argparse.Namespace) -> Sheet:
    return read_sheet(_load_sheets(spark, args), args.database, args.sheet)


def _print_report(report_df: DataFrame) -> None:
    """Collect and print a full report. Reports are small: per column, lookup, load or sheet, never per table row."""
    arrow_table = report_df.toArrow()
    report_df.sparkSession.createDataFrame(arrow_table, report_df.schema).show(
        len(arrow_table), truncate=False
    )


def run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the key columns of a table's latest partition and export the results as CSV."""
    reports = profiling.profile_table(
        Database(spark, args.database),
        args.table,
        args.columns,
        args.output,
        sample_ratio=args.sample_ratio,
        limit_gb=args.limit_gb,
        quartiles=args.quartiles,
        threshold=args.threshold,
    )
    _print_report(reports.profile)


def run_histogram(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a histogram of a table's latest partition using the bin edges from an exported profile."""
    latest_df = Database(spark, args.database).read_latest(args.table)
    _print_report(profiling.write_histogram(latest_df, args.profile, args.output))


def run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the latest partition to a table's key profile history and show the skew flags that changed."""
    latest_df = Database(spark, args.database).read_latest(args.table)
    history_df = profiling.update_history(
        latest_df,
        args.columns,
        args.partition_column,
        child_path(args.output, "history"),
    )
    _print_report(history_df.filter("flag_changed"))


def run_skewed_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a sheet's skewed source columns."""
    _print_report(
        profiling.find_skewed_sheet_keys(
            _load_sheet(spark, args), Database(spark, args.database)
        )
    )


def run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a sheet's stage tables and wide table for the latest partition."""
    destination = OutputPlace(
        Database(spark, args.output_database or args.database), args.output
    )
    wide_df = wide_table.build_wide_table(
        _load_sheet(spark, args),
        Database(spark, args.database),
        destination,
        skewed=args.skewed,
        keep=args.keep,
        keep_unmatched=args.keep_unmatched,
    )
    print(f"built {wide_df.count()} rows")


def run_dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print an idempotent SQL script that builds a sheet's tables, without executing it."""
    options = {
        "skewed": args.skewed,
        "keep": args.keep,
        "keep_unmatched": args.keep_unmatched,
    }
    steps = wide_table.dry_run(
        _load_sheet(spark, args), Database(spark, args.database), **options
    )
    print(as_block(step.statement for step in steps))


def run_impact(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the downstream sheets to rebuild when a table changes, ordered by dependency distance."""
    impact_df = analyze_change_impact(
        _load_sheets(spark, args).filter(F.col("db_name") == args.database)
    )
    _print_report(
        impact_df.filter(F.col("table_name") == args.table.lower()).orderBy(
            "distance", "spec_name"
        )
    )


def run_check_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the match rates and costs of a sheet's lookups on the latest partition, without building anything."""
    sheet = _load_sheet(spark, args)
    database = Database(spark, args.database)
    lookups = sheet.layout().lookups
    base_df = database.latest_slice(sheet.base_table).rows
    _print_report(
        lookup_checks.compute_match_rates(base_df, lookups, database).orderBy(
            "lookup_no"
        )
    )
    _print_report(
        lookup_checks.advise_routes(base_df, lookups, database).orderBy("lookup_no")
    )
    if not any(lookup.keeps_dimension for lookup in lookups):
        _print_report(lookup_checks.predict_row_counts(base_df, lookups, database))


def run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build every sheet of a database, or resume a run that didn't finish."""
    database = Database(spark, args.database)
    report_df = build_all_sheets(
        _load_sheets(spark, args),
        database,
        args.output,
        night=args.night,
        at_once=args.at_once,
    )
    _print_report(report_df.drop("build_id"))


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a sheet's wide table for all pending loads."""
    wide_df = backfill(
        _load_sheet(spark, args),
        Database(spark, args.database),
        args.partition_column,
        args.output,
        rebuild=args.rebuild,
        loads_per_step=args.loads_per_step,
    )
    print(f"the table has {wide_df.count()} rows")


def _get_target_table(spark: SparkSession, args: argparse.Namespace) -> VersionedTable:
    return VersionedTable(
        spark, child_path(args.output, "standing"), args.partition_column
    )


def run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich the loads missing from the target table and upsert them into it."""
    sheet = _load_sheet(spark, args)
    database = Database(spark, args.database)
    target = _get_target_table(spark, args)
    base_df = database[sheet.base_table]
    merged_loads = merge_new_loads(
        target,
        base_df,
        sheet.layout_per_load(base_df.columns).lookups,
        database,
        args.key,
    )
    print(
        f"merged {len(merged_loads)} loads; the table has {target.read().count()} rows"
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply changes in one dimension table to the target table."""
    sheet = _load_sheet(spark, args)
    database = Database(spark, args.database)
    target = _get_target_table(spark, args)
    base_df = database[sheet.base_table]
    changed_key_count = rebuild_changed_keys(
        target,
        base_df,
        sheet.layout_per_load(base_df.columns).lookups,
        database,
        args.dimension,
    )
    print(f"the rows of {changed_key_count} keys changed")


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich incoming files for a sheet's base table and append the rows to a wide table."""
    sheet = _load_sheet(spark, args)
    database = Database(spark, args.database)
    source_df = read_file_stream(
        spark, args.arrivals, database[sheet.base_table].schema
    )
    stream = EnrichStream(
        source_df,
        sheet.layout(source_df.columns).lookups,
        database,
        args.partition_column,
        args.output,
    )
    stream.start(args.interval).awaitTermination()
    print(f"the table has {stream.read().count()} rows")


def run_watch_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each load's key profile as a table's files arrive."""
    source_df = read_file_stream(
        spark, args.arrivals, Database(spark, args.database)[args.table].schema
    )
    stream = ProfileStream(source_df, args.columns, args.partition_column, args.output)
    stream.start(args.interval).awaitTermination()
    _print_report(stream.read())


def run_watch_hot_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish daily hot keys as a table's files arrive."""
    source_df = read_file_stream(
        spark, args.arrivals, Database(spark, args.database)[args.table].schema
    )
    stream = HotKeyStream(
        source_df, args.columns, args.time_column, args.output, args.hot_percent
    )
    stream.start(args.interval).awaitTermination()
    _print_report(stream.read())


def run_check_sheets(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate sheets against exported table descriptions; exit with status 1 if any row is invalid."""
    invalid_df = screen_sheets(
        _load_sheets(spark, args), spark.read.parquet(args.descriptions), args.output
    )
    _print_report(invalid_df.groupBy("problem").count())
    return 0 if invalid_df.isEmpty() else 1


def run_freight(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the freight warehouse's jobs on a folder of its tables."""
    result_df = discover_freight_jobs()[args.job](spark, args.data)
    if args.output:
        result_df = replace_table(result_df, child_path(args.output, args.job))
    result_df.show(PREVIEW_ROWS, truncate=120)
    print(
        f"the whole result is in {child_path(args.output, args.job)}"
        if args.output
        else "give --output to keep all rows"
    )
