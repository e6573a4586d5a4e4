"""Test each CLI command end to end, from argument parsing to console output and written files."""

import pytest

from evenkeel.cli import main
from evenkeel.sources.csv_files import write_csv
from tests import shops
from tests.shops import (
    OPEN_CITY_SPEC,
    PRICE_SPEC,
    SALE_ID_SPEC,
    SALES_TABLE,
    EXPECTED_WIDE_SALES,
    sheet_rows,
)
from tests.support import row_multiset, data_dir


@pytest.fixture(scope="module")
def sheets(spark, shop, tmp_path_factory):
    """Write the shop's sheets as CSV and return the ``--database`` and ``--sheets`` CLI arguments."""
    sheets_dir = str(tmp_path_factory.mktemp("sheets") / "sheets")
    sheets_df = sheet_rows(
        spark,
        shop.name,
        wide=[SALE_ID_SPEC, OPEN_CITY_SPEC, PRICE_SPEC],
        typo=[(*PRICE_SPEC[:5], "cost", None)],
    )
    write_csv(sheets_df, sheets_dir)
    return f"--database {shop.name} --sheets {sheets_dir}"


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line, status=0):
        assert main(command_line.split()) == status
        return "".join(capsys.readouterr())

    return run_command


def test_profile_and_histogram(spark, run, shop, output):
    table_args = f"--database {shop.name} --table {SALES_TABLE} --output {output}"
    assert "iqr_skewness" in run(
        f"profile {table_args} --columns store item --sample-ratio 0.5 --quartiles sketch"
    )
    run(f"histogram {table_args} --profile {output}/profile")
    row_counts_df = (
        spark.read.parquet(f"{output}/bins").groupBy("column_name").sum("row_count")
    )
    assert dict(row_counts_df.collect()) == {"store": 7, "item": 7}


def test_skewed_keys(run, sheets):
    report = run(f"skewed-keys {sheets} --sheet wide")
    assert "store" in report and "item" not in report


def test_build(run, sheets, place):
    output_args = f"--output {place.folder} --output-database {place.database.name}"
    assert "built 7 rows" in run(
        f"build {sheets} --sheet wide {output_args} --skewed store"
    )
    assert row_multiset(place.database["final_opti_sales"]) == EXPECTED_WIDE_SALES


def test_dry_run(run, sheets):
    assert (
        run(f"dry-run {sheets} --sheet wide --skewed store").count("CREATE TABLE") == 3
    )
    assert run(f"dry-run {sheets} --sheet wide --skewed").count("CREATE TABLE") == 1


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_reads_sheets_from_parquet_and_json(spark, run, shop, tmp_path, file_format):
    path = str(tmp_path / f"sheets.{file_format}")
    sheet_rows(spark, shop.name, prices=[PRICE_SPEC]).write.save(path, file_format)
    assert "dim_item" in run(
        f"dry-run --database {shop.name} --sheets {path} --sheet prices --skewed"
    )


def test_check_lookups(run, sheets):
    report = run(f"check-lookups {sheets} --sheet wide")
    assert "match_rate" in report and "broadcast" in report and "wide_rows" in report


def test_nightly(run, sheets, output):
    report = run(f"nightly {sheets} --output {output}")
    assert "built" in report and "rejected" in report


def test_impact_prints_all_sheets_without_truncation(spark, run, tmp_path):
    write_csv(
        sheet_rows(spark, "shop", **{f"sheet_{i}": [PRICE_SPEC] for i in range(150)}),
        f"{tmp_path}/sheets",
    )
    assert (
        run(
            f"impact --database shop --sheets {tmp_path}/sheets --table DIM_ITEM"
        ).count("sheet_")
        == 150
    )


def test_backfill(run, sheets, output):
    assert "8 rows" in run(
        f"backfill {sheets} --sheet wide --partition-column day --output {output}"
    )


def test_merge_processes_missed_partitions_and_refresh_applies_dimension_changes(
    spark, frame, run, place, tmp_path, output
):
    database = shops.create(place)
    write_csv(
        sheet_rows(
            spark, database.name, cities=[(SALES_TABLE, "LEFT", *OPEN_CITY_SPEC[2:])]
        ),
        str(tmp_path / "sheets"),
    )
    args = f"--database {database.name} --sheets {tmp_path}/sheets --sheet cities --partition-column day"
    assert "9 rows" in run(f"merge {args} --key sale_id --output {output}")
    spark.sql(
        f"INSERT INTO {database.qualified(SALES_TABLE)} VALUES (10, 'west', 'ink', 11), (1, 'west', 'pen', 12)"
    )
    assert "10 rows" in run(f"merge {args} --key sale_id --output {output}")

    place.save(
        frame([*shops.STORE_ROWS[:-1], ("west", "Galway", True)], shops.STORE_SCHEMA),
        "dim_store",
    )
    assert "the rows of 2 keys changed" in run(
        f"refresh {args} --dimension dim_store --output {output}"
    )
    assert "doesn't look up dim_item" in run(
        f"refresh {args} --dimension dim_item --output {output}", status=2
    )


@pytest.fixture
def arrivals(shop, tmp_path):
    shop[SALES_TABLE].write.parquet(str(tmp_path / "arrivals"))
    return f"--arrivals {tmp_path}/arrivals --partition-column day"


def test_stream_is_idempotent(run, sheets, arrivals, output):
    for _ in range(2):
        assert "8 rows" in run(
            f"stream {sheets} --sheet wide {arrivals} --output {output}"
        )


def test_watch_profile(run, shop, arrivals, output):
    args = f"--database {shop.name} --table {SALES_TABLE} --columns store {arrivals} --output {output}"
    assert run(f"watch-profile {args}").count("store") == 2


def test_watch_hot_keys_reads_table_from_directory(spark, run, tmp_path, output):
    visits_df = spark.range(10).selectExpr(
        "if(id < 6, 'home', string(id)) AS page", "DATE '2025-12-01' AS seen_on"
    )
    visits_df.write.parquet(f"{tmp_path}/site/visits")
    table_args = f"--database site --tables {tmp_path}/site --table visits --arrivals {tmp_path}/site/visits"
    report = run(
        f"watch-hot-keys {table_args} --columns page --time-column seen_on --hot-percent 50 --output {output}"
    )
    assert report.count("2025-12-01") == 1 and "home" in report


def test_history(spark, run, shop, output):
    run(
        f"history --database {shop.name} --table {SALES_TABLE} --columns store --partition-column day --output {output}"
    )
    assert row_multiset(
        spark.read.parquet(f"{output}/history").select("day", "column_name", "n")
    ) == {(10, "store", 7): 1}


def test_check_sheets_fails_on_invalid_rows(run, output):
    input_dir = data_dir("sf0.001")
    input_args = f"--sheets {input_dir}/join_spec.parquet --descriptions {input_dir}/catalog_descriptions.parquet"
    assert "bad_type" in run(f"check-sheets {input_args} --output {output}", status=1)


def test_freight_job(spark, run, output):
    run(f"freight partition_size_report --data {data_dir('sf0.001')} --output {output}")
    assert "key_bytes" in spark.read.parquet(f"{output}/partition_size_report").columns


def test_input_errors_are_reported_without_traceback(run, shop, sheets, output):
    assert "dim_item has no column cost" in run(
        f"build {sheets} --sheet typo --output {output}", status=2
    )
    assert "no table sales" in run(
        f"profile --database {shop.name} --table sales --columns a --output {output}", 2
    )
    assert "nowhere.csv" in run(
        f"dry-run --database {shop.name} --sheets {output}/nowhere.csv --sheet wide", 2
    )
