"""Test backfilling a wide table partition by partition."""

import time
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import pytest

from evenkeel.errors import InputError
from evenkeel.jobs.backfill import backfill
from evenkeel.operators.joins import estimated_bytes
from evenkeel.sources.files import Journal
from evenkeel.sources.parquet import replace_table
from tests.shops import (
    OPEN_CITY_SPEC,
    PRICE_SPEC,
    SALES_TABLE,
    EXPECTED_WIDE_SALES,
    sheet,
)
from tests.support import (
    row_multiset,
    data_files,
    session_settings,
    measure_shuffle_bytes,
    stopping,
    without_broadcast,
)

SHEET = sheet(OPEN_CITY_SPEC, PRICE_SPEC)
EXPECTED_DAY_9 = Counter([(1, "Oslo", 2)])


@pytest.fixture
def tables(shop):
    return {table: shop[table] for table in SHEET.tables}


def run_backfill(tables, output, **options):
    return row_multiset(
        backfill(SHEET, tables, "day", output, **options).select(
            "sale_id", "city", "price"
        )
    )


def test_builds_each_partition_once_with_base_columns(tables, output):
    assert backfill(SHEET, tables, "day", output).columns == [
        "sale_id",
        "store",
        "item",
        "day",
        "city",
        "price",
    ]
    written_files = data_files(output)
    assert {path.parent.name for path in written_files} == {"day=9", "day=10"}
    assert (
        run_backfill(tables, output) == EXPECTED_DAY_9 + EXPECTED_WIDE_SALES
        and data_files(output) == written_files
    )


def test_retry_overwrites_uncommitted_partition_without_duplicates(tables, output):
    with stopping(
        Journal, "append", when=lambda journal, record: "9" in record["finished"]
    ):
        backfill(SHEET, tables, "day", output, loads_per_step=1)
    committed_files = data_files(f"{output}/table/day=10")
    uncommitted_files = data_files(f"{output}/table/day=9")
    assert run_backfill(tables, output) == EXPECTED_DAY_9 + EXPECTED_WIDE_SALES
    assert (
        committed_files < data_files(output)
        and uncommitted_files
        and uncommitted_files.isdisjoint(data_files(output))
    )


def test_rebuilding_one_partition_leaves_others_unchanged(tables, output):
    backfill(SHEET, tables, "day", output)
    repriced_tables = tables | {
        "dim_item": tables["dim_item"].selectExpr("item", "price * 10 AS price")
    }
    assert (
        run_backfill(repriced_tables, output, rebuild=["9"])
        == Counter([(1, "Oslo", 20)]) + EXPECTED_WIDE_SALES
    )


def test_sheet_change_rebuilds_all_partitions(tables, output):
    backfill(sheet(OPEN_CITY_SPEC), tables, "day", output)
    assert run_backfill(tables, output) == EXPECTED_DAY_9 + EXPECTED_WIDE_SALES


def test_rebuild_with_empty_result_clears_partition(tables, output):
    backfill(SHEET, tables, "day", output)
    filtered_tables = tables | {
        "dim_store": tables["dim_store"].filter("store = 'west'")
    }
    assert run_backfill(filtered_tables, output, rebuild=["9"]) == EXPECTED_WIDE_SALES


def test_partition_dropped_from_base_table_is_retained_but_cannot_be_rebuilt(
    tables, output
):
    backfill(SHEET, tables, "day", output)
    tables_without_day_9 = tables | {SALES_TABLE: tables[SALES_TABLE].filter("day > 9")}
    with pytest.raises(InputError, match="no load 9"):
        backfill(SHEET, tables_without_day_9, "day", output, rebuild=["9"])
    assert (
        run_backfill(tables_without_day_9, output)
        == EXPECTED_DAY_9 + EXPECTED_WIDE_SALES
    )


def test_rejects_full_join_and_null_partition_values(tables, output):
    with pytest.raises(InputError, match="right or full"):
        backfill(sheet((SALES_TABLE, "FULL", *PRICE_SPEC[2:])), tables, "day", output)
    with pytest.raises(InputError, match="without a store"):
        backfill(SHEET, tables, "store", output)


@pytest.fixture
def busy_tables(spark, tables, tmp_path):
    """Return the shop tables with 1,000 sales per day on days 1 to 4 and 6,000 on day 5."""
    sale_days_df = spark.range(10_000).selectExpr(
        "id AS sale_id", "int(least(id div 1000 + 1, 5)) AS day"
    )
    sales_df = sale_days_df.crossJoin(
        tables[SALES_TABLE].filter("sale_id = 1").select("store", "item")
    )
    return tables | {SALES_TABLE: replace_table(sales_df, str(tmp_path / "sales"))}


def days_by_write(output):
    """Group day partitions by write job, using the ID that Spark includes in every file name of a write."""
    days_by_write_id = defaultdict(set)
    for path in data_files(output):
        days_by_write_id[path.name.split("-")[2]].add(
            int(path.parent.name.removeprefix("day="))
        )
    return sorted(map(sorted, days_by_write_id.values()))


def test_batch_size_is_limited_only_for_shuffle_joins(
    spark, busy_tables, output, monkeypatch
):
    step_bytes_per_core = (
        estimated_bytes(busy_tables[SALES_TABLE])
        / 4
        / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        "evenkeel.jobs.backfill.STEP_BYTES_PER_CORE", step_bytes_per_core
    )
    expected = Counter((sale_id, "Oslo", 2) for sale_id in range(10_000))
    with without_broadcast(spark):
        assert run_backfill(busy_tables, f"{output}/shuffled") == expected
    assert days_by_write(f"{output}/shuffled") == [[1, 2], [3, 4], [5]]
    assert run_backfill(busy_tables, f"{output}/broadcast") == expected
    assert days_by_write(f"{output}/broadcast") == [[1, 2, 3, 4, 5]]


def test_cleans_up_shuffle_files_after_batch_completes(spark, busy_tables, output):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def find_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_remaining_shuffle_bytes():
        total_bytes = 0
        for path in find_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    existing_files = find_shuffle_files()
    with without_broadcast(spark):
        bytes_written = measure_shuffle_bytes(
            spark, lambda: backfill(SHEET, busy_tables, "day", output)
        )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while (
        get_remaining_shuffle_bytes() >= bytes_written / 10
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() < bytes_written / 10


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tables, output):
    backfill(SHEET, tables, "day", output)
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert (
            run_backfill(tables, output, rebuild=["9"])
            == EXPECTED_DAY_9 + EXPECTED_WIDE_SALES
        )
    codecs = {(path.parent.name, path.suffixes[-2]) for path in data_files(output)}
    assert codecs == {("day=9", ".snappy"), ("day=10", ".zstd")}
