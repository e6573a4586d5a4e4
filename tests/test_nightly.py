"""Tests for the nightly job that builds all sheets of a database."""

from pathlib import Path

import pytest

from evenkeel.jobs.nightly import build_all_sheets
from evenkeel.sources.files import Journal, list_names
from tests import shops
from tests.shops import (
    OPEN_CITY_SPEC,
    PRICE_SPEC,
    SALE_ID_SPEC,
    SALES_TABLE,
    EXPECTED_WIDE_SALES,
    sheet_rows,
)
from tests.support import row_multiset, data_files, stopping, without_broadcast

WIDE_SALES_SPECS = [SALE_ID_SPEC, OPEN_CITY_SPEC, PRICE_SPEC]
ITEM_SPECS = [("dim_item", None, "dim_item", None, None, "price", None)]
SALES_BY_CITY_SPECS = [
    ("dim_store", "INNER", "final_opti_sales", "city", "city", "sale_id", None)
]


def run(database, output, night="monday", **sheets):
    specs_df = sheet_rows(database.spark, database.name, **sheets)
    return {
        row.spec_name: row
        for row in build_all_sheets(specs_df, database, output, night=night).collect()
    }


def test_quarantines_invalid_sheets_and_builds_valid_ones(spark, shop, output):
    typo = [(*PRICE_SPEC[:5], "cost", None)]
    bad_data = [(*PRICE_SPEC[:6], "int(item) > 0")]
    report = run(
        shop,
        output,
        wide=WIDE_SALES_SPECS,
        prices=[PRICE_SPEC],
        typo=typo,
        bad_data=bad_data,
    )
    assert {name: (row.outcome, row.row_count) for name, row in report.items()} == {
        "wide": ("built", 7),
        "prices": ("built", 8),
        "typo": ("rejected", None),
        "bad_data": ("rejected", None),
    }
    assert (
        row_multiset(spark.read.parquet(report["wide"].location)) == EXPECTED_WIDE_SALES
    )
    reasons = {
        row.spec_name: row.reason
        for row in spark.read.parquet(f"{output}/quarantine").collect()
    }
    assert (
        reasons.keys() == {"typo", "bad_data"} and "no column cost" in reasons["typo"]
    )


def test_output_tables_are_independent_of_broadcast_threshold_and_never_stale(
    spark, frame, place, output
):
    database = shops.create(place)
    sales = [(sale_id, None, "pen", 1) for sale_id in range(9)] + [
        (9, "north", "pen", 1)
    ]
    place.save(frame(sales, shops.SALE_SCHEMA), SALES_TABLE, ["day"])

    def get_row_counts(output_dir):
        names = set(list_names(spark, f"{output_dir}/sheets/wide")) - {"progress"}
        return {
            name: spark.read.parquet(f"{output_dir}/sheets/wide/{name}").count()
            for name in names
        }

    run(database, f"{output}/small", wide=WIDE_SALES_SPECS)
    with without_broadcast(spark):
        run(database, f"{output}/large", wide=WIDE_SALES_SPECS)
    expected = {"vw_sales_group_by": 2, "final_join_sales": 2, "final_opti_sales": 10}
    assert (
        get_row_counts(f"{output}/small")
        == get_row_counts(f"{output}/large")
        == expected
    )

    run(database, f"{output}/small", wide=[SALE_ID_SPEC, PRICE_SPEC])
    assert get_row_counts(f"{output}/small") == expected | {
        "vw_sales_group_by": 0,
        "final_join_sales": 0,
    }


def test_storage_error_is_deferred_until_other_sheets_finish_and_rerun_resumes(
    shop, output
):
    # Force a storage error by creating a file at the sheet's output directory path.
    blocking_file = Path(output, "sheets", "wide")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(ExceptionGroup, match="could not build wide"):
        run(shop, output, night=None, wide=WIDE_SALES_SPECS, items=ITEM_SPECS)
    completed_files = data_files(f"{output}/sheets/items")
    blocking_file.unlink()

    report = run(shop, output, night=None, wide=WIDE_SALES_SPECS, items=ITEM_SPECS)
    assert (
        report["wide"].row_count == 7
        and completed_files
        and completed_files == data_files(f"{output}/sheets/items")
    )
    assert (
        run(shop, output, night=None, items=ITEM_SPECS)["items"].build_id
        != report["items"].build_id
    )


def test_builds_sheet_with_twelve_thousand_rows(shop, output):
    note_specs = [
        (SALES_TABLE, None, None, None, None, f"note {i}", None) for i in range(6000)
    ]
    incomplete_specs = [
        (*PRICE_SPEC[:4], None, None, f"price > {i}") for i in range(6000)
    ]
    assert (
        run(shop, output, long=[*note_specs, *incomplete_specs, PRICE_SPEC])[
            "long"
        ].row_count
        == 8
    )


def test_rerun_after_interruption_builds_only_unfinished_sheet(spark, shop, output):
    run(shop, output, items=ITEM_SPECS)
    completed_files = data_files(f"{output}/sheets")
    with stopping(Journal, "append", when=lambda journal, record: "build_id" in record):
        run(shop, output, items=ITEM_SPECS, wide=WIDE_SALES_SPECS)
    partial_files = data_files(f"{output}/sheets") - completed_files

    report = run(shop, output, items=ITEM_SPECS, wide=WIDE_SALES_SPECS)
    assert (
        row_multiset(spark.read.parquet(report["wide"].location)) == EXPECTED_WIDE_SALES
    )
    assert (
        completed_files < data_files(output)
        and partial_files
        and partial_files.isdisjoint(data_files(output))
    )


def test_rebuilds_sheet_on_new_night_new_load_or_spec_change(spark, place, output):
    database = shops.create(place)
    first_build = run(database, output, sales=[SALE_ID_SPEC])["sales"]
    assert run(database, output, sales=[SALE_ID_SPEC])["sales"] == first_build
    assert (
        run(database, output, sales=[SALE_ID_SPEC], night="tuesday")["sales"].build_id
        != first_build.build_id
    )
    spark.sql(
        f"INSERT INTO {database.qualified(SALES_TABLE)} VALUES (10, 'west', 'ink', 11)"
    )
    assert run(database, output, sales=[SALE_ID_SPEC])["sales"].row_count == 1
    assert (
        run(database, output, sales=[SALE_ID_SPEC, PRICE_SPEC])["sales"].row_count == 2
    )


def test_rebuilds_sheet_when_upstream_final_table_changes(shop, output):
    assert (
        run(shop, output, by_city=SALES_BY_CITY_SPECS, wide=WIDE_SALES_SPECS)[
            "by_city"
        ].row_count
        == 7
    )
    assert (
        run(shop, output, by_city=SALES_BY_CITY_SPECS, wide=WIDE_SALES_SPECS[:2])[
            "by_city"
        ].row_count
        == 6
    )


def test_rejects_sheets_with_circular_dependencies(shop, output):
    cyclic_spec = (
        SALES_TABLE,
        "LEFT",
        "final_opti_store",
        "sale_id",
        "sale_id",
        None,
        None,
    )
    report = run(
        shop,
        output,
        by_city=SALES_BY_CITY_SPECS,
        wide=[*WIDE_SALES_SPECS, cyclic_spec],
        items=ITEM_SPECS,
    )
    assert [name for name, row in report.items() if row.outcome == "built"] == ["items"]
    assert "circle" in report["wide"].reason


def test_rejects_sheet_with_rejected_dependency(shop, output):
    report = run(
        shop,
        output,
        by_city=SALES_BY_CITY_SPECS,
        wide=[(*OPEN_CITY_SPEC[:5], "town", None)],
    )
    assert (
        report["by_city"].outcome == "rejected"
        and "final_opti_sales" in report["by_city"].reason
    )
