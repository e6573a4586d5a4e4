"""Tests for reading sheets from files and converting them to lookups and build waves."""

import random
import zipfile
from xml.sax.saxutils import escape

import pytest

from evenkeel.errors import InputError, SheetError
from evenkeel.operators.build_order import compute_build_waves
from evenkeel.operators.lookups import Lookup
from evenkeel.operators.sheets import CELL_COLUMNS, clean_sheets
from evenkeel.plans.sheet import read_sheet
from evenkeel.sources.csv_files import read_sheets_csv, write_csv
from evenkeel.sources.workbooks import read_sheets_xlsx
from tests.shops import (
    OPEN_CITY_SPEC,
    PRICE_SPEC,
    SALE_ID_SPEC,
    SALES_TABLE,
    sheet,
    sheet_rows,
)
from tests.support import row_multiset

# A spec row with deliberately inconsistent casing and whitespace.
DIRTY_PRICE_SPEC = (
    " Fact_Sales_Daily\n",
    " ",
    "DIM_ITEM\xa0",
    "\titem",
    "Item",
    "price ",
    "",
)


def test_sheet_is_normalized_and_deduplicated(spark):
    specs_df = sheet_rows(
        spark,
        "shop",
        sales=[DIRTY_PRICE_SPEC, OPEN_CITY_SPEC, PRICE_SPEC],
        other=[SALE_ID_SPEC],
    )
    assert read_sheet(specs_df, "shop", "sales") == sheet(PRICE_SPEC, OPEN_CITY_SPEC)
    assert row_multiset(clean_sheets(clean_sheets(specs_df))) == row_multiset(
        clean_sheets(specs_df)
    )
    with pytest.raises(SheetError, match="no sheet returns"):
        read_sheet(specs_df, "shop", "returns")


def test_layout_merges_rows_of_same_lookup_and_skips_incomplete_rows():
    is_open_spec = (*OPEN_CITY_SPEC[:5], "is_open", "is_open")
    incomplete_spec = (SALES_TABLE, "LEFT", "dim_item", "item", None, "price", None)
    layout = sheet(OPEN_CITY_SPEC, SALE_ID_SPEC, incomplete_spec, is_open_spec).layout(
        keep=["day"]
    )
    assert layout.columns == ["day", "city", "sale_id", "is_open"]
    outputs = {"city": "city", "is_open": "is_open"}
    assert layout.lookups == [
        Lookup("dim_store", "store", "store", outputs, "inner", "is_open")
    ]


def test_layout_renames_colliding_output_columns():
    specs = [
        (SALES_TABLE, "LEFT", "dim_store", "store", "store", "city", f"{i} > 0")
        for i in range(4)
    ]
    assert sheet(*specs).layout().columns == [
        "city",
        "dim_store_city",
        "store_city",
        "city_2",
    ]


def test_check_reports_all_validation_errors_at_once(shop):
    invalid_sheet = sheet(
        (SALES_TABLE, "LFET", "dim_item", "sku", "item", "colour", None),
        (SALES_TABLE, "LEFT", "dim_lane", None, None, None, None),
        (SALES_TABLE, "LEFT", "dim_store", "store", "store", "city", "is_open AND"),
    )
    with pytest.raises(SheetError) as exc_info:
        invalid_sheet.check(
            {table: shop[table] for table in invalid_sheet.tables if table in shop}
        )
    for message in (
        "type LFET",
        "no column sku",
        "no column colour",
        "table dim_lane",
        "row 3: the filter",
    ):
        assert message in str(exc_info.value)


def test_csv_round_trip_preserves_cell_values(spark, output):
    # Generate random cell values from characters that CSV treats specially.
    rng, special_chars = random.Random(1), [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        " ",
        "\0",
        "'",
        "\xe9",
    ]
    fuzz_rows = [
        ["".join(rng.choices(special_chars, k=rng.randint(1, 4))) for _ in CELL_COLUMNS]
        for _ in range(2000)
    ]
    specs_df = sheet_rows(spark, "shop", sales=[SALE_ID_SPEC, *fuzz_rows])
    write_csv(specs_df.select(*reversed(specs_df.columns)), output)
    assert row_multiset(read_sheets_csv(spark, output)) == row_multiset(specs_df)


def test_rejects_csv_with_missing_column(spark, output):
    write_csv(sheet_rows(spark, "shop", sales=[PRICE_SPEC]).drop("join_type"), output)
    with pytest.raises(InputError, match="no column join_type"):
        read_sheets_csv(spark, output)


def write_workbook(path, rows):
    """Write a minimal XLSX workbook, using shared strings for the header and inline strings for other cells."""
    base_ns = "http://schemas.openxmlformats.org"
    main_ns = f"{base_ns}/spreadsheetml/2006/main"
    rel_ns = f"{base_ns}/officeDocument/2006/relationships"

    def render_cell(row_number, col_index, text):
        cell_ref = f"{chr(ord('A') + col_index)}{row_number}"
        if row_number == 1:
            return f'<c r="{cell_ref}" t="s"><v>{col_index}</v></c>'
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    rows_xml = "".join(
        f"<row>{''.join(render_cell(row_number, col_index, text) for col_index, text in enumerate(row) if text)}</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets><sheet r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f"""<Relationships xmlns="{base_ns}/package/2006/relationships">
            <Relationship Id="a" Type="{rel_ns}/worksheet" Target="worksheets/sheet7.xml"/>
            <Relationship Id="b" Type="{rel_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/></Relationships>""",
        "sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(f"<si><t>{text}</t></si>" for text in rows[0])}</sst>',
        "worksheets/sheet7.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)


def test_reads_each_workbook_in_directory_as_sheet(spark, tmp_path):
    low_price_spec = (*PRICE_SPEC[:6], "price < 5")
    write_workbook(
        tmp_path / "sales.xlsx", [CELL_COLUMNS, SALE_ID_SPEC, (), low_price_spec]
    )
    write_workbook(
        tmp_path / "open stores.xlsx",
        [("note", *reversed(CELL_COLUMNS)), ("ignored", *reversed(OPEN_CITY_SPEC))],
    )
    assert row_multiset(read_sheets_xlsx(spark, str(tmp_path), "shop")) == {
        (2, "shop", "sales", *SALE_ID_SPEC): 1,
        (4, "shop", "sales", *low_price_spec): 1,
        (2, "shop", "open stores", *OPEN_CITY_SPEC): 1,
    }


def test_rejects_workbook_with_missing_column(spark, tmp_path):
    write_workbook(tmp_path / "sales.xlsx", [CELL_COLUMNS[:-1], PRICE_SPEC])
    with pytest.raises(InputError, match="sales.xlsx has no column filter_join"):
        read_sheets_xlsx(spark, str(tmp_path / "sales.xlsx"), "shop")


def test_waves_follow_longest_dependency_path_and_cycles_block_downstream_sheets(spark):
    dependencies = {
        "a": "",
        "b": "a",
        "c": "ab",
        "d": "ca",
        "own": "",
        "p": "q",
        "q": "pa",
        "r": "pd",
    }
    sheets = {
        name: [
            (f"fact_{name}", None, f"final_opti_{tag}", "k", "k", None, None)
            for tag in [name, *deps]
        ]
        for name, deps in dependencies.items()
    }
    waves = compute_build_waves(sheet_rows(spark, "shop", **sheets)).collect()
    assert {row.spec_name: row.needs for row in waves} == {
        name: len(deps) for name, deps in dependencies.items()
    }
    expected = {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 3,
        "own": 0,
        "p": None,
        "q": None,
        "r": None,
    }
    assert {row.spec_name: row.wave for row in waves} == expected
