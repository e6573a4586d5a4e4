"""Read join sheets from Excel workbooks, one sheet per file."""

import io
import posixpath
import zipfile
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.text import strip
from evenkeel.operators.joins import skew_aware_join
from evenkeel.operators.sheets import CELL_COLUMNS
from evenkeel.sources.scratch import materialize


def read_sheets_xlsx(spark: SparkSession, path: str, db_name: str) -> DataFrame:
    """Read the first worksheet of an ``.xlsx`` file, or of each file in a folder, as join sheets for ``db_name``.

    Each sheet is named after its file, and ``spec_row`` is the Excel row number. Row 1 contains the
    headers, in any order; a missing header raises an error naming it. Workbooks are parsed on
    the executors, and Spark pivots their cells into rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "[!~]*.xlsx")
        .load(path)
    )
    cells_df = materialize(
        files_df.select("path", F.inline_outer(_worksheet_cells("content"))),
        "workbook_cells",
    )

    header = F.when(F.col("row") == 1, F.lower(strip("text")))
    missing_columns = F.array_except(
        F.lit(list(CELL_COLUMNS)), F.collect_set(header)
    ).alias("lacking")
    invalid_workbook = (
        cells_df.groupBy("path")
        .agg(missing_columns)
        .filter(F.size("lacking") > 0)
        .first()
    )
    if invalid_workbook:
        raise InputError(
            f"the workbook {invalid_workbook.path} has no column {', '.join(invalid_workbook.lacking)}"
        )

    headers_df = cells_df.select("path", "letters", header.alias("header")).filter(
        F.col("header").isin(*CELL_COLUMNS)
    )
    return (
        skew_aware_join(
            cells_df.filter(F.col("row") > 1), headers_df, ["path", "letters"]
        )
        .groupBy("path", "row")
        .pivot("header", list(CELL_COLUMNS))
        .agg(F.min_by("text", F.lpad("letters", 3, " ")))
        .select(
            F.col("row").alias("spec_row"),
            F.lit(db_name).alias("db_name"),
            F.regexp_extract("path", r"([^/]*)\.xlsx$", 1).alias("spec_name"),
            *CELL_COLUMNS,
        )
    )


def _worksheet_cells(content_column: str) -> Column:
    """Extract the row number, column letters and text of each cell in a workbook's first worksheet."""

    # Nested so that the UDF is pickled by value and executors don't need this package installed.
    @F.udf("array<struct<row: long, letters: string, text: string>>", useArrow=True)
    def parse_workbook(content: bytes) -> list[tuple]:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def read_xml(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.join("/xl", name).lstrip("/"))
            )

        def extract_text(item: ElementTree.Element) -> str:
            return "".join(
                run.text or ""
                for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
            )

        rels = {rel.get("Id"): rel for rel in read_xml("_rels/workbook.xml.rels")}
        string_parts = [
            rel.get("Target")
            for rel in rels.values()
            if rel.get("Type").endswith("/sharedStrings")
        ]
        shared_strings = [
            extract_text(item)
            for name in string_parts
            for item in read_xml(name).iterfind("{*}si")
        ]
        first_sheet = read_xml("workbook.xml").find("{*}sheets/{*}sheet")
        rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )

        cells = []
        for cell in read_xml(rels[rel_id].get("Target")).iterfind(
            "{*}sheetData/{*}row/{*}c"
        ):
            column_letters = cell.get("r").rstrip("0123456789")
            text = (
                extract_text(cell.find("{*}is"))
                if cell.find("{*}is") is not None
                else cell.findtext("{*}v")
            )
            if cell.get("t") == "s" and text:
                text = shared_strings[int(text)]
            cells.append(
                (int(cell.get("r").removeprefix(column_letters)), column_letters, text)
            )
        return cells

    return parse_workbook(content_column)
