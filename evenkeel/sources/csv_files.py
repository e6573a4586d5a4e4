"""Read and write user-facing CSV files: join sheet inputs and profile exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from evenkeel.functions.text import parse_number
from evenkeel.operators.columns import require_columns
from evenkeel.operators.profile import FIVE_NUMBER_COLUMNS
from evenkeel.operators.sheets import CELL_COLUMNS, SHEET_KEY, SHEET_COLUMNS

# Spreadsheet CSV dialect: header row, doubled quotes, and line breaks and whitespace preserved in cells.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of CSV files with ``df`` and read it back."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(path, schema=df.schema)


def read_sheets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw join sheets from a CSV file or a folder of files with the same header.

    Columns may be in any order, and extra columns are ignored. A missing column raises an error naming it.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    require_columns(raw_df, SHEET_COLUMNS, f"the sheet file {path}")
    schema = StructType(
        [
            StructField(
                name, LongType() if name.lower() == "spec_row" else StringType()
            )
            for name in raw_df.columns
        ]
    )
    # With enforceSchema disabled, Spark validates each file's header against the schema.
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST"
    )
    # CSV does not distinguish empty strings from nulls, and sheet keys must not be null.
    key_columns = [F.coalesce(name, F.lit("")).alias(name) for name in SHEET_KEY]
    return df.select("spec_row", *key_columns, *CELL_COLUMNS)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read column names and five-number summaries from an exported profile. Non-numeric values become null."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    require_columns(df, ["column_name", *FIVE_NUMBER_COLUMNS], f"the profile {path}")
    return df.select(
        "column_name",
        *(
            parse_number(name).try_cast("long").alias(name)
            for name in FIVE_NUMBER_COLUMNS
        ),
    )
