"""A synthetic shop database, small enough to specify the expected wide tables by hand."""

from collections import Counter

from evenkeel.operators.columns import small_frame
from evenkeel.operators.sheets import SHEET_SCHEMA
from evenkeel.plans.sheet import Sheet, SheetRow

SALES_TABLE = "fact_sales_daily"
SALE_SCHEMA = "sale_id int, store string, item string, day int"
SALE_ROWS = [
    (1, "north", "pen", 9),
    (2, "south", "ink", 9),
    (3, "north", "pen", 10),
    (4, "north", "ink", 10),
    (5, "north", "cap", 10),
    (6, "north", "pad", 10),
    (7, "north", None, 10),
    (8, None, "pen", 10),
    (9, "south", "pen", 10),
]
STORE_SCHEMA = "store string, city string, is_open boolean"
STORE_ROWS = [
    ("north", "Oslo", True),
    ("south", "Rome", False),
    (None, "online", True),
    ("west", "Cork", True),
]
ITEM_SCHEMA = "item string, price int"
ITEM_ROWS = [("pen", 2), ("ink", 5), ("ink", 6), ("pad", 3)]

# Sheet row fields: base table, join type, join table, source key, target key, output column and filter.
SALE_ID_SPEC = (SALES_TABLE, "LEFT", SALES_TABLE, None, None, "sale_id", None)
OPEN_CITY_SPEC = (
    SALES_TABLE,
    "INNER",
    "dim_store",
    "store",
    "store",
    "city",
    "is_open",
)
PRICE_SPEC = (SALES_TABLE, "LEFT", "dim_item", "item", "item", "price", None)

# Expected result of applying the three specs above to the day=10 partition.
EXPECTED_WIDE_SALES = Counter(
    [
        (3, "Oslo", 2),
        (4, "Oslo", 5),
        (4, "Oslo", 6),
        (5, "Oslo", None),
        (6, "Oslo", 3),
        (7, "Oslo", None),
        (8, "online", 2),
    ]
)


def create(output_location):
    """Save the shop tables and return their database."""
    spark = output_location.database.spark
    output_location.save(
        small_frame(spark, SALE_ROWS, SALE_SCHEMA).coalesce(1), SALES_TABLE, ["day"]
    )
    output_location.save(
        small_frame(spark, STORE_ROWS, STORE_SCHEMA).coalesce(1), "dim_store"
    )
    output_location.save(
        small_frame(spark, ITEM_ROWS, ITEM_SCHEMA).coalesce(1), "dim_item"
    )
    return output_location.database


def sheet(*rows):
    """Build a Sheet from already normalized join spec rows."""
    return Sheet(
        "sales",
        tuple(
            SheetRow(row_number, *row) for row_number, row in enumerate(rows, start=1)
        ),
    )


def sheet_rows(spark, db_name, **sheets):
    """Build a DataFrame of raw sheet rows. Each keyword argument maps a sheet name to its rows."""
    rows = [
        (db_name, sheet_name, *row)
        for sheet_name, rows in sheets.items()
        for row in rows
    ]
    return small_frame(
        spark,
        [(row_number, *row) for row_number, row in enumerate(rows, start=1)],
        SHEET_SCHEMA,
    )
