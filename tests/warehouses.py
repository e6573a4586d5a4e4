"""Helpers that generate small versions of the freight warehouse for tests.

All values are synthetic, and malformed values are intentional.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from evenkeel.freight.warehouse import SCHEMAS
from tests.support import data_dir

EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "MISSING",
    "missing",
    "a_b",
    "a",
    "_",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
]
# Two characters whose order by code point is the reverse of their order in UTF-16.
EDGE_CASE_KEYS += [
    "\N{PACKAGE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "x" * 700,
    "it's",
    "tab\t",
]
# Partition values that sort differently as strings and as numbers, or that need escaping in a partition path.
LOADS = [
    "007",
    "7",
    "10",
    "9",
    "2025-12-01",
    "2025/12/02 10:00",
    "a=b%3A",
    "x+y",
    "z\xf6ne [1]*",
]
ACCOUNTS = ["A1", "A2", "A3", "A4", "a1", " A2 "]
PRODUCTS = ["P1", "P2", "P3", "P4", "p3 "]
DEPOTS = ["HUB", "D1", "D2", "D3"]
SERVICES = ["STD", "EXP", "EXP_AM"]
CODES = ["FREE", "AM_FREE", "OK", "CXL", "MISSING", None]
AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("-4.50"),
    Decimal("12.25"),
    Decimal("9999999999.99"),
]
NUMERIC_STRINGS = [
    None,
    "",
    " 75 ",
    ".5",
    "5.",
    "1e3",
    "-0",
    "+1E-2",
    "1e999",
    "1,299.00",
    "40d",
    "0x10",
    "NaN",
    "inf",
]
NUMERIC_STRINGS += [
    ".",
    "1\n",
    "\t2",
    "1 2",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "e5",
    "1.2.3",
]
TABLES = [
    "fact_a_t",
    "Fact_A_Daily",
    "hist_b",
    "dim_c",
    "x_d_t",
    "x_e_t",
    "_f_",
    "scratch_",
    "g",
]
COLUMNS = ["k", "K ", "v", "yr", "price_rank", "\xa0feed"]


def _read_source_table(table):
    return pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet")


def _rows(rng, num_rows, **choices):
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(num_rows)
    ]


def _add_surrogate_keys(rows, key_column):
    return [
        row | {key_column: row_number} for row_number, row in enumerate(rows, start=1)
    ]


def _generate_fact_tables(rng):
    shipments = _rows(
        rng,
        400,
        shipment_id=[*range(150), -(2**63), 2**63 - 1],
        account_no=ACCOUNTS * 3 + EDGE_CASE_KEYS,
        product_code=PRODUCTS * 6 + EDGE_CASE_KEYS,
        origin_depot=DEPOTS * 4 + EDGE_CASE_KEYS,
        dest_depot=DEPOTS * 4 + EDGE_CASE_KEYS,
        service_code=SERVICES * 4 + [None, "MISSING"],
        promo_code=CODES,
        status_code=CODES + [""],
        courier_id=[None, 1, 2, 3, 99],
        weight_kg=[
            None,
            0.0,
            -0.0,
            0.5,
            2.25,
            1e9,
            float("nan"),
            float("inf"),
            float("-inf"),
        ],
        charge=AMOUNTS,
        declared_value=NUMERIC_STRINGS,
        booked_at=[
            None,
            datetime(1969, 12, 31, 23, 59),
            datetime(2025, 12, 1),
            datetime(2025, 12, 1, 23, 59, 59),
        ],
        remark=[None, "", 'two\nlines, "quoted"', "r" * 11_000],
        load_date=LOADS + LOADS[-1:] * 3,
    )
    # Skew the data: a third of all rows are duplicates of one row, and one load partition has a single row.
    duplicate_row = shipments[0] | {
        "account_no": "A1",
        "product_code": "P1",
        "load_date": LOADS[-1],
    }
    shipments += [duplicate_row] * 200 + [duplicate_row | {"load_date": "lone"}]
    claims = _rows(
        rng,
        200,
        claim_id=range(150),
        shipment_id=[None, -1, *range(20)],
        account_no=ACCOUNTS + EDGE_CASE_KEYS,
        courier_id=[None] * 9 + [1, 2],
        depot_code=DEPOTS * 3 + [None, "MISSING"],
        reason_code=CODES + EDGE_CASE_KEYS,
        severity=[None, 1, 1, 1, 5, -(2**31)],
        amount=AMOUNTS,
        filed_on=[None, date(1960, 1, 1), date(2025, 12, 1)],
        claim_year=[2025] * 5 + [2024, None],
        claim_month=[9, 10, 10, None],
        claim_day=[9, 10, 10, None],
    )
    claims.append(claims[0] | {"claim_year": 2026, "claim_month": 1, "claim_day": None})
    return {"fact_shipment_daily": shipments, "fact_claim_daily": claims}


def _generate_dimension_tables(rng):
    names = [None, "one", "two", "O'Neil, \xc5"]
    accounts = _rows(
        rng,
        24,
        account_no=["A1", "A2", "A3", "A4", "MISSING", "", "unused"],
        account_name=names,
        account_segment=[None, "retail", "trade"],
        credit_limit=AMOUNTS,
        valid_from=[None, date(2024, 1, 1), date(2025, 11, 28), date(2025, 12, 5)],
        is_current=["Y", "Y", "N", "y", None],
    )
    products = _rows(
        rng,
        12,
        product_code=["P1", "P2", "P3", "P4", "MISSING", "unused"],
        product_name=names,
        product_group=[None, "books"],
        is_active=[1, 1, 0, None],
    )
    products += [{"product_code": "P1", "is_active": 1}] * 2
    couriers = _rows(
        rng,
        6,
        call_sign=names,
        fleet=["van", "contractor", None],
        home_depot=[*DEPOTS, None],
    )
    depot_codes = [*DEPOTS, None, "MISSING", "unused"]
    return {
        "dim_account": _add_surrogate_keys(accounts, "account_sk"),
        "dim_product": products,
        "dim_courier": _add_surrogate_keys(couriers, "courier_id"),
        "dim_depot": _rows(
            rng,
            10,
            depot_code=depot_codes,
            depot_name=names,
            country_code=["XA", "XB", None],
            is_open=[1, 1, 0, None],
        ),
        "dim_service": _rows(
            rng,
            6,
            service_code=[*SERVICES, None],
            service_name=names,
            transit_days=[1, 9, None],
        ),
        "dim_code": _rows(
            rng,
            20,
            code_type=["PROMO", "STATUS", "REASON", None],
            code_value=CODES,
            code_label=names,
        ),
    }


def _metadata(rng):
    blanks = [None, "", " \t"]
    final_tables = [
        f"final_opti_{tag}" for tag in ("a", "B ", "c", "d", "e", "f", "", "g")
    ]
    spec_rows = _rows(
        rng,
        500,
        db_name=["one", "One", "two", "", *(f"db{i}" for i in range(20))],
        spec_name=["s1", "S1", "s2", "s3", " s4", 'a "b",\nc', ""],
        base_table=[*TABLES, *TABLES, "", " FACT_A_T\r\n", "unknown"],
        join_type=[*blanks, "left", "Inner\n", "FULL", "CROSS"],
        join_table=[*blanks, *TABLES, *final_tables],
        join_column_source=[*blanks, *COLUMNS],
        join_column_target=[*blanks, *COLUMNS],
        final_select_column=[*blanks, *COLUMNS, "Provider"],
        filter_join=[
            *blanks,
            "v IN ('a',  \"B\")",
            "k = 1\r\nAND v = '\\'\N{EM SPACE}",
        ],
    )
    spec_rows += [
        row | {"final_select_column": rng.choice(COLUMNS)} for row in spec_rows[:60]
    ]
    spec_rows = _add_surrogate_keys(spec_rows, "spec_row")
    spec_rows += [
        row
        for row in _read_source_table("join_spec").to_pylist()
        if row["db_name"] == "freight"
    ]

    values = [
        "9",
        "10",
        "010",
        "-3",
        "",
        "tmp",
        "1" * 19,
        "5\n",
        "a+b%3ac",
        "%253A",
        "100%",
        "%C3%A9",
        "x=y",
        "\xe9",
    ]
    segments = [
        f"{name}={value}"
        for name in ("yr", "YR", "feed")
        for value in [*values, "__HIVE_DEFAULT_PARTITION__"]
    ]
    segments += ["stray", ""]
    partitions, descriptions = [], []
    for db_name in ("one", "One", "two", "db0", "db1"):
        for table_name in TABLES:
            table_choices = {"db_name": [db_name], "table_name": [table_name]}
            paths = {
                "/".join(rng.choices(segments, k=rng.randint(1, 3)))
                for _ in range(rng.randint(0, 9))
            }
            for path in sorted(paths):
                partitions += _rows(
                    rng,
                    1,
                    partition_path=[path],
                    created_at=[
                        datetime(2025, 1, day, hour)
                        for day in (1, 2, 30)
                        for hour in (0, 23)
                    ],
                    total_bytes=[
                        None,
                        -1,
                        0,
                        1,
                        2 * 2**30,
                        5 * 2**30,
                        10 * 2**30 + 1,
                        70 * 2**30,
                        2**45,
                    ],
                    **table_choices,
                )
            describe_rows = _rows(
                rng,
                rng.randint(0, 14),
                col_name=[
                    *COLUMNS * 3,
                    *blanks,
                    "# col_name",
                    "# Partition Information",
                    " # Partition Information ",
                ],
                data_type=[None, "", "int", " BIGINT ", "string", "integer"],
                **table_choices,
            )
            descriptions += _add_surrogate_keys(describe_rows, "line_no")
    return {
        "join_spec": spec_rows,
        "catalog_partitions": partitions,
        "catalog_descriptions": descriptions,
    }


def write_edge_case_warehouse(output_dir, seed=1):
    """Write a warehouse in which nearly every row is an edge case, and return its path."""
    rng = random.Random(seed)
    for table, rows in (
        _generate_fact_tables(rng) | _generate_dimension_tables(rng) | _metadata(rng)
    ).items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, _read_source_table(table).schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_empty_warehouse(output_dir):
    """Write a warehouse with populated dimensions and sheets but empty fact and catalog tables, and return its path."""
    for table in SCHEMAS:
        data = _read_source_table(table)
        pq.write_table(
            data[:0] if table.startswith(("fact_", "catalog_")) else data,
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
