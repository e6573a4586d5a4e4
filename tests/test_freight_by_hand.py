"""Test freight jobs on small synthetic inputs against hand-computed results."""

import os
import re
from datetime import datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.freight import catalog, keys, lookup_checks, profiles, sheets, sizes
from evenkeel.freight.warehouse import SCHEMAS, SHIPMENTS, Warehouse
from evenkeel.operators.sheets import SHEET_COLUMNS
from evenkeel.sources.files import list_names
from evenkeel.sources.scratch import scratch_root
from tests import brute_force
from tests.support import assert_same_rows, row_multiset, data_files

GIB = 2**30


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_spec(*rows, db_name="db"):
    """Build join spec rows, prefixing each with a 1-based row number and the database name."""
    return [
        dict(zip(SHEET_COLUMNS, (row_number, db_name, *row)))
        for row_number, row in enumerate(rows, start=1)
    ]


def make_descriptions(**tables):
    """Build catalog description rows from ``name:type`` strings, in reverse order."""
    lines = [
        ("db", name, n, *line.split(":"))
        for name, description in tables.items()
        for n, line in enumerate(description)
    ]
    return table("db_name table_name line_no col_name data_type", *reversed(lines))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows. Omitted tables are empty and omitted columns are null."""

    def run_job(job, shipments=(), **tables):
        for name, ddl in SCHEMAS.items():
            rows = list({SHIPMENTS: shipments, **tables}.get(name, ()))
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return job(spark, str(tmp_path))

    return run_job


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def read_side_table(result_df, name):
    """Read a side output from a sibling directory of the job's result table."""
    return result_df.sparkSession.read.parquet(
        re.sub("[^/]+/[^/]+$", name, result_df.inputFiles()[0])
    )


def test_partition_columns(run):
    header = ["# Partition Information", "# col_name:data_type"]
    lines = make_descriptions(
        a=["id:int", *header, " Yr : int ", "day", " ", "Owner:me"],
        flat=["id:int"],
        cut=header,
    )
    result_df = run(catalog.discover_partition_columns, catalog_descriptions=lines)
    assert_result_rows(
        result_df, ("db", "a", 1, "Yr", "int"), ("db", "a", 2, "day", None)
    )


def test_latest_partition_by_type(run):
    paths = [
        *product(["number", "text"], ["d=9", "d=10"]),
        ("number", "d=tmp"),
        ("no", "d=__HIVE_DEFAULT_PARTITION__"),
    ]
    latest_df = run(
        catalog.latest_partition_typed,
        catalog_partitions=table(
            "db_name table_name partition_path", *(("db", *path) for path in paths)
        ),
        catalog_descriptions=make_descriptions(number=["d:INT"], text=["d:string"]),
    )
    assert_result_rows(
        latest_df.drop("db_name"),
        ("number", "d=10", 1, True),
        ("text", "d=9", 0, False),
        ("no", None, 1, True),
    )


def test_invalid_spec_rows_are_quarantined_and_valid_sheets_accepted(run):
    rows = make_spec(
        ("good", " FACT ", "inner", "dim", "k", "k", "v"),
        ("bad", "fact", None, "dim", "k", "k", "v"),
        ("bad", "fact", "outer", "dim", "x", "y", "z"),
        ("bad", "other", None, "gone", "k", None, "v"),
    )
    errors_df = run(
        sheets.validate_join_spec,
        join_spec=rows,
        catalog_descriptions=make_descriptions(fact=["k"], dim=["k", "v"]),
    )
    errors_by_row = {
        3: ["bad_type", "unknown_source", "unknown_target", "unknown_output"],
        4: ["mixed_base", "unknown_base", "unknown_table", "incomplete"],
    }
    assert_result_rows(
        errors_df,
        *(
            (row, error, "db", "bad")
            for row in errors_by_row
            for error in errors_by_row[row]
        ),
    )
    assert row_multiset(
        read_side_table(errors_df, "quarantine")["spec_row", "join_table"]
    ) == {(3, "dim"): 4, (4, "gone"): 4}
    accepted_df = read_side_table(errors_df, "accepted").select(*SHEET_COLUMNS[2:])
    assert_result_rows(
        accepted_df, ("good", "fact", "INNER", "dim", "k", "k", "v", None)
    )


SHEET_WITH_DUPLICATES = make_spec(
    ("s", "fact", None, "dim", " B_Rank", "k", "y", None),
    ("s", "fact", "inner", "dim", "a", "k", None, "V > 1"),
    ("s", "fact", "left", "DIM", "b_rank", "k", "x", " "),
    ("s", "fact", None, "dim", "b_rank", "k", "y", None),
    ("s", "fact", None, "fact", "c", "c", "c", None),
    ("s", "fact", None, "dim", "a", None, "z", None),
)


def test_distinct_lookups(run):
    assert_result_rows(
        run(sheets.distinct_lookups, join_spec=SHEET_WITH_DUPLICATES),
        ("db", "s", 1, "LEFT", "dim", "b_rank", "k", None, "y,x"),
        ("db", "s", 2, "INNER", "dim", "a", "k", "V > 1", ""),
    )


def test_sheet_key_columns(run):
    result_df = run(sheets.sheet_key_columns, join_spec=SHEET_WITH_DUPLICATES)
    assert_result_rows(
        result_df,
        ("db", "s", "b_rank", 1, 3),
        ("db", "s", "a", 2, 2),
        ("db", "s", "c", 3, 1),
    )


def test_change_impact_uses_shortest_path_with_cyclic_dependencies(run):
    dependencies = [
        ("a", "dim"),
        ("b", "final_opti_a"),
        ("c", "final_opti_b"),
        ("b", "final_opti_c"),
        ("c", "fact_a"),
    ]
    rows = make_spec(
        *((name, f"fact_{name}", None, upstream) for name, upstream in dependencies)
    )
    depths = {
        "dim": {"a": 1, "b": 2, "c": 3},
        "fact_a": {"a": 1, "b": 2, "c": 1},
        **dict.fromkeys(["fact_b", "final_opti_a", "final_opti_c"], {"b": 1, "c": 2}),
        **dict.fromkeys(["fact_c", "final_opti_b"], {"c": 1, "b": 2}),
    }
    impact_df = run(sheets.table_change_impact, join_spec=rows)
    assert_result_rows(
        impact_df,
        *(
            ("db", name, *sheet_depth)
            for name in depths
            for sheet_depth in depths[name].items()
        ),
    )


def make_partition_sizes(*rows):
    partitions = (
        ("db", name, f"d={n}", datetime(2025, 1, day), size)
        for n, (name, day, size) in enumerate(rows)
    )
    return table(
        "db_name table_name partition_path created_at total_bytes", *partitions
    )


def test_size_forecast(run):
    growing = [("up", 1, GIB), ("up", 3, 2 * GIB), ("up", 9, -1)]
    shrinking = [("down", 1, GIB), ("down", 2, 0)]
    partitions = make_partition_sizes(
        *growing, *shrinking, ("once", 1, GIB), ("once", 1, 0)
    )
    forecast_df = run(sizes.forecast_partition_size, catalog_partitions=partitions)
    assert_result_rows(
        forecast_df, ("db", "up", 2, 0.5, 17.0), ("db", "down", 2, -1.0, 0.0)
    )


def test_memory_advice_fits_each_container(run):
    advice_df = run(
        sizes.infer_memory_limit,
        catalog_partitions=make_partition_sizes(("t", 1, 20 * GIB), ("t", 2, None)),
    )
    assert_result_rows(
        advice_df.drop("db_name", "table_name", "size_gb"),
        ("default", 4.5, 3, 1152),
        ("small", 8.0, 6, 2048),
        ("medium", 22.5, 16, 5760),
        ("large", 96.5, 24, 74240),
        ("unreadable", 52.0, 24, 28672),
    )


def test_key_bytes_per_load(run):
    rows = table(
        "load_date account_no product_code status_code",
        ("1", "é", "", "ab"),
        ("1",),
        ("2", None, "x"),
    )
    assert_result_rows(
        run(sizes.partition_size_report, rows),
        ("1", 2, 6, 6, 6 / GIB),
        ("2", 1, 1, 1, 1 / GIB),
    )


# Account keys sorted by hash code. The hash codes are roughly evenly spaced.
KEYS_IN_HASH_ORDER = sorted(map(str, range(4000)), key=brute_force.code)
ACCOUNTS_BY_VERDICT = {
    "caught": [KEYS_IN_HASH_ORDER[0]] * 38 + KEYS_IN_HASH_ORDER[-2:],
    "even": KEYS_IN_HASH_ORDER[::100],
    "false_alarm": KEYS_IN_HASH_ORDER[:25] + KEYS_IN_HASH_ORDER[-15:],
    "missed": KEYS_IN_HASH_ORDER[::125] + [KEYS_IN_HASH_ORDER[1876]] * 8,
}
LOADS_BY_VERDICT = table(
    "load_date account_no",
    *(
        (load, account)
        for load, accounts in ACCOUNTS_BY_VERDICT.items()
        for account in accounts
    ),
)


def test_skew_flag_audit_reports_each_verdict(run):
    assert_result_rows(
        run(profiles.skew_flag_audit, LOADS_BY_VERDICT)
        .where("column_name = 'account_no'")
        .drop("column_name"),
        ("caught", 40, True, 0.95, "caught"),
        ("even", 40, False, 0.025, "even"),
        ("false_alarm", 40, True, 0.025, "false_alarm"),
        ("missed", 40, False, 0.2, "missed"),
    )


def test_learned_threshold_is_closest_to_default_without_false_positives(run):
    # The added training load has quartiles near 0.1, 0.21 and 0.9 of the hash range, giving a skewness near 0.725.
    accounts = [
        min(
            KEYS_IN_HASH_ORDER,
            key=lambda key: abs(brute_force.code(key) / 2**31 - fraction),
        )
        for fraction in (0.1, 0.21, 0.9)
    ]
    indices = [
        *(
            KEYS_IN_HASH_ORDER.index(key) - offset
            for key in accounts
            for offset in (0, 1)
        ),
        -1,
        -2,
    ]
    rows = LOADS_BY_VERDICT + table(
        "load_date account_no", *(("0", KEYS_IN_HASH_ORDER[index]) for index in indices)
    )
    # The six all-null columns are false negatives (hot but never flagged) in two training and three test loads.
    expected = [
        (percent, 12 + (percent <= 70), 18 + 2, percent == 75)
        for percent in range(5, 100, 5)
    ]
    assert_result_rows(run(profiles.learn_skew_threshold, rows), *expected)


def test_bucket_balance(run):
    buckets_df = run(
        keys.hash_bucket_balance,
        table("account_no", [None], [None], ["MISSING"], ["a"]),
    )
    non_empty_df = buckets_df.where(
        "column_name = 'account_no' AND row_count > 0"
    ).drop("column_name")
    assert_result_rows(non_empty_df, (34, 3, 1, 3, 75.0), (70, 1, 1, 1, 25.0))
    assert buckets_df.count() == 700


def test_key_hygiene(run):
    values = [
        None,
        "MISSING",
        "",
        "  ",
        "ab",
        "ab",
        " AB",
        "Ab ",
        "\tab",
        "éééé",
        "ÉÉÉÉ",
    ]
    report_df = run(
        keys.key_hygiene_report, table("account_no", *([value] for value in values))
    )
    filtered_df = report_df.where("column_name IN ('account_no', 'promo_code')")
    assert_result_rows(
        filtered_df,
        ("account_no", 1, 1, 2, 2, 2, 3, 8),
        ("promo_code", 11, 0, 0, 0, 0, 0, None),
    )


def test_composite_key_collisions(run):
    triples = [
        ("a_b", "c", "d"),
        ("a", "b_c", "d"),
        ("a", "b_c", "d"),
        ("x", None, "y"),
        ("x", "MISSING", "y"),
        "pqr",
    ]
    collisions_df = run(
        keys.composite_key_collisions,
        table("service_code promo_code status_code", *triples),
    )
    assert_result_rows(
        collisions_df, ("a_b_c_d", 2, 3, "separator"), ("x_MISSING_y", 2, 2, "sentinel")
    )


def test_join_size_by_key(run):
    claims = table("account_no", "a", "a", [None], ["MISSING"], "c")
    result_df = run(
        keys.join_size_by_key,
        table("account_no", "a", "a", "a", [None], "b"),
        fact_claim_daily=claims,
    )
    assert_result_rows(result_df, ("a", 3, 2, 6, 0.75), ("MISSING", 1, 2, 2, 0.25))


ACCOUNTS = table(
    "account_sk account_no is_current",
    (1, "A", "Y"),
    (2, "A", "Y"),
    (3, "B", "N"),
    (4, "MISSING", "Y"),
)
PRODUCTS = table("product_code is_active", ("P", 1), ("Q", None), ("Q", None))
BOOKINGS = table(
    "shipment_id load_date account_no product_code",
    (1, "1", "A", "P"),
    (2, "1", None, "P"),
    (3, "1", "B", "R"),
    (4, "1", " a", "P"),
    (5, "2", "B", "P"),
)


def test_match_rates(run):
    row = (
        "shipment_wide",
        SHIPMENTS,
        None,
        "DIM_ACCOUNT",
        "account_no",
        "account_no",
        None,
        "is_current = 'Y'",
    )
    spec = make_spec(row, db_name="freight")
    rates_df = run(
        lookup_checks.lookup_match_rates, BOOKINGS, dim_account=ACCOUNTS, join_spec=spec
    )
    assert_result_rows(
        rates_df,
        (1, "1", "dim_account", 4, 2, 1, 1, 3, 0.5),
        (1, "2", "dim_account", 1, 0, 0, 0, 0, 0.0),
    )


def test_unmatched_keys_are_reported_and_rows_quarantined(run):
    unmatched_df = run(
        lookup_checks.unmatched_keys,
        BOOKINGS,
        dim_account=ACCOUNTS,
        dim_product=PRODUCTS,
    )
    filtered = ("account_no", "filtered")
    spelling = ("account_no", "spelling")
    absent = ("product_code", "absent")
    assert_result_rows(
        unmatched_df.drop("column_name"),
        ("B", 2, "1", "filtered"),
        (" a", 1, "1", "spelling"),
        ("R", 1, "1", "absent"),
    )
    quarantine_df = read_side_table(unmatched_df, "quarantine")[
        "shipment_id", "column_name", "cause"
    ]
    assert_result_rows(
        quarantine_df, (3, *filtered), (5, *filtered), (4, *spelling), (3, *absent)
    )


def test_duplicate_dimension_keys(run):
    duplicates_df = run(
        lookup_checks.dimension_duplicate_keys,
        BOOKINGS,
        dim_account=ACCOUNTS,
        dim_product=PRODUCTS,
    )
    assert_result_rows(
        duplicates_df,
        ("dim_account", "A", 2, 2, 1, 1),
        ("dim_product", "Q", 2, 1, 0, 0),
    )


def test_reconciliation_reports_mismatches_from_composite_key_collisions(run):
    mismatches_df = run(
        lookup_checks.reconcile_grouped_with_direct,
        table(
            "shipment_id service_code promo_code",
            (1, "a_b", "c"),
            (2, "a", "b_c"),
            (2, "a", "b_c"),
            (3, "a", "c"),
        ),
        dim_service=table("service_code service_name", ("a", "slow"), ("a_b", "fast")),
        dim_code=table(
            "code_type code_value code_label",
            ("PROMO", "c", "free"),
            ("STATUS", "b_c", "lost"),
        ),
    )
    assert_result_rows(
        mismatches_df, (1, "slow", None, 0, 1), (2, "fast", "free", 0, 2)
    )


def test_copied_base_table_keeps_all_columns_and_is_cleaned_up(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    scratch_before = list_names(spark, scratch_root(spark))
    with warehouse.as_database(SHIPMENTS, ["dim_depot"]) as database:
        assert database[SHIPMENTS].columns == warehouse[SHIPMENTS].columns
    assert list_names(
        spark, scratch_root(spark)
    ) == scratch_before and not spark.catalog.databaseExists(database.name)
    assert os.path.exists(f"{awkward_dir}/dim_depot.parquet")


def test_partitioned_base_table_is_read_in_place(spark, awkward_dir, output):
    Warehouse(spark, awkward_dir)[SHIPMENTS].write.parquet(
        f"{output}/{SHIPMENTS}.parquet", partitionBy="load_date"
    )
    files_before = data_files(output)
    with Warehouse(spark, output).as_database(SHIPMENTS) as database:
        assert all(output in path for path in database[SHIPMENTS].inputFiles())
        assert (
            database.latest_partition(SHIPMENTS)
            == Warehouse(spark, awkward_dir).latest_slice(SHIPMENTS).partition
        )
    assert data_files(output) == files_before
