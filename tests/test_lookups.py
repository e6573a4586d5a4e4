"""Test every lookup join strategy against a nested-loop reference implementation."""

import random
from collections import Counter
from datetime import date

import pytest

from evenkeel.errors import InputError
from evenkeel.jobs.hot_split import split_lookup_by_key
from evenkeel.jobs.quarantine import quarantine_unmatched
from evenkeel.operators import lookup_checks
from evenkeel.operators.as_of import lookup_as_of
from evenkeel.operators.joins import JOIN_TYPES
from evenkeel.operators.lookups import Lookup, apply_lookups, result_schema
from evenkeel.sources.parquet import replace_table
from tests import brute_force
from tests.support import (
    row_multiset,
    executed_plans,
    get_physical_plan,
    session_settings,
    measure_shuffle_bytes,
    without_broadcast,
)

KEYS = [None, "MISSING", "", "a", "A", "a_b", "b_c", "c", "1"]


class LookupCase:
    """Random test case: a base table with a hot key, dimensions with duplicate keys, and one lookup per dimension."""

    def __init__(self, frame, seed, join_types, null_safe=False):
        rng = random.Random(seed)
        rows = [
            (i % 25, rng.choice(KEYS + ["a"] * 5), rng.choice(KEYS)) for i in range(30)
        ]
        self.base = frame(rows, "id int, x string, y string")
        self.tables = {}
        self.lookups = []
        dimensions = {}
        for i, how in enumerate(join_types):
            name, where = f"dim_{i}", rng.choice([None, "ok"])
            dim_rows = [
                (
                    rng.choice(KEYS),
                    rng.choice([None, 1, 2]),
                    rng.choice([True, True, False, None]),
                )
                for _ in KEYS
            ]
            self.tables[name] = frame(dim_rows, "key string, label int, ok boolean")
            dimensions[name] = [
                dict(zip(("key", "label", "ok"), row)) for row in dim_rows
            ]
            outputs = {f"label_{i}": "label"}
            self.lookups.append(
                Lookup(name, "xy"[i % 2], "key", outputs, how, where, null_safe)
            )
        joined_rows = brute_force.apply_lookups(
            [dict(zip(("id", "x", "y"), row)) for row in rows], self.lookups, dimensions
        )
        columns = ["id", "x", "y", *(f"label_{i}" for i in range(len(join_types)))]
        self.expected = Counter(tuple(map(row.get, columns)) for row in joined_rows)
        self.arguments = self.base, self.lookups, self.tables


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_single_lookup(spark, frame, how, null_safe):
    case = LookupCase(frame, how, [how], null_safe)
    assert row_multiset(apply_lookups(*case.arguments)) == case.expected
    with without_broadcast(spark):
        assert row_multiset(apply_lookups(*case.arguments)) == case.expected


@pytest.mark.parametrize(
    "kinds",
    ["left right full", "full inner left", "right left inner", "full right full left"],
)
def test_chained_lookups_are_applied_in_order(spark, frame, kinds):
    case = LookupCase(frame, kinds, kinds.split())
    assert row_multiset(apply_lookups(*case.arguments)) == case.expected
    with without_broadcast(spark):
        assert row_multiset(apply_lookups(*case.arguments)) == case.expected


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_keys_are_joined_separately_with_same_result(spark, frame, output, how):
    case = LookupCase(frame, 1, [how])
    with without_broadcast(spark):
        result_rows = split_lookup_by_key(
            case.base, *case.lookups, case.tables, output, hot_percent=25
        ).collect()
    assert Counter(row[:-1] for row in result_rows) == case.expected
    assert all((row.route == "hot") == (row.x == "a") for row in result_rows)
    assert row_multiset(spark.read.parquet(f"{output}/hot_keys")) == {
        ("a", case.base.filter("x = 'a'").count()): 1
    }


def test_numeric_key_matches_only_its_exact_decimal_string(frame):
    base_df = frame([(7,), (None,)], "courier bigint")
    dim_df = frame(
        [("7", "exact"), ("07", "padded"), ("junk", "junk"), (None, "none")],
        "code string, name string",
    )
    result_df = apply_lookups(
        base_df, [Lookup("couriers", "courier", "code", ["name"])], {"couriers": dim_df}
    )
    assert row_multiset(result_df) == {(7, "exact"): 1, (None, "none"): 1}


def test_composite_key_is_compared_column_by_column(frame):
    base_df = frame([("a_b", "c"), ("a", "b_c")], "x string, y string")
    tables = {"pairs": frame([("a", "b_c", None)], "p string, q string, label string")}
    lookups = [Lookup("pairs", ("x", "y"), ("p", "q"), ["label"], matched_as="found")]
    result_df = apply_lookups(base_df, lookups, tables)
    assert row_multiset(result_df) == {
        ("a_b", "c", None, False): 1,
        ("a", "b_c", None, True): 1,
    }
    assert result_df.schema.toNullable() == result_schema(base_df, lookups, tables)


def test_dimension_scan_uses_predicate_pushdown_and_column_pruning(shop):
    lookup = Lookup("dim_store", "store", "store", [], where="dim_store.city > 'P'")
    plan = get_physical_plan(
        apply_lookups(shop["fact_sales_daily"], [lookup], shop, ["sale_id"])
    )
    assert (
        "GreaterThan(city,P)" in plan and "is_open" not in plan and "item" not in plan
    )


def test_small_base_joins_large_dimension_without_shuffle(spark, frame):
    tables = {"large": spark.range(100_000).selectExpr("id", "-id AS label")}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result_df = apply_lookups(
            frame([(5,), (-1,)], "key long"),
            [Lookup("large", "key", "id", ["label"])],
            tables,
        )
        assert row_multiset(result_df) == {(5, -5): 1, (-1, None): 1}
        assert "Exchange hashpartitioning" not in get_physical_plan(result_df)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_chained_lookups_mix_large_and_small_dimensions(spark, frame, how):
    base_df = frame([(1, 2, "a"), (3, -1, "b")], "x long, y long, z string")
    tables = {
        "large": spark.range(100_000).selectExpr("id", "-id AS label"),
        "small": frame([("a", "used"), ("c", "unused")], "code string, name string"),
    }
    lookups = [Lookup("large", key, "id", {f"{key}_label": "label"}) for key in "xy"]
    lookups.append(Lookup("small", "z", "code", ["name"], how))
    expected = [(-1, -2, "used")]
    expected += [(-3, None, None)] * (how in ("left", "full")) + [
        (None, None, "unused")
    ] * (how in ("right", "full"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert row_multiset(
            apply_lookups(base_df, lookups, tables, keep=[])
        ) == Counter(expected)


def test_chained_outer_lookups_scan_base_table_twice(spark, frame, output):
    case = LookupCase(frame, 3, "left right full inner right".split())
    base_df = replace_table(case.base, f"{output}/facts")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        with executed_plans(spark) as plans:
            assert (
                row_multiset(apply_lookups(base_df, case.lookups, case.tables))
                == case.expected
            )
    assert "".join(plans).count("/facts]") == 2


def test_checks_against_large_dimensions_shuffle_few_base_rows(spark, output):
    columns = [
        "id % 2000 AS x",
        "id % 1999 AS y",
        "1 AS load",
        "sha2(string(id), 512) AS remark",
    ]
    base_df = replace_table(spark.range(100_000).selectExpr(*columns), f"{output}/base")
    tables = {"dim": spark.range(20, 2000).union(spark.range(30, 40))}
    lookups = [Lookup("dim", "x", "id", how="inner"), Lookup("dim", "y", "id")]
    with without_broadcast(spark):
        join_bytes = measure_shuffle_bytes(
            spark, lambda: apply_lookups(base_df, lookups, tables).count()
        )
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: lookup_checks.predict_row_counts(
                    base_df, lookups, tables
                ).first(),
            )
            < join_bytes / 5
        )
        repartition_bytes = measure_shuffle_bytes(
            spark, base_df.repartition(8).write.format("noop").mode("overwrite").save
        )
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: quarantine_unmatched(base_df, lookups, tables, "load", output),
            )
            < repartition_bytes / 10
        )
    assert spark.read.parquet(f"{output}/quarantine").count() == 20 * 50 + 20 * 51


@pytest.mark.parametrize("how", ["left", "inner"])
def test_as_of_lookup_returns_version_effective_on_row_date(spark, frame, how):
    rng = random.Random(how)
    days = [None, *(date(2025, 3, day) for day in range(1, 7))]
    rows = [(rng.choice(KEYS[:5]), rng.choice(days)) for _ in range(80)]
    versions = [
        (rng.choice(KEYS[:4]), rng.choice(days), n, rng.choice([None, n]), n % 5 > 0)
        for n in range(25)
    ]
    expected = Counter()
    for key, day in rows:
        matching_keys = {key, None, "MISSING"} if key in (None, "MISSING") else {key}
        candidates = [
            row[1:4]
            for row in versions
            if row[0] in matching_keys and row[4] and row[1] and day and row[1] <= day
        ]
        if candidates or how == "left":
            expected[
                key, day, max(candidates)[-1] if candidates else None, bool(candidates)
            ] += 1

    tables = {
        "dim": frame(
            versions, "code string, since date, serial int, label int, ok boolean"
        )
    }
    lookup = Lookup(
        "dim", "key", "code", ["label"], how, where="ok", matched_as="found"
    )
    options = {"time_column": "day", "valid_from": "since", "version": "serial"}
    with without_broadcast(spark):
        assert (
            row_multiset(
                lookup_as_of(
                    frame(rows, "key string, day date"), lookup, tables, **options
                )
            )
            == expected
        )


def test_advise_routes_recommends_cheapest_join_strategy(spark):
    base_df = spark.range(1000).selectExpr(
        "id AS even", "id % 5 AS few", "if(id < 300, 0, id) AS hot"
    )
    tables = {"small": spark.range(10), "large": spark.range(1000)}
    table_key_pairs = [
        ("small", "hot"),
        ("large", "few"),
        ("large", "hot"),
        ("large", "even"),
    ]
    lookups = [
        *(Lookup(*pair, "id") for pair in table_key_pairs),
        Lookup("large", "few", "id", how="full"),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        advice_df = lookup_checks.advise_routes(base_df, lookups, tables)
    assert sorted(advice_df.collect()) == [
        (0, "small", 1000, 701, 0.3, 10, 1, "broadcast"),
        (1, "large", 1000, 5, 0.2, 2890, 5, "grouped"),
        (2, "large", 1000, 701, 0.3, 2890, 2101, "split"),
        (3, "large", 1000, 1000, 0.001, 2890, 2890, "shuffle"),
        (4, "large", 1000, 5, 0.2, 2890, 5, "split"),
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"how": "cross"}, "unknown join type"),
        ({"source": ("store", "item")}, "differ in length"),
        ({"outputs": "city"}, "list or a mapping"),
        ({"outputs": ["store"]}, "name a column twice"),
        ({"outputs": ["town"]}, "dim_store has no column town"),
        ({"source": "branch"}, "the base has no column branch"),
        ({"table": "dim_town"}, "has no table dim_town"),
    ],
)
def test_invalid_lookup_raises_descriptive_error(shop, options, message):
    with pytest.raises(InputError, match=message):
        lookup = Lookup(
            **{"table": "dim_store", "source": "store", "target": "store"} | options
        )
        apply_lookups(shop["fact_sales_daily"], [lookup], shop)
