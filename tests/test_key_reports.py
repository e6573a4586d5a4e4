"""Test key frequency and combination reports against counts computed in Python."""

import random
from collections import Counter
from itertools import combinations

import pytest

from evenkeel.errors import InputError
from evenkeel.operators import frequency, sizing, sketches
from evenkeel.operators.combinations import choose_grouping, compare_groupings
from tests.support import row_multiset, get_physical_plan, session_settings

COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    """Generate rows where ``a`` is skewed and high-cardinality, and ``b`` is derived from ``a``.

    As a result, the lowest-cardinality columns do not necessarily form the fewest combinations.
    """
    rng = random.Random(3)
    accounts = [
        rng.choice([0, rng.randrange(400), rng.randrange(400)]) for _ in range(6000)
    ]
    return [
        (account, account % 20, rng.randrange(30), rng.choice([None, *range(35)]))
        for account in accounts
    ]


@pytest.fixture
def table(frame, rows):
    return frame(rows, "a int, b int, c int, d int")


def group_sizes(rows, columns):
    return Counter(
        tuple(row[COLUMNS.index(column)] for column in columns) for row in rows
    ).values()


def test_compare_groupings_counts_every_column_subset(table, rows):
    groupings = [
        grouping for size in range(1, 5) for grouping in combinations(COLUMNS, size)
    ]
    counts_by_grouping = {
        ",".join(grouping): group_sizes(rows, grouping) for grouping in groupings
    }
    expected = [
        (name, len(counts), max(counts), len(rows) / len(counts))
        for name, counts in counts_by_grouping.items()
    ]
    assert row_multiset(compare_groupings(table, COLUMNS)) == Counter(expected)


def test_single_column_yields_one_grouping(table, rows):
    counts = group_sizes(rows, ["a"])
    assert compare_groupings(table, ["a"]).collect() == [
        ("a", len(counts), max(counts), len(rows) / len(counts))
    ]


def test_high_cardinality_column_is_selected_if_it_adds_fewest_combinations(
    table, rows
):
    selected, expected = [], []
    while not expected or expected[-1][3]:
        num_groups, best_column = min(
            (len(group_sizes(rows, [*selected, column])), column)
            for column in COLUMNS
            if column not in selected
        )
        selected.append(best_column)
        expected.append(
            (len(selected), best_column, num_groups, 10 * num_groups <= len(rows))
        )
    assert selected[:2] == ["b", "a"]
    assert choose_grouping(table, COLUMNS).collect() == expected


def test_gini_matches_pairwise_difference_formula(table, rows):
    for row in frequency.frequency_summary(table, COLUMNS).collect():
        counts = group_sizes(rows, [row.column_name])
        abs_diff_sum = sum(
            abs(first - second) for first, second in combinations(counts, 2)
        )
        assert row.gini == pytest.approx(abs_diff_sum / len(counts) / len(rows))


def test_top_keys_applies_partial_limit_before_shuffle(table):
    assert "row_number(), 3, Partial" in get_physical_plan(
        frequency.top_keys(table, COLUMNS, places=3)
    )


def test_drift_is_zero_for_same_distribution_and_one_for_disjoint_keys(frame):
    loads = {1: "abb", 2: "aabbbb", 3: "c", 4: "ac"}
    df = frame(
        [(load, key) for load, keys in loads.items() for key in keys],
        "load int, key string",
    )
    drift_df = frequency.key_drift(df, ["key"], "load").select(
        "load", "distance", "new_keys", "lost_keys"
    )
    assert sorted(drift_df.collect()) == [
        (2, 0.0, 0, 0),
        (3, 1.0, 1, 2),
        (4, 0.5, 1, 0),
    ]


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 250 = 1 THEN -1 ELSE id END AS key"
    )
    (hot_key,) = sketches.estimate_hot_keys(
        spark.range(300_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert hot_key.key_value == "MISSING" and hot_key.est_rows == pytest.approx(
        3000, abs=1500
    )


def test_tuning_advice_respects_container_limit(frame):
    advice_df = sizing.with_tuning_advice(
        frame([(0.5,), (100.0,)], "size_gb double"), limit_gb=16
    )
    assert sorted(advice_df.collect()) == [
        (0.5, 4, 12288, 4, 100, 10),
        (100.0, 12, 4096, 10, 400, 2),
    ]


def test_tuning_advice_limit_defaults_to_session_executor_memory(spark, frame):
    def get_memory_advice(**options):
        return sizing.with_tuning_advice(
            frame([(100.0,)], "size_gb double"), **options
        ).first()[1:3]

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark,
            {"spark.executor.memory": "7g", "spark.executor.memoryOverhead": "1024"},
        ):
            assert get_memory_advice() == (6, 2048) and get_memory_advice(
                limit_gb=16
            ) == (12, 4096)
    assert get_memory_advice() == (3, 1152)


@pytest.mark.parametrize(
    ("report", "argument"),
    [
        (frequency.top_keys, 0),
        (frequency.bucket_balance, 0),
        (sketches.estimate_hot_keys, 2),
        (sizing.sample_rows, 2),
    ],
)
def test_out_of_range_parameter_is_rejected(table, report, argument):
    with pytest.raises(InputError, match=f"not {argument}"):
        report(table, COLUMNS, argument)
