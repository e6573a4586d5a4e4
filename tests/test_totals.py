"""Tests that aggregating by lookup attributes matches a plain join and groupBy. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.operators.totals import MAX_LABELS, aggregate_by_lookups
from tests.support import row_multiset, get_physical_plan, measure_shuffle_bytes

LOOKUPS = [Lookup("labels", key, "key", {f"{key}_label": "label"}) for key in "xy"]


def actual_and_expected_totals(base_df, labels_df):
    measures = [F.count("*"), F.count_distinct("id"), F.sum("charge")]
    tables = {"labels": labels_df}
    expected_df = (
        apply_lookups(base_df, LOOKUPS, tables)
        .groupBy("x_label", "y_label")
        .agg(*measures)
    )
    return (
        aggregate_by_lookups(base_df, LOOKUPS, tables, ["id", "charge"], measures),
        expected_df,
    )


@pytest.mark.parametrize("label", ["string(label)", "string(NULL)", "length(label)"])
def test_totals_match_group_by_for_nulls_duplicates_and_edge_cases(frame, label):
    # The last two labels are deliberately invalid UTF-8.
    label_rows = [
        ("a", b"it's"),
        ("a", b"it's"),
        ("a", b""),
        ("b", None),
        (None, b" "),
        ("c", b"\xff"),
        ("d", b"\xfe"),
    ]
    labels_df = frame(label_rows, "key string, label binary").selectExpr(
        "key", f"{label} AS label"
    )
    keys = ["a", "b", "c", "d", None, "MISSING", "", "unknown"]
    rows = [
        (x, y, *values)
        for x in keys
        for y in keys
        for values in [(1, 5), (1, 5), (1, None), (2, -3)]
    ]
    base_df = frame(rows, "x string, y string, id int, charge int")
    actual_df, expected_df = actual_and_expected_totals(base_df, labels_df)
    assert actual_df.schema == expected_df.schema and row_multiset(
        actual_df
    ) == row_multiset(expected_df)
    assert actual_and_expected_totals(base_df.limit(0), labels_df)[0].isEmpty()


@pytest.mark.parametrize("count", [0, MAX_LABELS, MAX_LABELS + 1])
def test_only_short_label_lists_are_inlined_in_query_plan(spark, count):
    base_df = spark.range(1000).selectExpr(
        "id % 300 AS x", "id % 7 AS y", "id", "1 AS charge"
    )
    actual_df, expected_df = actual_and_expected_totals(
        base_df, spark.range(count).selectExpr("id AS key", "string(id) AS label")
    )
    assert ("array_position" in get_physical_plan(actual_df)) == (count == MAX_LABELS)
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_dictionary_encoding_labels_reduces_shuffle_bytes(spark):
    base_df = spark.range(50_000).selectExpr(
        "pmod(hash(id), 40) AS x", "pmod(xxhash64(id), 40) AS y", "id", "1 AS charge"
    )
    actual_df, expected_df = actual_and_expected_totals(
        base_df,
        spark.range(40).selectExpr("id AS key", "left(sha(string(id)), id) AS label"),
    )
    assert measure_shuffle_bytes(
        spark, actual_df.collect
    ) < 0.7 * measure_shuffle_bytes(spark, expected_df.collect)
