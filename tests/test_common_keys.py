"""Test that rows with common join keys bypass the shuffle without changing the result. All test data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from evenkeel.operators import common_keys
from evenkeel.operators.common_keys import find_common_keys, split_join_on_common_keys
from evenkeel.operators.joins import JOIN_TYPES, equi_join
from evenkeel.operators.lookups import Lookup, apply_lookups
from tests.support import (
    row_multiset,
    get_physical_plan,
    session_settings,
    measure_shuffle_bytes,
)

COMMON_KEYS = ["one match", "three matches", "no match", None, ""]


@pytest.fixture(autouse=True)
def low_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield


@pytest.fixture
def sides(spark, frame):
    """Return a left side with duplicate rows, a dimension too large to broadcast, and a sample without rare keys."""
    common_df = frame(
        [(key, i % 2) for key in COMMON_KEYS for i in range(4)], "key string, a int"
    )
    rare_df = frame([("7", 1), ("7", 1), ("unknown", None)], "key string, a int")
    matching_rows = [
        ("one match", None),
        (None, 1),
        ("", 2),
        *(("three matches", b) for b in (3, 3, 4)),
    ]
    right_df = frame(matching_rows, "key string, b long").union(
        spark.range(5000).selectExpr("string(id)", "id")
    )
    return common_df.union(rare_df), right_df, common_df


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_split_join_matches_equi_join(sides, how):
    left_df, right_df, sample_df = sides
    joined_df = split_join_on_common_keys(left_df, right_df, ["key"], how, sample_df)
    assert ("LeftAnti" in get_physical_plan(joined_df)) == (how in ("left", "inner"))
    assert row_multiset(joined_df) == row_multiset(
        equi_join(left_df, right_df, ["key"], how)
    )


def test_common_keys_with_too_many_matches_are_not_broadcast(sides, monkeypatch):
    left_df, right_df, sample_df = sides
    monkeypatch.setattr(common_keys, "MOST_COMMON_MATCHES", 3)
    joined_df = split_join_on_common_keys(left_df, right_df, ["key"], "left", sample_df)
    assert "Broadcast" not in get_physical_plan(joined_df) and row_multiset(
        joined_df
    ) == row_multiset(equi_join(left_df, right_df, ["key"], "left"))


def test_common_key_count_is_capped(spark):
    sample_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 99999, id % 30000) AS key"
    )
    keys = row_multiset(find_common_keys(sample_df, ["key"]))
    assert len(keys) == common_keys.MAX_COMMON_KEYS and (99999,) in keys


@pytest.mark.parametrize("rows", [0, 1000])
def test_sample_without_duplicates_has_no_common_keys(spark, rows):
    assert find_common_keys(spark.range(rows), ["id"]) is None


def test_chained_split_lookups_reduce_shuffle_and_split_base_only_once(spark):
    base_df = spark.range(60_000).select(
        F.xxhash64("id").alias("serial"), F.expr("if(id % 9 = 0, id, id % 50) AS key")
    )
    tables = {"labels": spark.range(5000).selectExpr("id", "id % 3 AS label")}
    lookups = [
        Lookup("labels", "key", "id", {name: "label"}) for name in ("first", "second")
    ]
    baseline_df = apply_lookups(base_df, lookups, tables)
    split_join_df = apply_lookups(
        base_df, [replace(lookup, common_apart=True) for lookup in lookups], tables
    )
    assert get_physical_plan(split_join_df).count("Range (0, 60000") == 2
    assert measure_shuffle_bytes(
        spark, split_join_df.collect
    ) < 0.75 * measure_shuffle_bytes(spark, baseline_df.collect)
    assert row_multiset(split_join_df) == row_multiset(baseline_df)
