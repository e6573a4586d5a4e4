"""Test that skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import key_text
from evenkeel.operators import joins
from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.sources.parquet import replace_table
from tests.support import (
    row_multiset,
    get_physical_plan,
    session_settings,
    without_broadcast,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed base table (90,000 rows, a third with a null key) and a dimension with one row per key."""
    base_df = spark.range(90_000).select(
        F.expr("if(id % 3 = 0, NULL, id % 5000) AS key"), "id"
    )
    dim_df = spark.range(5000).select(
        F.expr("nullif(id, 0) AS key"), F.col("id").alias("label")
    )
    return base_df, dim_df


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salted_and_skew_aware_joins_match_plain_join(frame, how):
    left_keys = (
        ["both"] * 12
        + ["left"] * 9
        + ["right", "left only", "left only", None, None, "light"]
    )
    right_keys = (
        ["both"] * 7
        + ["right"] * 9
        + ["left", "right only", "right only", None, "light", "unused"]
    )
    left_df = frame(
        [(key, i % 7) for i, key in enumerate(left_keys)], "key string, a int"
    )
    right_df = frame(
        [(key, i % 5) for i, key in enumerate(right_keys)], "key string, b int"
    )
    # With more salt buckets than rows, some buckets are empty. These must not produce unmatched rows.
    salt_counts = [("both", 3, 4), (None, 5, 5), ("left", 20, 1), ("right", 1, 20)]
    salt_counts += [("left only", 2, 1), ("right only", 1, 2)]
    hot_keys_df = frame(salt_counts, "key string, left_pieces int, right_pieces int")

    expected_df = left_df.join(
        right_df, left_df.key.eqNullSafe(right_df.key), how
    ).select(F.coalesce(left_df.key, right_df.key), "a", "b")
    assert row_multiset(
        joins.salted_join(left_df, right_df, ["key"], how, hot_keys_df)
    ) == row_multiset(expected_df)
    assert row_multiset(
        joins.skew_aware_join(left_df, right_df, ["key"], how)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("cuts", [(3, 1), (1, 4), (3, 4)], ids=str)
@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salting_either_side_preserves_null_duplicate_and_edge_case_keys(
    frame, how, cuts
):
    # Synthetic keys: the first list ends with an invalid UTF-8 byte, the second with the replacement character.
    hot_keys = [b"hot", b"", b"it's ${x}", b"\xff"]
    cold_keys = [None, b" ", b"HOT", b"\xef\xbf\xbd"]

    def make_keyed_df(rows, columns):
        return frame(rows, f"key binary, {columns}").withColumn(
            "key", F.col("key").cast("string")
        )

    left_df = make_keyed_df(
        [(key, a) for key in [*hot_keys, *cold_keys] for a in (1, 1, 2, None)], "a int"
    )
    right_df = make_keyed_df(
        [(key, b) for key in [*hot_keys, None, b"unused"] for b in (1, 1, None)],
        "b int",
    )
    hot_keys_df = make_keyed_df(
        [(key, *cuts) for key in hot_keys], "left_pieces int, right_pieces int"
    )
    expected_df = left_df.join(
        right_df, left_df.key.eqNullSafe(right_df.key), how
    ).select(F.coalesce(left_df.key, right_df.key), "a", "b")
    assert row_multiset(
        joins.salted_join(left_df, right_df, ["key"], how, hot_keys_df)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_few_hot_string_keys_need_one_salt_column_and_no_extra_join(
    spark, lopsided, monkeypatch, how
):
    base_df, dim_df = (df.withColumn("key", key_text("key")) for df in lopsided)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with without_broadcast(spark), session_settings(spark, no_aqe_conf):
        inlined_df = joins.skew_aware_join(base_df, dim_df, ["key"], how)
        plan = get_physical_plan(inlined_df)
        assert "BroadcastHashJoin" not in plan and plan.count("Generate") == 1
        assert "_right_piece" not in plan and "_is_copy" not in plan
        assert largest_task_share(inlined_df) < 1 / 7

        monkeypatch.setattr(joins, "MOST_LISTED_KEYS", 0)
        joined_df = joins.skew_aware_join(base_df, dim_df, ["key"], how)
        assert "BroadcastHashJoin" in get_physical_plan(joined_df) and row_multiset(
            joined_df
        ) == row_multiset(inlined_df)


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_hot_key_is_distributed_across_tasks(spark, lopsided, how):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with without_broadcast(spark), session_settings(spark, no_aqe_conf):
        assert largest_task_share(joins.equi_join(*lopsided, ["key"], how)) > 1 / 3
        assert (
            largest_task_share(joins.skew_aware_join(*lopsided, ["key"], how)) < 1 / 7
        )


def test_duplicate_rows_are_distributed_across_tasks(spark, lopsided):
    base_df, dim_df = lopsided
    with without_broadcast(spark), session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        duplicates_df = base_df.repartition(32).select("key")
        assert (
            largest_task_share(
                joins.skew_aware_join(duplicates_df, dim_df, ["key"], "full")
            )
            < 1 / 4
        )


def test_chained_lookups_distribute_duplicate_rows_from_single_file(
    spark, lopsided, output
):
    base_df, dim_df = lopsided
    duplicates_df = replace_table(base_df.select("key").coalesce(1), output)
    lookups = [
        Lookup("labels", "key", "key", {name: "label"}) for name in ("first", "second")
    ]
    with without_broadcast(spark), session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            largest_task_share(
                apply_lookups(duplicates_df, lookups, {"labels": dim_df})
            )
            < 1 / 4
        )


def test_partition_assignment_is_stable_when_retry_reorders_rows(spark, lopsided):
    base_df, dim_df = lopsided
    hot_keys_df = joins.find_heavy_keys(base_df, dim_df, ["key"])

    def get_partition_assignments(df):
        joined_df = joins.salted_join(
            df.filter("id < 3000"), dim_df, ["key"], "left", hot_keys_df
        )
        return row_multiset(joined_df.select("id", F.spark_partition_id()))

    keep_sort_conf = {
        "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts"
    }
    with without_broadcast(spark), session_settings(
        spark, keep_sort_conf | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert get_partition_assignments(base_df) == get_partition_assignments(
            base_df.sortWithinPartitions(F.desc("id"))
        )


def test_only_keys_that_would_overload_a_task_are_hot(lopsided):
    base_df, dim_df = lopsided
    (hot_key,) = joins.find_heavy_keys(base_df, dim_df, ["key"]).collect()
    assert (
        hot_key.key is None and hot_key.left_pieces >= 8 and hot_key.right_pieces == 1
    )


def test_low_frequency_key_with_high_join_fanout_is_salted(spark):
    left_df = spark.range(200_000).selectExpr("if(id % 100 = 0, -1, id) AS key")
    right_df = spark.range(200_000).selectExpr("if(id % 400 = 0, -1, id) AS key")
    (hot_key,) = joins.find_heavy_keys(left_df, right_df, ["key"]).collect()
    assert hot_key.key == -1 and hot_key.left_pieces >= 8 and hot_key.right_pieces == 1


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_small_side_is_broadcast_even_when_preserved_by_outer_join(lopsided, how):
    base_df, dim_df = lopsided
    plan = get_physical_plan(joins.skew_aware_join(base_df, dim_df, ["key"], how))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "ShuffledHashJoin" not in plan
    )


def test_shuffled_hash_join_is_used_only_within_per_task_size_limit(
    spark, lopsided, monkeypatch
):
    with without_broadcast(spark):
        assert "ShuffledHashJoin" in get_physical_plan(
            joins.skew_aware_join(*lopsided, ["key"], "left")
        )
        monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 100)
        assert "SortMergeJoin" in get_physical_plan(
            joins.skew_aware_join(*lopsided, ["key"], "left")
        )


def test_aggregate_of_large_table_is_broadcastable_once_size_is_measured(
    spark, lopsided
):
    totals_df = lopsided[0].groupBy(F.expr("id % 2 AS parity")).count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not joins.fits_broadcast(totals_df)
        assert joins.fits_broadcast(joins.measured(totals_df, "totals"))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_anti_join_is_null_safe_and_ignores_duplicate_keys(spark, frame, threshold):
    df = frame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "key string, value int")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert row_multiset(
            joins.anti_join_keys(df, frame([("a",), ("a",), (None,)], "key string"))
        ) == {("b", 2): 2}


def test_join_on_key_inner_joins_all_dataframes(frame):
    dfs = [
        frame([("a", n), (None, n), (f"only {n}", n)], f"key string, value_{n} int")
        for n in range(3)
    ]
    assert row_multiset(joins.join_on_key(dfs, "key")) == {("a", 0, 1, 2): 1}


def test_invalid_arguments_are_rejected(lopsided):
    with pytest.raises(InputError, match="cross"):
        joins.skew_aware_join(*lopsided, ["key"], "cross")
    with pytest.raises(InputError, match="at least one frame"):
        joins.join_on_key([], "key")
