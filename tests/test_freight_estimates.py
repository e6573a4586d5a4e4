"""Test approximate and sampling-based freight jobs against exact counts."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from evenkeel.freight import keys, profiles, sizes, streams
from evenkeel.freight.warehouse import SHIPMENT_KEYS, SHIPMENTS
from tests.brute_force import assert_near_quartiles, code
from tests.support import row_multiset, connect_duckdb


@pytest.fixture
def shipments(warehouse_dir):
    return pq.read_table(f"{warehouse_dir}/{SHIPMENTS}.parquet").to_pylist()


@pytest.fixture
def loads(shipments):
    rows_by_load_date = defaultdict(list)
    for row in shipments:
        rows_by_load_date[row["load_date"]].append(row)
    return dict(sorted(rows_by_load_date.items()))


def codes(rows, column):
    return [code(row[column]) for row in rows]


def is_about_one_percent(sample_size, population_size):
    return (
        abs(sample_size - population_size / 100)
        <= 5 * math.sqrt(population_size / 100) + 3
    )


def assert_profile_matches(profile, rows):
    values = codes(rows, profile.column_name)
    assert (profile.n, profile.null_count) == (
        len(rows),
        sum(row[profile.column_name] is None for row in rows),
    )
    if not rows:
        assert (
            profile.mean,
            profile.stddev,
            profile.p50,
            profile["max"],
            profile.is_skewed,
        ) == (None, None, None, None, False)
        return
    mean = sum(values) / len(values)
    stddev = (
        math.sqrt(sum((value - mean) ** 2 for value in values) / (len(values) - 1))
        if len(values) > 1
        else None
    )
    assert (profile["min"], profile["max"]) == (min(values), max(values))
    assert profile.mean == pytest.approx(mean, rel=1e-9)
    assert profile.stddev == (
        None if stddev is None else pytest.approx(stddev, rel=1e-9)
    )
    assert_near_quartiles(profile, values, len(values) / 1000 + 1)


def test_sample_is_deterministic_and_about_one_percent(
    spark, warehouse_dir, shipments, loads
):
    sample_df = sizes.sample_key_rows(spark, warehouse_dir)
    sampled_rows = row_multiset(sample_df)
    assert sampled_rows == row_multiset(sizes.sample_key_rows(spark, warehouse_dir))
    assert sampled_rows <= Counter(
        tuple(row[column] for column in sample_df.columns) for row in shipments
    )
    assert is_about_one_percent(sampled_rows.total(), len(shipments))
    counts_by_load = Counter(row[1] for row in sampled_rows.elements())
    assert all(
        is_about_one_percent(counts_by_load[load], len(rows))
        for load, rows in loads.items()
    )


def test_size_estimate_is_within_tolerance_for_every_load(spark, warehouse_dir, loads):
    estimates = sizes.estimate_slice_size(spark, warehouse_dir).collect()
    assert sorted(row.load_date for row in estimates) == list(loads)
    for row in estimates:
        key_rows = [
            [shipment[key] for key in SHIPMENT_KEYS if shipment[key] is not None]
            for shipment in loads[row.load_date]
        ]
        row_sizes = [len("|".join(key_values).encode()) for key_values in key_rows]
        assert is_about_one_percent(row.sample_rows, len(row_sizes))
        assert abs(row.est_bytes - sum(row_sizes)) <= 50 * math.hypot(
            *row_sizes
        ) + 300 * max(row_sizes)
        assert row.est_bytes % 100 == 0 and row.est_gb == row.est_bytes / 2**30


def test_encoded_rows_have_hash_codes_and_unique_ids(spark, warehouse_dir, shipments):
    encoded = profiles.encode_key_columns(spark, warehouse_dir).collect()
    assert len({row.row_id for row in encoded} - {None}) == len(shipments)
    expected = [
        (row["shipment_id"], *(code(row[key]) for key in SHIPMENT_KEYS))
        for row in shipments
    ]
    assert Counter(tuple(row[1:]) for row in encoded) == Counter(expected)


def test_one_pass_profile(spark, warehouse_dir, shipments):
    profile = profiles.key_profile_one_pass(spark, warehouse_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(SHIPMENT_KEYS)
    for row in profile:
        assert_profile_matches(row, shipments)


def test_streaming_profile(spark, warehouse_dir, loads):
    profile = streams.stream_key_profile(spark, warehouse_dir).collect()
    assert sorted(row[:2] for row in profile) == sorted(
        (load, key) for load in loads for key in SHIPMENT_KEYS
    )
    for row in profile:
        assert_profile_matches(row, loads[row.load_date])


def test_rolling_profile_covers_seven_loads(spark, warehouse_dir, loads):
    profile = profiles.rolling_key_profile(spark, warehouse_dir).collect()
    assert sorted(row[:2] for row in profile) == sorted(
        (load, key) for load in loads for key in SHIPMENT_KEYS
    )
    for row in profile:
        window = [load for load in loads if load <= row.load_date][-7:]
        values = [
            value for load in window for value in codes(loads[load], row.column_name)
        ]
        assert (row.n, row["min"], row["max"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert_near_quartiles(row, values, len(values) / 100 + 1)


def test_sampled_profile_approximates_full_table(spark, warehouse_dir, shipments):
    profile = profiles.sampled_key_profile(spark, warehouse_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(SHIPMENT_KEYS)
    (sample_size,) = {row.sample_rows for row in profile}
    assert is_about_one_percent(sample_size, len(shipments))
    for row in profile:
        if sample_size:
            assert_near_quartiles(
                row,
                codes(shipments, row.column_name),
                3 * len(shipments) / math.sqrt(sample_size),
            )
        else:
            assert (row.p50, row["max"], row.is_skewed) == (None, None, False)


def key_counts(rows, column):
    return Counter("MISSING" if row[column] is None else row[column] for row in rows)


def test_distinct_key_estimates_are_within_five_percent(
    spark, warehouse_dir, shipments, loads
):
    scopes = loads | {"ALL": shipments} if shipments else {}
    estimates = keys.approx_distinct_keys(spark, warehouse_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (scope, key) for scope in scopes for key in SHIPMENT_KEYS
    )
    for row in estimates:
        distinct_count = len(key_counts(scopes[row.scope], row.column_name))
        assert row.n == len(scopes[row.scope])
        assert abs(row.est_keys - distinct_count) <= 0.05 * distinct_count


def test_approx_hot_keys_includes_all_hot_keys_and_no_rare_keys(
    spark, warehouse_dir, shipments
):
    hot_keys = keys.approx_hot_keys(spark, warehouse_dir).collect()
    n = len(shipments)
    assert all(row.n == n for row in hot_keys)
    for column in SHIPMENT_KEYS:
        counts = key_counts(shipments, column)
        estimates = {
            row.key_value: row.est_rows for row in hot_keys if row.column_name == column
        }
        assert {
            key for key, count in counts.items() if count >= n / 100
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert counts[key] >= n / 200 and abs(estimate - counts[key]) <= n / 200
