"""Helpers for comparing results, inspecting query plans and output files, and simulating job crashes."""

import math
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from evenkeel.freight.warehouse import SCHEMAS
from evenkeel.sources.catalog import Database, OutputPlace


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_output_location(spark, directory):
    return OutputPlace(
        Database.create(spark, f"test_{uuid.uuid4().hex}", str(directory)),
        str(directory),
    )


def data_files(directory):
    """Return the Parquet files under a directory. Spark never reuses file names, so equal sets mean no new writes."""
    return set(Path(directory).rglob("part-*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so that jobs do not catch it."""


@contextmanager
def stopping(owner, name, when=lambda *args: True):
    """Inject and expect a SimulatedCrash at the first call to ``owner.name`` whose arguments satisfy ``when``."""
    original = getattr(owner, name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, maybe_crash)
        yield


def connect_duckdb(directory):
    """Return an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{directory}/{table}.parquet'"
        )
    return connection


def row_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every query in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def measure_shuffle_bytes(spark, action):
    """Run an action and return its total shuffle write bytes."""
    sc = spark.sparkContext
    sc.setJobGroup(group_id := uuid.uuid4().hex, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@contextmanager
def session_settings(spark, values):
    """Temporarily override Spark session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_broadcast(spark):
    """Temporarily disable automatic broadcast joins."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
