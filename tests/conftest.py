import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from evenkeel.operators.columns import small_frame
from tests import shops, warehouses
from tests.support import data_dir, make_output_location

# The suite runs thousands of short jobs, which don't benefit from the JVM's slower optimizing JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def place(spark, tmp_path):
    """Create an empty catalog database for output tables."""
    return make_output_location(spark, tmp_path / "tables")


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Create the shared shop database for read-only tests."""
    return shops.create(make_output_location(spark, tmp_path_factory.mktemp("shop")))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def given_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dirs():
    """Return a list containing the path of the dataset with nulls and duplicates, if it exists."""
    return [path for path in [data_dir("odd")] if os.path.isdir(path)]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return warehouses.write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return warehouses.write_empty_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "awkward", "empty"])
def warehouse_dir(request):
    """Parametrize a test over the sample, edge-case and empty freight warehouse datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
