"""Shared fixtures: the suite-wide Spark session and the test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from fleet_telemetry.sources.warehouse import Warehouse
from tests.odd_data import write_empty_dataset, write_edge_case_dataset
from tests.support import LOW_THRESHOLD_CONF, settings

# The suite runs thousands of tiny jobs, which gain nothing from the JVM's optimising compiler.
_FAST_START_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone has a DST transition within the test data, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleet-telemetry-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_START_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of test data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_fleet():
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def fleet():
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture
def tight_limits(spark):
    with settings(spark, LOW_THRESHOLD_CONF):
        yield
