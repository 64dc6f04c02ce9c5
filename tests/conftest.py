"""Shared fixtures: a local SparkSession and the test data directories."""

import os

import pytest

from roadwatch.operators.joins import BROADCAST_ROWS_SETTING
from roadwatch.operators.slicing import SLICE_ROWS_SETTING
from roadwatch.session import get_session
from tests.messy_data import write_messy_tables
from tests.support import temporary_conf


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Many small plans run faster without the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that any key with more than a few rows is split as a hot key."""
    with temporary_conf(spark, SLICE_ROWS_SETTING, "3"):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with (
        temporary_conf(spark, BROADCAST_ROWS_SETTING, "0"),
        temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
