"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from greenbar.sources import tables
from tests.odd_tables import write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with a DST transition in March to verify that no result depends on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that simulates large tables by disabling partition coalescing and auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_table(tmp_dir, table, [])
    return str(tmp_dir)
