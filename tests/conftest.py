"""Fixtures shared by all tests."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tidebook.session import build_session
from tidebook.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone west of UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # Skip the optimising JIT compiler, since most generated code runs once on a few rows.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = build_session("tidebook-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path / "lake"))
