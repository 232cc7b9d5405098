"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from tests import shop
from touchledger.operators.skew import SKEW_THRESHOLD_SETTING
from touchledger.session import create_session

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone far from UTC, with a half-hour offset, exposes timezone-dependent results.
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="run every query on every data set"
    )


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory):
    return shop.write_shop(tmp_path_factory.mktemp("small"), **shop.make_small_shop())


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return shop.write_shop(tmp_path_factory.mktemp("odd"), **shop.make_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return shop.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats groups of more than four rows as skewed and splits them."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session
