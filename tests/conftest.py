"""Fixtures for the shared Spark session and the three datasets used by most job tests."""

import os
from pathlib import Path

import pytest

from stipple.session import build_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        # Tests run many short queries, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join strategies used on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables(spark))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset in which every table except the model registry is empty."""
    tables = {"model_versions": odd_tables.model_versions()}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
