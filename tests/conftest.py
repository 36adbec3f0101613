"""Shared pytest fixtures for the Spark session and the sample data directory."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import TINY_SIZES
from tickwright import session

# A fixed-size heap backed by huge pages avoids page faults, which are very slow on some VMs.
JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="the folder of TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session with a large, fractional-hour UTC offset to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.stateStore.maintenanceInterval": "15s",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    spark_session = session.build_session("tickwright-tests", "local[*]", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture
def tiny_sizes(spark: SparkSession) -> Iterator[None]:
    with session.session_settings(spark, TINY_SIZES):
        yield
