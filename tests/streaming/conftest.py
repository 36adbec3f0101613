"""Fixtures for streaming tests, where state partition overhead dominates the small micro-batches."""

import pytest

from tests.builders import StreamInput
from tickwright.schemas import LOG_RECORD, STORED_TICK
from tickwright.session import session_settings


@pytest.fixture(autouse=True)
def narrow_shuffles(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def records(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path / "arriving-records", LOG_RECORD)


@pytest.fixture
def ticks(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path / "arriving-ticks", STORED_TICK)
