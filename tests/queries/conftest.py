"""Market fixtures for the built-in queries: sample, edge-case ("odd") and empty datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.builders import TINY_SIZES, write_datasets
from tests.compare import run_duckdb, explain_plan
from tests.queries.odd_market import odd_market
from tickwright.plans.catalog import Query
from tickwright.session import REPLAY_BYTES_PER_CORE


class MarketFixture:
    """Runs queries on a data directory concurrently, since small queries leave most cores idle."""

    def __init__(
        self, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._pool = pool
        self._runs: dict[Query, Future] = {}

    def start(self, query: Query) -> Future:
        if query not in self._runs:
            self._runs[query] = self._pool.submit(self._run, query)
        return self._runs[query]

    def sql(self, statement: str) -> pa.Table:
        return run_duckdb(self.data_dir, statement)

    def _run(self, query: Query) -> tuple[pa.Table, str]:
        df = query(self.spark, self.data_dir)
        return df.toArrow(), explain_plan(df)


@pytest.fixture(scope="session", params=["sample", "odd"])
def market(request, spark: SparkSession, tmp_path_factory) -> Iterator[MarketFixture]:
    """Yield the requested market. "odd" uses tiny size limits and replays ticks in three batches."""
    isolated_session = spark.newSession()
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_dir")
    elif request.param == "empty":
        data_dir = write_datasets(tmp_path_factory.mktemp("empty-market"), {})
        isolated_session.conf.set("spark.sql.shuffle.partitions", "1")
    else:
        data_dir = write_datasets(tmp_path_factory.mktemp("odd-market"), odd_market())
        isolated_session.conf.set("spark.sql.shuffle.partitions", "3")
        batch_bytes = os.path.getsize(f"{data_dir}/ticks.parquet") // 3
        bytes_per_core = batch_bytes // spark.sparkContext.defaultParallelism + 1
        for key, value in (
            TINY_SIZES | {REPLAY_BYTES_PER_CORE.key: bytes_per_core}
        ).items():
            isolated_session.conf.set(key, str(value))
    with ThreadPoolExecutor(max_workers=6) as pool:
        market_fixture = MarketFixture(isolated_session, data_dir, pool)
        for item in request.session.items:
            params = getattr(getattr(item, "callspec", None), "params", {})
            if params.get("market") == request.param:
                market_fixture.start(params["query"])
        yield market_fixture
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(market: MarketFixture, query: Query) -> pa.Table:
    """Return the result of running the query under test on the market."""
    return market.start(query).result()[0]


@pytest.fixture
def plan(market: MarketFixture, query: Query) -> str:
    """Return the physical plan that produced the result."""
    return market.start(query).result()[1]
