"""Test the Kafka and Elasticsearch code paths using fake connectors backed by a local directory.

Only the connectors are faked; all code leading up to them runs unmodified.
The directory path is passed in place of the server address.
"""

import sys
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import NOON, StreamInput, message, ticker
from tests.compare import collect_column, collect_rows
from tickwright.cli import main
from tickwright.schemas import BAR, FEED_MESSAGE
from tickwright.sources.stores import BarStores

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderWriter(DataSourceArrowWriter):
    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def write(self, batches):
        self.folder.mkdir(parents=True, exist_ok=True)
        for batch in batches:
            pq.write_table(pa.table(batch), self.folder / f"{uuid.uuid4()}.parquet")
        return WriterCommitMessage()


class FolderReader(DataSourceReader):
    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def read(self, partition):
        yield from pq.read_table(self.folder).to_batches()


class TopicReader(SimpleDataSourceStreamReader):
    """Read all records in one batch, with a log append time of one second after noon."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        end = {"offset": pq.read_table(self.folder).num_rows}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        records = pq.read_table(self.folder).to_pylist()
        appended_at = NOON + timedelta(seconds=1)
        offsets = range(start["offset"], end["offset"])
        return iter(
            [
                (records[n]["key"], records[n]["value"], 0, n, appended_at)
                for n in offsets
            ]
        )


class FakeKafkaSource(DataSource):
    def schema(self):
        return (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )

    def writer(self, schema, overwrite):
        return FolderWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        return TopicReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeElasticsearchSource(DataSource):
    @classmethod
    def name(cls):
        return "org.elasticsearch.spark.sql"

    def writer(self, schema, overwrite):
        assert self.options["es.mapping.id"] in schema.names and not overwrite
        return FolderWriter(self._folder())

    def schema(self):
        return BAR

    def reader(self, schema):
        return FolderReader(self._folder())

    def _folder(self) -> Path:
        assert self.options["es.port"] == "9243"
        return Path(self.options["es.nodes"], self.options["path"])


@pytest.fixture
def connected(spark, monkeypatch):
    monkeypatch.setattr("tickwright.sources.log.KAFKA_SOURCE", FakeKafkaSource.name())
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for source in (FakeKafkaSource, FakeElasticsearchSource):
        session.dataSource.register(source)
    return session


def test_frames_stream_through_kafka_to_elasticsearch(connected, tmp_path):
    frames = [message(ticker(price=price)) for price in ("100", "102", "102")]
    StreamInput(connected, tmp_path / "frames", FEED_MESSAGE).deliver(*frames)
    kafka_args = (
        "--log kafka://unused/ticks --log-option kafka.bootstrap.servers=~/broker"
    )
    search_args = "--stores ~ --search-nodes ~/search --search-option es.port=9243"
    for command in (
        f"ingest {kafka_args} --frames ~/frames --products AAA-ORV --state ~/ingest",
        f"stream-bars {kafka_args} {search_args} --state ~/bars --resolutions 1m",
        f"view candles {search_args} --resolution 1m --as-of 2026-03-02T13:00 --output ~/chart",
    ):
        args = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        main(["--log-level", "WARNING", *args], connected)

    indexed_bars = pq.read_table(tmp_path / "search" / "bars_1m").select(
        ["doc_id", "avg_price"]
    )
    assert collect_rows(indexed_bars) == [("AAA-ORV_2026-03-02T12:00:00", 101)]
    assert pq.read_table(tmp_path / "chart")["close_price"].to_pylist() == [101]
    assert collect_column(
        BarStores.under(connected, str(tmp_path)).history.read(), "tick_count"
    ) == [2]
