"""Tick log connecting the ingest job to the bar job, backed by a Kafka topic or a directory.

Both implementations read and write records with the ``schemas.LOG_RECORD`` schema.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, xxhash64

from tickwright.functions.numbers import floor_div
from tickwright.operators.wire import encode_ticks
from tickwright.scaling.series import with_row_number
from tickwright.scaling.slices import SeriesSpec, with_balanced_slices
from tickwright.schemas import LOG_RECORD, LONG, STRING, TIMESTAMP, build_schema
from tickwright.session import SLICE_ROWS, cached, scratch_dir
from tickwright.sources.files import exists, build_glob
from tickwright.sources.table import Table, batch_table

KAFKA_SOURCE = "kafka"

# Producer settings that prevent acknowledged records from being lost, duplicated or reordered.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "10",
}

# Uniquely identifies a batch across all producers of a log. Stable across retries.
BatchName = str | int

_FILE_TIME = "_metadata.file_modification_time"


class TickLog(Protocol):
    """Interface that jobs use to publish and consume log records."""

    spark: SparkSession

    def publish(self, records: DataFrame, batch_name: BatchName) -> None:
        """Append a batch of records, preserving ``log_offset`` order within each key."""

    def stream(self) -> DataFrame:
        """Stream the log from its earliest record."""

    def tail(self, checkpoint_dir: str) -> DataFrame:
        """Stream the log from its latest offsets, without failing on data loss."""


@dataclass(frozen=True)
class FileLog:
    """Parquet-backed log with one directory per published batch. ``options`` apply to readers."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _table(self) -> Table:
        return Table(
            self.spark, self.path, build_schema(LOG_RECORD, batch=STRING), ("batch",)
        )

    def publish(self, records: DataFrame, batch_name: BatchName) -> None:
        """Write a batch idempotently: republishing the same ``batch_name`` adds no records."""
        self._table.write_once(records, batch=batch_name)

    def read(self) -> DataFrame:
        """Return all records published so far."""
        return self._table.read().drop("batch")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(LOG_RECORD).options(**self.options)
        return reader.parquet(build_glob(self.path, "batch=*"))

    def tail(self, checkpoint_dir: str) -> DataFrame:
        """Stream only files added after the first start. Restarts reuse the same cutoff."""
        cutoff_table = batch_table(
            self.spark, f"{checkpoint_dir}/start", build_schema(skipped=TIMESTAMP)
        )
        if cutoff_table.read().isEmpty():
            cutoff_table.write_batch(self._newest_file_time(), batch_id=0)
        cutoff = cutoff_table.read().select(unix_micros("skipped")).first()[0]
        records = replace(
            self, options={"ignoreMissingFiles": "true", **self.options}
        ).stream()
        return (
            records
            if cutoff is None
            else records.filter(unix_micros(_FILE_TIME) > cutoff)
        )

    def _newest_file_time(self) -> DataFrame:
        """Return one row with the latest file modification time as ``skipped``.

        Uses only the file listing. The value is null for an empty log.
        """
        if not exists(self.spark, self.path):
            return self.spark.sql("SELECT timestamp(NULL) AS skipped")
        listing = self.spark.read.format("binaryFile").load(self.path)
        return listing.agg(F.max("modificationTime").alias("skipped"))


@dataclass(frozen=True)
class KafkaLog:
    """Kafka-backed log with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        target = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        return {**target, **KAFKA_PRODUCER_OPTIONS, **self.options}

    def reader_options(self, from_newest: bool) -> dict[str, str]:
        """Return Kafka source options. ``minPartitions`` splits a hot partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if from_newest else "earliest",
            "failOnDataLoss": str(not from_newest).lower(),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def publish(self, records: DataFrame, batch_name: BatchName) -> None:
        for send_batch in split_into_send_batches(records):
            writer = to_kafka_rows(send_batch).write.format(KAFKA_SOURCE)
            writer.options(**self.writer_options()).mode("append").save()

    def stream(self) -> DataFrame:
        return self._subscribe(from_newest=False)

    def tail(self, checkpoint_dir: str) -> DataFrame:
        return self._subscribe(from_newest=True)

    def _subscribe(self, from_newest: bool) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_SOURCE)
        return from_kafka_rows(
            reader.options(**self.reader_options(from_newest)).load()
        )


def split_into_send_batches(records: DataFrame) -> Iterator[DataFrame]:
    """Split records into consecutive batches with at most ``SLICE_ROWS`` rows per key.

    Sending the batches sequentially preserves per-key order and keeps a hot key from overloading
    a single task.
    """
    spark = records.sparkSession
    key_hash = xxhash64("record_key").alias("_key")
    limit = SLICE_ROWS.get(spark)
    with cached(records):
        max_key_count = (
            records.groupBy(key_hash).count().agg(F.max("count")).first()[0] or 0
        )
        if max_key_count <= limit:
            yield records
            return
        spec = SeriesSpec(("_key",), ("log_offset",))
        sliced = with_balanced_slices(records.select("*", key_hash), spec)
        batch_index = floor_div(col("_number") - 1, limit)
        schema = build_schema(LOG_RECORD, wave=LONG)
        staging_table = Table(spark, scratch_dir(spark, "waves"), schema, ("wave",))
        staging_table.append(
            with_row_number(sliced, spec, "_number").withColumn("wave", batch_index)
        )
    for index in range(math.ceil(max_key_count / limit)):
        yield staging_table.read_partitions([{"wave": index}]).drop("wave")


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert log records to Kafka key/value rows in send order.

    Repartitions by key, since Kafka preserves a key's order only if a single task sends it.
    """
    sorted_df = records.repartition("record_key").sortWithinPartitions(
        "record_key", "log_offset"
    )
    return sorted_df.selectExpr("record_key AS key", "record_value AS value")


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return df.selectExpr(
        "bigint(partition) AS log_partition",
        "offset AS log_offset",
        "timestamp AS appended_at",
        "key AS record_key",
        "value AS record_value",
    )


def open_log(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> TickLog:
    """The log at ``kafka://servers/topic``, or else in the folder that ``address`` names."""
    if not address.startswith("kafka://"):
        return FileLog(spark, address, options or {})
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    if not (servers and topic):
        raise ValueError(f"expected kafka://servers/topic, not {address!r}")
    return KafkaLog(spark, servers, topic, options or {})


def publish_ticks(ticks: DataFrame, log: TickLog, batch_name: BatchName) -> None:
    """Encode and publish ticks. Requires ``log_partition``, ``log_offset`` and ``appended_at``."""
    log.publish(encode_ticks(ticks).select(*LOG_RECORD.names), batch_name)
