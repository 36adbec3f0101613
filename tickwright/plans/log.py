"""Queries that read, write and monitor the tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import transport
from tickwright.jobs.republish import republish_ticks
from tickwright.operators import wire
from tickwright.operators.feed import drop_incomplete
from tickwright.schemas import TICK_FIELDS
from tickwright.session import scratch_dir
from tickwright.sources import log
from tickwright.sources.datasets import read_dataset, stream_dataset
from tickwright.streaming.log_monitors import (
    DeadLettersJob,
    LatestQuotesJob,
    RejectRatesJob,
)
from tickwright.streaming.runtime import await_all, start_query, build_update_writer

_POSITION = ("log_partition", "log_offset")
_KEY_AS_TEXT = "string(record_key) AS record_key"


def read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log into a mirror log and return the replicated records."""
    work_dir = scratch_dir(spark, "mirror")
    topic, mirror = (
        log.open_log(spark, f"{work_dir}/{name}") for name in ("topic", "mirror")
    )
    writer = build_update_writer(topic.tail(f"{work_dir}/subscription"), mirror.publish)
    topic.publish(read_dataset(spark, data_dir, "tick_log"), "stored")
    await_all([start_query(spark, writer, f"{work_dir}/checkpoint")])
    return mirror.read().selectExpr(
        *_POSITION, "appended_at", "md5(record_value) AS value_md5"
    )


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record into tick fields and flag malformed values."""
    parsed_ticks = wire.parse_ticks(read_dataset(spark, data_dir, "tick_log"))
    return parsed_ticks.select(*_POSITION, *TICK_FIELDS, "is_malformed")


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion time assigned to each record when the log is replayed."""
    timestamped_records = wire.stamp_ingestion(
        read_dataset(spark, data_dir, "tick_log"), "appended_at"
    )
    return timestamped_records.select(*_POSITION, "ingestion_time")


def parse_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record into a tick, using its append time as the ingestion time."""
    parsed_ticks = wire.parse_ticks(read_dataset(spark, data_dir, "tick_log"))
    timestamped_ticks = wire.stamp_ingestion(parsed_ticks, "appended_at")
    return timestamped_ticks.select(*_POSITION, *TICK_FIELDS, "ingestion_time")


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete stored ticks with ``tick_id`` as the offset, and parse them back."""
    target = log.FileLog(spark, scratch_dir(spark, "log"))
    ticks = drop_incomplete(read_dataset(spark, data_dir, "ticks"))
    metadata_exprs = (
        "0L AS log_partition",
        "tick_id AS log_offset",
        "ingestion_time AS appended_at",
    )
    log.publish_ticks(ticks.selectExpr("*", *metadata_exprs), target, "ticks")
    return wire.parse_ticks(target.read()).selectExpr(
        "log_offset", _KEY_AS_TEXT, *TICK_FIELDS
    )


def replay_ticks_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ticks in arrival order per product, and parse them back."""
    target = log.FileLog(spark, scratch_dir(spark, "log"))
    republish_ticks(read_dataset(spark, data_dir, "ticks"), target, "ticks")
    parsed_ticks = wire.parse_ticks(target.read())
    return parsed_ticks.selectExpr(
        _KEY_AS_TEXT, "log_offset AS key_sequence", *TICK_FIELDS
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps that a reader tolerating data loss would silently skip."""
    return transport.log_offset_gaps(read_dataset(spark, data_dir, "tick_log"))


def log_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each key's volume, records outside its main partition and product mismatches."""
    return transport.log_key_audit(read_dataset(spark, data_dir, "tick_log"))


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records, each with the first validation rule it fails."""
    job = DeadLettersJob(spark, scratch_dir(spark, "dead-letters"))
    return job.drain(stream_dataset(spark, data_dir, "tick_log"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the latest trade and quote for each product."""
    job = LatestQuotesJob(spark, scratch_dir(spark, "latest-quotes"))
    return job.drain(stream_dataset(spark, data_dir, "tick_log"))


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and monitor the reject rate per partition and minute."""
    job = RejectRatesJob(spark, scratch_dir(spark, "reject-rates"))
    return job.drain(stream_dataset(spark, data_dir, "tick_log"))
