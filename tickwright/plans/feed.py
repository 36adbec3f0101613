"""Queries on raw exchange feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from tickwright.analytics import transport
from tickwright.functions.times import parse_iso_timestamp
from tickwright.operators import feed
from tickwright.schemas import STRING, TICK, TICK_FIELDS, build_schema
from tickwright.session import scratch_dir
from tickwright.sources.datasets import read_dataset, stream_dataset
from tickwright.sources.log import FileLog
from tickwright.streaming.ingest import FeedIngestJob


def _read_routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.route_feed_messages(read_dataset(spark, data_dir, "feed_messages"))


def _read_feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_to_ticks(feed.tickers(_read_routed_messages(spark, data_dir)))


def route_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route and any error details."""
    return _read_routed_messages(spark, data_dir).select(
        "message_id", "route", "error_message", "error_reason"
    )


def select_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ticker messages to subscribed products."""
    subscriptions = read_dataset(spark, data_dir, "subscribed_products")
    subscribed_tickers = feed.select_products(
        feed.tickers(_read_routed_messages(spark, data_dir)), subscriptions
    )
    return subscribed_tickers.select("message_id", "connection_id", "product_id")


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each ticker's price, bid and ask to numbers, defaulting unparseable values to zero."""
    columns = ("price", "best_bid", "best_ask")
    coerced_tickers = feed.coerce_numbers(
        feed.tickers(_read_routed_messages(spark, data_dir)), columns
    )
    return coerced_tickers.select("message_id", *columns, "defaulted_count")


def feed_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker message to the nine fields of the published tick schema."""
    return _read_feed_ticks(spark, data_dir).select("message_id", *TICK_FIELDS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ticks that lack the product, price or event time required for publishing."""
    complete_ticks = feed.drop_incomplete(_read_feed_ticks(spark, data_dir))
    return complete_ticks.select("message_id", "product_id", "price", "event_time")


def reshape_feed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tickers to typed ticks with a defaulted-field count and a completeness flag."""
    typed_ticks = _read_feed_ticks(spark, data_dir).withColumns(
        {
            "is_complete": feed.is_complete(),
            "event_time": parse_iso_timestamp("event_time"),
        }
    )
    return typed_ticks.select(
        "message_id", *TICK_FIELDS, "defaulted_count", "is_complete"
    )


def feed_to_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the stored messages and return the published records."""
    work_dir = scratch_dir(spark, "ingest")
    log = FileLog(spark, f"{work_dir}/log")
    job = FeedIngestJob(
        spark, work_dir, read_dataset(spark, data_dir, "subscribed_products"), log
    )
    job.drain(stream_dataset(spark, data_dir, "feed_messages"))
    parsed_value = from_json(
        col("record_value").cast("string"), build_schema(TICK, event_time=STRING)
    )
    return log.read().select(
        col("record_key").cast("string"), inline(array(parsed_value))
    )


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each connection's traffic, subscription confirmation, errors and longest gap."""
    return transport.feed_connection_health(
        read_dataset(spark, data_dir, "feed_messages")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in ticker messages to detect schema drift."""
    return transport.feed_schema_drift(read_dataset(spark, data_dir, "feed_messages"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against subscriptions, flagging missing and unsubscribed products."""
    messages = read_dataset(spark, data_dir, "feed_messages")
    subscriptions = read_dataset(spark, data_dir, "subscribed_products")
    return transport.subscription_coverage(messages, subscriptions)
