"""Ingest job that converts raw exchange frames into a tick log keyed by product."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tickwright.operators.feed import (
    Products,
    drop_incomplete,
    feed_to_ticks,
    is_complete,
    route_feed_messages,
    select_products,
    tickers,
)
from tickwright.schemas import LONG, SPARSE_PARTITION, STRING, TIMESTAMP, build_schema
from tickwright.sources.log import TickLog, publish_ticks
from tickwright.sources.sinks import fan_out
from tickwright.sources.table import Table, batch_table
from tickwright.streaming.runtime import StreamJob, batch_name, build_update_writer

NOTICE = build_schema(
    message_id=LONG,
    connection_id=LONG,
    received_at=TIMESTAMP,
    notice=STRING,
    product_id=STRING,
    error_message=STRING,
    error_reason=STRING,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedIngestJob(StreamJob):
    """Publishes complete tickers for subscribed products and records operational notices.

    Notices cover subscription confirmations, errors and skipped incomplete tickers. They are
    written to a table because a broken feed would flood the console. Only their counts are
    logged.
    """

    products: Products
    log: TickLog

    @property
    def notices(self) -> Table:
        return batch_table(self.spark, f"{self.folder}/notices", NOTICE)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        messages = feed_to_ticks(route_feed_messages(stream))
        return build_update_writer(messages, fan_out(self._publish, self._log_notices))

    def result(self) -> DataFrame:
        return self.notices.read().drop("batch_id")

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch's complete ticks for subscribed products.

        Message IDs are unique across connections, so they serve as offsets in a single partition.
        """
        ticks = drop_incomplete(select_products(tickers(messages), self.products))
        log_ticks = ticks.selectExpr(
            "*", "message_id AS log_offset", "received_at AS appended_at"
        )
        log_ticks = log_ticks.withColumn("log_partition", lit(SPARSE_PARTITION))
        publish_ticks(log_ticks, self.log, batch_name(messages, batch_id))

    def _log_notices(self, messages: DataFrame, batch_id: int) -> None:
        is_control = col("route").isin("subscriptions", "error")
        control_messages = messages.filter(is_control).withColumnRenamed(
            "route", "notice"
        )
        incomplete_tickers = (
            select_products(tickers(messages), self.products)
            .filter(~is_complete())
            .withColumn("notice", lit("incomplete_ticker"))
        )
        notices = control_messages.unionByName(
            incomplete_tickers, allowMissingColumns=True
        )
        self.notices.write_batch(notices, batch_id)
        if logger.isEnabledFor(logging.INFO):
            batch_notices = self.notices.read_partitions([{"batch_id": batch_id}])
            for notice_type, count in sorted(
                batch_notices.groupBy("notice").count().collect()
            ):
                logger.info(
                    "batch %d: %d notices of kind %s", batch_id, count, notice_type
                )
