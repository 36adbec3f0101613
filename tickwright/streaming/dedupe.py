"""Watermarking and deduplication for tick streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tickwright.analytics.selection import filter_on_time_trades
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TRADE_KEY, build_schema
from tickwright.sources.table import Table, batch_table
from tickwright.streaming.runtime import (
    DISABLE_NO_DATA_BATCHES,
    StreamJob,
    build_update_writer,
)

UNIQUE_TICK = build_schema(
    product_id=STRING,
    event_time=TIMESTAMP,
    price=DOUBLE,
    tick_id=LONG,
    bid=DOUBLE,
    ask=DOUBLE,
)


def with_watermark(ticks: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Set an event-time watermark so downstream operators can drop late ticks and evict state.

    A tick is late if it is ``delay_seconds`` or more behind the maximum event time.
    """
    return ticks.withWatermark("event_time", f"{delay_seconds} seconds")


def min_watermark_delay(max_offset_seconds: int) -> int:
    """Return the smallest watermark delay, in seconds, that drops no ticks.

    Assumes ticks arrive within ``max_offset_seconds`` of their event time. In the worst case, a
    tick is late by the full offset while the newest preceding tick was early by the same amount.
    """
    return 2 * max_offset_seconds + 1


def dedupe_stream(
    ticks: DataFrame, keys: Sequence[str] = TRADE_KEY, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate trades, emitting each first occurrence immediately. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle all duplicates
    to the same task. This aggregation keeps the first row by ``order_by`` and combines duplicates
    before the shuffle. A trade is new if all its rows have the same batch timestamp, which Spark
    fixes per micro-batch and restores on retry.

    Call ``with_watermark`` first, or state grows without bound.
    """
    value_columns = [name for name in ticks.columns if name not in keys]
    record = (
        struct(*dict.fromkeys((*order_by, *value_columns)))
        if value_columns
        else lit(True)
    )
    return (
        ticks.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(record).alias("_first"),
            expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        )
        .filter("_is_new")
        .select(*(name if name in keys else f"_first.{name}" for name in ticks.columns))
    )


@dataclass(frozen=True)
class UniqueTicksJob(StreamJob):
    """Appends deduplicated trades to a table, keeping state only while duplicates can arrive."""

    max_offset_seconds: int = 60

    @property
    def table(self) -> Table:
        return batch_table(self.spark, f"{self.folder}/ticks", UNIQUE_TICK)

    def settings(self) -> dict[str, str]:
        return DISABLE_NO_DATA_BATCHES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trades = filter_on_time_trades(stream, self.max_offset_seconds).select(
            *UNIQUE_TICK.names
        )
        watermarked = with_watermark(
            trades, min_watermark_delay(self.max_offset_seconds)
        )
        return build_update_writer(
            dedupe_stream(watermarked, order_by=["tick_id"]), self.table.write_batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")
