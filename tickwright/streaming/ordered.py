"""Streaming jobs whose results depend on event-time order rather than arrival order.

A keyed state function would send all ticks of a high-volume product to one task. To avoid that
skew, these jobs run the sliced batch operators on each micro-batch plus a short tail of earlier
ticks.

Ticks arrive within ``max_offset_seconds`` of their event time, so none can lag the latest event
time by more than twice that. This cutoff acts as a watermark. Results before it are final: they
are written once and never change. Later results are provisional and are overwritten by the next
batch. After every micro-batch, the table therefore matches a batch run over all ticks so far.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickwright.analytics import alerts, conversion
from tickwright.analytics.selection import MAX_OFFSET_SECONDS, filter_on_time_trades
from tickwright.config import CASH_ASSET
from tickwright.functions.symbols import is_pair
from tickwright.functions.times import MICROS_PER_SECOND
from tickwright.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE_KEY,
    build_schema,
)
from tickwright.session import cached
from tickwright.sources.table import Table, batch_table
from tickwright.streaming.carry import BatchStateStore
from tickwright.streaming.runtime import StreamJob, build_update_writer

# The ``settled_in`` partition value for results that a later batch may still change.
PROVISIONAL = -1


def _at_or_after(micros: int, column: str = "event_time") -> Column:
    return unix_micros(column) >= micros


def _get_time_bounds(batch_df: DataFrame, tail_df: DataFrame) -> Row:
    """Return the batch minimum, tail maximum and overall maximum event times in microseconds."""
    batch_times = batch_df.select(unix_micros("event_time").alias("fresh"))
    tail_times = tail_df.select(unix_micros("event_time").alias("old"))
    times = batch_times.unionByName(tail_times, allowMissingColumns=True)
    return times.agg(
        F.min("fresh"), F.max("old"), F.max(coalesce("fresh", "old"))
    ).first()


@dataclass(frozen=True)
class OrderedJob(StreamJob):
    """Manages the watermark, tail and result table. Subclasses define what to compute and retain."""

    max_offset_seconds: int = MAX_OFFSET_SECONDS

    tick_schema: ClassVar[StructType]
    result_schema: ClassVar[StructType]
    settles_at: ClassVar[str] = "event_time"

    def prepare(self, trades: DataFrame) -> DataFrame:
        """Filter and transform the input trades for this job."""
        return trades

    @abstractmethod
    def evaluate(self, ticks: DataFrame, max_event_time: int) -> DataFrame:
        """Compute results for ``ticks``, given their maximum event time in epoch microseconds."""

    @abstractmethod
    def retain(self, ticks: DataFrame, results: DataFrame, watermark: int) -> DataFrame:
        """Return the rows needed to recompute results at or after ``watermark``."""

    @property
    def table(self) -> Table:
        """The results, partitioned by ``settled_in``: the finalizing batch ID or ``PROVISIONAL``."""
        schema = build_schema(self.result_schema, settled_in=LONG)
        return Table(self.spark, f"{self.folder}/results", schema, ("settled_in",))

    @property
    def tail(self) -> BatchStateStore:
        return BatchStateStore(self.spark, f"{self.folder}/tail", self.tick_schema)

    @property
    def out_of_order(self) -> Table:
        """Ticks older than the watermark, which only occur if the stream is not in arrival order."""
        return batch_table(self.spark, f"{self.folder}/out-of-order", self.tick_schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ticks = self.prepare(filter_on_time_trades(stream, self.max_offset_seconds))
        return build_update_writer(
            ticks.select(*self.tick_schema.names), self.apply_batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("settled_in")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tail_df = self.tail.into(batch_id)
        watermark_delay = 2 * self.max_offset_seconds * MICROS_PER_SECOND
        min_batch_time, max_tail_time, max_event_time = _get_time_bounds(
            batch_df, tail_df
        )
        if min_batch_time is None:
            self.tail.leave(tail_df, batch_id)
            return
        prev_watermark = (
            min_batch_time if max_tail_time is None else max_tail_time - watermark_delay
        )
        if min_batch_time < prev_watermark:
            self.out_of_order.write_batch(
                batch_df.filter(~_at_or_after(prev_watermark)), batch_id
            )

        ticks = batch_df.filter(_at_or_after(prev_watermark)).unionByName(tail_df)
        watermark = max_event_time - watermark_delay
        is_provisional = _at_or_after(watermark, self.settles_at) | isnull(
            self.settles_at
        )
        with cached(self.evaluate(ticks, max_event_time)) as results:
            finalized_df = results.filter(
                ~is_provisional & _at_or_after(prev_watermark, self.settles_at)
            )
            self.table.replace_partition(
                results.filter(is_provisional), settled_in=PROVISIONAL
            )
            self.table.write_once(finalized_df, settled_in=batch_id)
            self.tail.leave(self.retain(ticks, results, watermark), batch_id)


@dataclass(frozen=True)
class SilenceAlertsJob(OrderedJob):
    """Alerts when a product stops ticking while others continue, and records when it resumes."""

    limit_seconds: int = alerts.SILENCE_SECONDS

    tick_schema = build_schema(product_id=STRING, event_time=TIMESTAMP)
    result_schema = build_schema(
        product_id=STRING, silent_since=TIMESTAMP, resumed_at=TIMESTAMP
    )
    settles_at = "resumed_at"

    def evaluate(self, ticks: DataFrame, max_event_time: int) -> DataFrame:
        return alerts.silences(
            ticks, timestamp_micros(lit(max_event_time)), self.limit_seconds
        )

    def retain(self, ticks: DataFrame, results: DataFrame, watermark: int) -> DataFrame:
        """Return each product's event times from the watermark on, plus the last one before it."""
        unsettled_time = when(_at_or_after(watermark), col("event_time")).alias(
            "unsettled_time"
        )
        last_time = F.max("event_time").alias("event_time")
        return ticks.groupBy("product_id", unsettled_time).agg(last_time)


@dataclass(frozen=True)
class PriceJumpAlertsJob(OrderedJob):
    """Alerts on tick-to-tick price jumps, with a per-product cooldown."""

    rule: alerts.JumpRule = alerts.JumpRule()

    tick_schema = build_schema(
        product_id=STRING, event_time=TIMESTAMP, price=DOUBLE, was_raised=BOOLEAN
    )
    result_schema = build_schema(
        product_id=STRING,
        event_time=TIMESTAMP,
        price=DOUBLE,
        previous_price=DOUBLE,
        change_pct=DOUBLE,
    )

    def prepare(self, trades: DataFrame) -> DataFrame:
        return trades.withColumn("was_raised", lit(None).cast("boolean"))

    def evaluate(self, ticks: DataFrame, max_event_time: int) -> DataFrame:
        return alerts.price_jump_alerts(ticks, self.rule)

    def retain(self, ticks: DataFrame, results: DataFrame, watermark: int) -> DataFrame:
        """Return ticks still needed for comparison, with ``was_raised`` set on finalized ones."""
        lookback_micros = (
            max(self.rule.max_gap_seconds, self.rule.pause_seconds) * MICROS_PER_SECOND
        )

        def with_alert_flag(df: DataFrame, is_alert: bool) -> DataFrame:
            was_raised = when(~_at_or_after(watermark), is_alert).alias("was_raised")
            return df.filter(_at_or_after(watermark - lookback_micros)).select(
                *TRADE_KEY, was_raised
            )

        return (
            with_alert_flag(ticks, False)
            .union(with_alert_flag(results, True))
            .distinct()
        )


@dataclass(frozen=True)
class ConvertedPricesJob(OrderedJob):
    """Converts trade prices to the cash asset using as-of rates from the same stream."""

    cash_asset: str = CASH_ASSET
    max_rate_age_seconds: int = conversion.MAX_RATE_AGE_SECONDS

    tick_schema = build_schema(
        tick_id=LONG, product_id=STRING, event_time=TIMESTAMP, price=DOUBLE
    )
    result_schema = build_schema(
        tick_schema, rate_time=TIMESTAMP, rate=DOUBLE, cash_price=DOUBLE
    )

    def prepare(self, trades: DataFrame) -> DataFrame:
        return trades.filter(is_pair())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist the batch so it is read and cleaned once, using disk to leave memory for sorts."""
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            super().apply_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def evaluate(self, ticks: DataFrame, max_event_time: int) -> DataFrame:
        return conversion.convert_prices(
            ticks, self.cash_asset, self.max_rate_age_seconds
        )

    def retain(self, ticks: DataFrame, results: DataFrame, watermark: int) -> DataFrame:
        """Return trades that are not yet final and the rates recent enough to convert them."""
        return ticks.filter(
            _at_or_after(watermark - self.max_rate_age_seconds * MICROS_PER_SECOND)
        )
