"""Additional windowed aggregations of a tick stream: revisions, closed bars and sliding windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickwright.analytics.selection import MAX_OFFSET_SECONDS, filter_on_time_trades
from tickwright.config import FIFTEEN_MINUTES, FIVE_MINUTES, Resolution
from tickwright.functions.times import utc_date
from tickwright.operators.bars import price_measures
from tickwright.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE_KEY,
    build_schema,
)
from tickwright.sources.keyed_table import REVISION, KeyedTable
from tickwright.sources.table import Table, batch_table
from tickwright.streaming.dedupe import (
    with_watermark,
    dedupe_stream,
    min_watermark_delay,
)
from tickwright.streaming.runtime import (
    AGGREGATE_AFTER_DEDUPE,
    DISABLE_NO_DATA_BATCHES,
    StreamJob,
    build_update_writer,
)

PRICE_WINDOW = build_schema(
    product_id=STRING,
    window_start=TIMESTAMP,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    tick_count=LONG,
)
DATED_PRICE_WINDOW = build_schema(PRICE_WINDOW, window_date=DATE)


def _with_start_and_date(windowed_df: DataFrame) -> DataFrame:
    columns = {
        "window_start": col("window.start"),
        "window_date": utc_date("window.start"),
    }
    return windowed_df.withColumns(columns).drop("window")


@dataclass(frozen=True)
class BarRevisionsJob(StreamJob):
    """Appends the running aggregates of the bars updated by each numbered ``delivery``."""

    resolution: Resolution = FIFTEEN_MINUTES

    @property
    def table(self) -> Table:
        schema = build_schema(build_schema(delivery=INT), PRICE_WINDOW)
        return batch_table(self.spark, f"{self.folder}/revisions", schema)

    def settings(self) -> dict[str, str]:
        return AGGREGATE_AFTER_DEDUPE | DISABLE_NO_DATA_BATCHES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trades = filter_on_time_trades(stream).select(*TRADE_KEY, "delivery")
        updated_bars = (
            dedupe_stream(with_watermark(trades, self.resolution.lateness_seconds))
            .groupBy(
                "product_id",
                F.window("event_time", f"{self.resolution.seconds} seconds"),
            )
            .agg(F.max("delivery").alias("delivery"), *price_measures())
        )
        return build_update_writer(
            _with_start_and_date(updated_bars), self.table.write_batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


@dataclass(frozen=True)
class ClosedBarsJob(StreamJob):
    """Appends each bar exactly once, after the resolution's allowed lateness has elapsed."""

    resolution: Resolution = FIVE_MINUTES

    @property
    def table(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/bars", DATED_PRICE_WINDOW, ("window_date",)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Deduplicate with ``groupBy``, which unlike ``distinct`` combines rows before the shuffle."""
        trades = filter_on_time_trades(stream).select(*TRADE_KEY)
        closed_bars = (
            with_watermark(trades, self.resolution.lateness_seconds)
            .groupBy(*TRADE_KEY)
            .count()
            .groupBy(
                "product_id",
                F.window("event_time", f"{self.resolution.seconds} seconds"),
            )
            .agg(*price_measures())
        )
        writer = (
            _with_start_and_date(closed_bars)
            .writeStream.outputMode("append")
            .format("parquet")
        )
        return writer.partitionBy(*self.table.partition_by).option(
            "path", self.table.path
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*PRICE_WINDOW.names)


@dataclass(frozen=True)
class SlidingStatsJob(StreamJob):
    """Upserts price statistics over sliding windows, including windows that are still open."""

    length_seconds: int = 300
    step_seconds: int = 60

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(DATED_PRICE_WINDOW, range_pct=DOUBLE, **{REVISION: LONG})
        revisions = Table(
            self.spark, f"{self.folder}/windows", schema, ("window_date",)
        )
        return KeyedTable(revisions, ("window_date", "product_id", "window_start"))

    def settings(self) -> dict[str, str]:
        return AGGREGATE_AFTER_DEDUPE | DISABLE_NO_DATA_BATCHES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trades = filter_on_time_trades(stream).select(*TRADE_KEY)
        window = F.window(
            "event_time",
            f"{self.length_seconds} seconds",
            f"{self.step_seconds} seconds",
        )
        updated_stats = (
            dedupe_stream(
                with_watermark(trades, min_watermark_delay(MAX_OFFSET_SECONDS))
            )
            .groupBy("product_id", window)
            .agg(*price_measures())
            .selectExpr("*", "(max_price - min_price) / avg_price * 100 AS range_pct")
        )
        return build_update_writer(
            _with_start_and_date(updated_stats), lambda df, _: self.table.upsert(df)
        )

    def result(self) -> DataFrame:
        price_columns = ("avg_price", "min_price", "max_price", "range_pct")
        return self.table.read().select(
            "product_id", "window_start", "tick_count", *price_columns
        )
