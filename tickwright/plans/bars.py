"""Queries that aggregate ticks into different types of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import candles, microstructure
from tickwright.config import ONE_MINUTE
from tickwright.operators import bars as time_bars
from tickwright.operators.scoring import score_and_filter_ticks
from tickwright.schemas import BAR_MEASURES
from tickwright.sources.datasets import read_dataset

_START = "window.start AS window_start"


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "ticks")


def _read_accepted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_and_filter_ticks(
        time_bars.clean_and_dedupe_ticks(_read_ticks(spark, data_dir))
    )


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars per product from valid, deduplicated ticks that pass the quality gate."""
    return time_bars.to_stored_bars(
        time_bars.bars(_read_accepted_ticks(spark, data_dir), ONE_MINUTE)
    )


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5- and 15-minute bars in a single pass over the ticks."""
    windowed_bars = time_bars.multi_resolution_bars(
        _read_accepted_ticks(spark, data_dir)
    )
    return windowed_bars.selectExpr("resolution", "product_id", _START, *BAR_MEASURES)


def with_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window start and end labels of each one-minute bar."""
    labeled_bars = time_bars.with_window_labels(
        time_bars.bars(_read_accepted_ticks(spark, data_dir))
    )
    return labeled_bars.select(
        "product_id", "window_start_ts", "window_end_ts", "tick_count"
    )


def with_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date partition columns of each one-minute bar."""
    bars_with_dates = time_bars.with_date_partitions(
        time_bars.bars(_read_accepted_ticks(spark, data_dir))
    )
    return bars_with_dates.selectExpr("product_id", _START, "year", "month", "day")


def with_doc_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving store document ID of each one-minute bar."""
    return time_bars.with_doc_id(with_window_labels(spark, data_dir)).select(
        "doc_id", "tick_count"
    )


def rollup_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one-minute serving bars into hourly, four-hour and daily bars."""
    return time_bars.rollup_minute_bars(read_dataset(spark, data_dir, "serving_bars"))


def true_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5- and 15-minute OHLC candles with actual open and close prices."""
    return candles.true_ohlc_bars(_read_ticks(spark, data_dir))


def traded_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume traded in each five-minute window."""
    return candles.traded_volume_bars(_read_ticks(spark, data_dir))


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles of 50 trades each."""
    return candles.tick_count_bars(_read_ticks(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles that close when their price range reaches 0.5%."""
    return candles.range_bars(_read_ticks(spark, data_dir))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return candles.daily_movers(_read_ticks(spark, data_dir))


def time_weighted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average mid price and spread per five-minute window."""
    return microstructure.time_weighted_quotes(_read_ticks(spark, data_dir))


def trade_side_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell counts and the effective spread per 15-minute window."""
    return microstructure.trade_side_flow(_read_ticks(spark, data_dir))


def quote_drift_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mid price drift over each latency tier's delay."""
    return microstructure.quote_drift_by_delay(_read_ticks(spark, data_dir))
