"""Dashboard queries, covering both individual transformations and complete views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickwright.analytics import viewers
from tickwright.analytics.selection import slice_minutes
from tickwright.functions.times import label_to_minute
from tickwright.operators import dashboard
from tickwright.operators.bars import filter_resolution
from tickwright.plans.moments import DASHBOARD_NOW
from tickwright.scaling.slices import SeriesSpec
from tickwright.schemas import BAR_KEY
from tickwright.sources.datasets import read_dataset


def _read_serving_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "serving_bars")


def _read_recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.recent_bars(
        dashboard.nullify_non_finite(_read_serving_bars(spark, data_dir))
    )


def filter_symbol(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the serving bars for one product, defaulting to the most requested symbol."""
    requests = read_dataset(spark, data_dir, "chart_requests").filter(
        "symbol IS NOT NULL"
    )
    most_requested = (
        requests.groupBy("symbol").count().orderBy(desc("count"), "symbol").limit(1)
    )
    selected_symbol = (
        most_requested.select("symbol").scalar() if symbol is None else symbol
    )
    return dashboard.filter_symbol(_read_serving_bars(spark, data_dir), selected_symbol)


def lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_NOW
) -> DataFrame:
    """Return the serving bars that start in the two hours up to ``as_of``."""
    return dashboard.lookback(_read_serving_bars(spark, data_dir), as_of)


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 200 bars for each chart."""
    return dashboard.bar_series(_read_serving_bars(spark, data_dir))


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten bars for each chart."""
    return dashboard.recent_bars(_read_serving_bars(spark, data_dir))


def to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all drawable serving bars to candles."""
    return dashboard.to_candles(_read_serving_bars(spark, data_dir))


def with_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving bar's price range, both absolute and as a percent of its average price."""
    bars_with_range = dashboard.with_bar_range(
        dashboard.nullify_non_finite(_read_serving_bars(spark, data_dir))
    )
    return bars_with_range.select(*BAR_KEY, "price_range", "price_range_pct")


def latest_bar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each chart's latest bar, regardless of its age."""
    return dashboard.latest_bar_stats(
        dashboard.nullify_non_finite(_read_serving_bars(spark, data_dir))
    )


def price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving bar's price direction relative to the previous bar."""
    minute = label_to_minute("window_start_ts").alias("minute")
    prices = _read_serving_bars(spark, data_dir).select(
        *BAR_KEY, minute, col("avg_price").alias("price")
    )
    series = SeriesSpec(dashboard.CHART_KEY, ("minute",))
    return dashboard.price_direction(slice_minutes(prices), series).drop("minute")


def relative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick counts of each chart's latest ten bars as a percent of their maximum."""
    return dashboard.relative_activity(_read_recent_bars(spark, data_dir)).select(
        *BAR_KEY, "activity_pct"
    )


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's latest ten bars as a ladder of five asks and five bids."""
    return dashboard.price_ladder(_read_recent_bars(spark, data_dir)).select(
        *BAR_KEY, "side", "shown_price"
    )


def ladder_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the first ask and the first bid of each chart's ladder."""
    latest_bars = dashboard.ladder_spread(_read_recent_bars(spark, data_dir)).filter(
        "recency = 1"
    )
    return latest_bars.select(*dashboard.CHART_KEY, "ladder_spread")


def dashboard_candles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DASHBOARD_NOW,
    symbol: str | None = None,
    resolution: str | None = None,
) -> DataFrame:
    """Return two hours of candles up to ``as_of``, optionally filtered by symbol and resolution."""
    bars = _read_serving_bars(spark, data_dir)
    if symbol is not None:
        bars = dashboard.filter_symbol(bars, symbol)
    if resolution is not None:
        bars = filter_resolution(bars, resolution)
    return dashboard.candles_view(bars, as_of)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_NOW
) -> DataFrame:
    """Return the summary statistics view for every chart."""
    return dashboard.snapshot_view(_read_serving_bars(spark, data_dir), as_of)


def dashboard_ladder(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_NOW
) -> DataFrame:
    """Return the price ladder view for every chart."""
    return dashboard.ladder_view(_read_serving_bars(spark, data_dir), as_of)


def answer_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving store's response to each dashboard poll."""
    requests = read_dataset(spark, data_dir, "chart_requests")
    return viewers.answer_chart_requests(requests, _read_serving_bars(spark, data_dir))


def replay_viewer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the displayed price, its age and its direction at the time of each poll."""
    requests = read_dataset(spark, data_dir, "chart_requests")
    return viewers.replay_viewer_prices(
        requests, read_dataset(spark, data_dir, "bar_history")
    )


def revision_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each emitted bar version's price direction relative to the previous one."""
    return viewers.revision_price_direction(
        read_dataset(spark, data_dir, "bar_history")
    )


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize dashboard requests by viewer and count the store polls in each session."""
    return viewers.viewer_sessions(read_dataset(spark, data_dir, "chart_requests"))
