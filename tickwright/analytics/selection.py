"""Shared inputs for analytics: valid trades, valid quotes and one-minute price series.

Validation is less strict than in the bar job. Each query validates only the fields it reads, so a
tick with an invalid quote is still a trade, and one with an invalid price is still a quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tickwright.functions.numbers import is_finite_positive
from tickwright.functions.times import (
    MICROS_PER_SECOND,
    label_to_minute,
    micros_between,
)
from tickwright.operators.bars import most_complete_versions, filter_resolution
from tickwright.operators.cleaning import normalize_symbol, require_fields
from tickwright.scaling.series import WindowColumns, with_range_window
from tickwright.scaling.slices import (
    SeriesSpec,
    with_balanced_slices,
    with_fixed_slices,
)
from tickwright.schemas import BAR_KEY, TRADE_KEY
from tickwright.session import SLICE_MINUTES

# Maximum absolute difference between event time and ingestion time accepted by live analytics.
MAX_OFFSET_SECONDS = 30

TRADE_SERIES = SeriesSpec(("product_id",), ("event_time", "tick_id"))
QUOTE_SERIES = SeriesSpec(("product_id",), ("event_time",))
MINUTE_SERIES = SeriesSpec(("product_id",), ("minute",))


def normalize_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks missing ``product_id`` or ``event_time``, and normalise symbols."""
    return normalize_symbol(require_fields(ticks, ("product_id", "event_time")))


def trades(ticks: DataFrame) -> DataFrame:
    """Return normalised ticks with a finite, positive price, without deduplicating."""
    return normalize_keyed_ticks(ticks).filter(is_finite_positive("price"))


def has_valid_quote() -> Column:
    """Check that bid and ask are finite, positive and not crossed."""
    return is_finite_positive("bid", "ask") & (col("bid") <= col("ask"))


def filter_valid_quotes(ticks: DataFrame) -> DataFrame:
    """Return normalised ticks with a valid quote, without deduplicating."""
    return normalize_keyed_ticks(ticks).filter(has_valid_quote())


def filter_on_time_trades(
    ticks: DataFrame, max_offset_seconds: int = MAX_OFFSET_SECONDS
) -> DataFrame:
    """Keep trades ingested close to their event time, bounding how far out of order they are."""
    offset = F.abs(micros_between("event_time", "ingestion_time"))
    return trades(ticks).filter(offset <= max_offset_seconds * MICROS_PER_SECOND)


def deduplicate_trades(valid_trades: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``TRADE_KEY``, keeping the lowest ``tick_id`` and that row's ``columns``."""
    first_values = (min_by(name, "tick_id").alias(name) for name in columns)
    return valid_trades.groupBy(*TRADE_KEY).agg(
        F.min("tick_id").alias("tick_id"), *first_values
    )


def slice_trades(valid_trades: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trades and assign balanced slices for processing in ``TRADE_SERIES`` order."""
    deduplicated = deduplicate_trades(valid_trades, *columns)
    return with_balanced_slices(deduplicated, TRADE_SERIES, like=valid_trades)


def latest_quotes_per_timestamp(valid_quotes: DataFrame) -> DataFrame:
    """Return the ``mid`` and ``spread`` of the highest ``tick_id`` per product and event time."""
    return valid_quotes.groupBy("event_time", "product_id").agg(
        expr("max_by((bid + ask) / 2, tick_id) AS mid"),
        expr("max_by(ask - bid, tick_id) AS spread"),
    )


def minute_bars(bars: DataFrame) -> DataFrame:
    """Select the one-minute bars and add their start time as an epoch ``minute``."""
    return filter_resolution(bars).withColumn(
        "minute", label_to_minute("window_start_ts")
    )


def final_minute_bars(history: DataFrame) -> DataFrame:
    """Return the average price and tick count of each one-minute bar's most complete version."""
    versions = filter_resolution(history).select(
        *BAR_KEY, "tick_count", "batch_id", "avg_price"
    )
    return most_complete_versions(versions)


def minute_prices(bars: DataFrame, *columns: str) -> DataFrame:
    """Return each product's average ``price`` per ``minute``, where finite and positive."""
    valid_bars = minute_bars(bars).filter(is_finite_positive("avg_price"))
    return valid_bars.selectExpr("product_id", "minute", "avg_price AS price", *columns)


def slice_minutes(series: DataFrame) -> DataFrame:
    """Assign fixed-width slices in ``MINUTE_SERIES`` order to rows unique per ``minute``."""
    return with_fixed_slices(series, "minute", SLICE_MINUTES.get(series.sparkSession))


def with_trailing_window_columns(
    series: DataFrame, columns: WindowColumns, lookback_minutes: int
) -> DataFrame:
    """Add per-product window columns over a trailing time range of at most ``lookback_minutes``."""
    slice_width = SLICE_MINUTES.get(series.sparkSession)
    return with_range_window(
        series, MINUTE_SERIES.keys, "minute", columns, lookback_minutes, slice_width
    )


def with_lagged_prices(prices: DataFrame, num_lags: int) -> DataFrame:
    """Add lags ``price_1`` onwards, dropping rows with a gap in the prior ``num_lags`` minutes."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            f"price_{lag}": F.lag("price", lag).over(window)
            for lag in range(1, num_lags + 1)
        }
        return lags | {"_from": F.lag("minute", num_lags).over(window)}

    is_contiguous = col("minute") - col("_from") == num_lags
    return (
        with_trailing_window_columns(prices, build_lag_columns, num_lags)
        .filter(is_contiguous)
        .drop("_from")
    )


def minute_returns(prices: DataFrame) -> DataFrame:
    """Compute ``log_return`` for each minute whose product has a price in the previous minute."""
    return with_lagged_prices(prices, 1).selectExpr(
        "product_id", "minute", "ln(price / price_1) AS log_return"
    )
