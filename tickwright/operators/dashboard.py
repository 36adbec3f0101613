"""Dashboard views, computed for all products and resolutions at once.

Apply ``lookback`` first. It restricts each chart to a short time range, which keeps the window
partitions small regardless of how much history is stored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    make_date,
    nullif,
    row_number,
    try_divide,
    unix_seconds,
    when,
)

from tickwright.functions import ColumnOrName, as_column
from tickwright.functions.numbers import finite_or_null, is_nonzero_number
from tickwright.functions.times import as_utc, label_to_timestamp, format_label
from tickwright.scaling.series import with_row_window
from tickwright.scaling.slices import SLICE, SeriesSpec

CHART_KEY = ("product_id", "resolution")
LOOKBACK = timedelta(hours=2)
MAX_CANDLES = 200
LADDER_DEPTH = 5


def _chart_window() -> WindowSpec:
    return Window.partitionBy(*CHART_KEY)


def _newest_first_window() -> WindowSpec:
    return _chart_window().orderBy(desc("window_start_ts"))


def filter_symbol(bars: DataFrame, symbol: str | Column) -> DataFrame:
    """Filter to bars whose ``product_id`` exactly matches ``symbol``."""
    return bars.filter(col("product_id") == symbol)


def lookback(
    bars: DataFrame, as_of: datetime, duration: timedelta = LOOKBACK
) -> DataFrame:
    """Filter to bars that start between ``as_of - duration`` and ``as_of``, inclusive.

    The date predicate enables partition pruning; the label predicate skips data within files.
    """
    end = as_utc(as_of)
    start = end - duration
    return bars.filter(
        make_date("year", "month", "day").between(start.date(), end.date())
        & col("window_start_ts").between(format_label(start), format_label(end))
    )


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, since they cannot be displayed."""
    measures = ("avg_price", "min_price", "max_price", "total_volume")
    return bars.withColumns({name: finite_or_null(name) for name in measures})


def bar_series(bars: DataFrame, limit: int = MAX_CANDLES) -> DataFrame:
    """Return the earliest ``limit`` bars for each chart."""
    rank = row_number().over(_chart_window().orderBy("window_start_ts"))
    return bars.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def recent_bars(bars: DataFrame, limit: int = 2 * LADDER_DEPTH) -> DataFrame:
    """Return the latest ``limit`` bars for each chart, with a ``recency`` rank (1 is the latest)."""
    ranked_bars = bars.withColumn("recency", row_number().over(_newest_first_window()))
    return ranked_bars.filter(col("recency") <= limit)


def is_drawable() -> Column:
    """Check whether a bar has the non-zero high and low required to render a candle."""
    return is_nonzero_number("max_price") & is_nonzero_number("min_price")


def to_candles(bars: DataFrame) -> DataFrame:
    """Convert drawable bars to candles. Bars have no open or close, so both use ``avg_price``."""
    return bars.filter(is_drawable()).select(
        *CHART_KEY,
        unix_seconds(label_to_timestamp("window_start_ts")).alias("candle_time"),
        col("avg_price").alias("open_price"),
        col("max_price").alias("high_price"),
        col("min_price").alias("low_price"),
        col("avg_price").alias("close_price"),
    )


def is_up(price: ColumnOrName, previous_price: ColumnOrName) -> Column:
    """Check whether ``price >= previous_price``, defaulting to true if either is null."""
    return coalesce(as_column(price) >= as_column(previous_price), lit(True))


def price_direction(sliced_prices: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``previous_price`` and ``price_up`` to sliced series of observed ``price`` values."""
    lagged_prices = with_row_window(
        sliced_prices,
        series,
        lambda window: {"previous_price": lag("price").over(window)},
        before=1,
    )
    return lagged_prices.drop(SLICE).withColumn(
        "price_up", is_up("price", "previous_price")
    )


def with_bar_range(bars: DataFrame) -> DataFrame:
    """Add ``price_range`` and ``price_range_pct`` (percent of ``avg_price``, to three decimals)."""
    price_range = col("max_price") - col("min_price")
    range_pct = F.round(try_divide(price_range, "avg_price") * 100, 3)
    return bars.withColumns({"price_range": price_range, "price_range_pct": range_pct})


def latest_bar_stats(bars: DataFrame) -> DataFrame:
    """Return summary statistics and the price direction for each chart's latest bar."""
    previous_price = lead("avg_price").over(_newest_first_window())
    latest_bars = (
        recent_bars(bars, 2)
        .withColumn("price_up", is_up("avg_price", previous_price))
        .filter("recency = 1")
    )
    return with_bar_range(latest_bars).selectExpr(
        *CHART_KEY,
        "window_start_ts",
        "avg_price AS price",
        "max_price AS high_price",
        "min_price AS low_price",
        "total_volume",
        "tick_count",
        "price_range",
        "price_range_pct",
        "price_up",
    )


def relative_activity(bars: DataFrame) -> DataFrame:
    """Add ``activity_pct`` to recent bars: tick count as a rounded percent of the chart's maximum.

    Null and zero counts are treated as 1 when computing the maximum.
    """
    max_tick_count = F.max(expr("coalesce(nullif(tick_count, 0), 1)")).over(
        _chart_window()
    )
    activity_pct = F.round(100.0 * col("tick_count") / max_tick_count)
    return bars.withColumn("activity_pct", activity_pct.cast("long"))


def price_ladder(ranked_bars: DataFrame, depth: int = LADDER_DEPTH) -> DataFrame:
    """Label the latest ``depth`` bars as asks at their high, and the rest as bids at their low."""
    is_ask = col("recency") <= depth
    return ranked_bars.withColumns(
        {
            "side": when(is_ask, "ask").otherwise("bid"),
            "shown_price": when(is_ask, col("max_price")).otherwise(col("min_price")),
        }
    )


def ladder_spread(ranked_bars: DataFrame, depth: int = LADDER_DEPTH) -> DataFrame:
    """Add ``ladder_spread``, the first ask minus the first bid.

    If the first bid is missing or zero, the latest bar's low is used instead.
    """

    def value_at_rank(recency: int, column: str) -> Column:
        value = when(col("recency") == recency, col(column))
        return F.max(value).over(_chart_window())

    first_bid = nullif(value_at_rank(depth + 1, "min_price"), lit(0.0))
    spread = value_at_rank(1, "max_price") - coalesce(
        first_bid, value_at_rank(1, "min_price")
    )
    return ranked_bars.withColumn("ladder_spread", spread)


def candles_view(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Build the candlestick chart view for the lookback period."""
    return to_candles(bar_series(lookback(bars, as_of)))


def snapshot_view(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Build the summary statistics view for every chart with a bar in the lookback period."""
    return latest_bar_stats(nullify_non_finite(lookback(bars, as_of)))


def ladder_view(
    bars: DataFrame, as_of: datetime, depth: int = LADDER_DEPTH
) -> DataFrame:
    """Build the price ladder view from the latest bars in the lookback period."""
    ranked_bars = recent_bars(nullify_non_finite(lookback(bars, as_of)), 2 * depth)
    return ladder_spread(
        price_ladder(relative_activity(ranked_bars), depth), depth
    ).selectExpr(
        *CHART_KEY,
        "recency AS ladder_position",
        "side",
        "window_start_ts",
        "shown_price",
        "tick_count",
        "activity_pct",
        "ladder_spread",
    )
