"""Aggregations not available in the bar stores: true OHLC, traded volume and activity-based bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    row_number,
    struct,
    unix_seconds,
    when,
)

from tickwright.analytics.selection import (
    TRADE_SERIES,
    deduplicate_trades,
    normalize_keyed_ticks,
    slice_trades,
    trades,
)
from tickwright.config import FIVE_MINUTES, RESOLUTIONS, Resolution
from tickwright.functions.numbers import floor_div, is_finite_positive, percent_change
from tickwright.functions.times import DAY, utc_date, window_start
from tickwright.operators.bars import enclosing_windows
from tickwright.scaling.episodes import EpisodeRule, find_episodes
from tickwright.scaling.groups import last_by
from tickwright.scaling.series import rows_through_current, with_row_number


def _aggregate_candles(unique_trades: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the ``opening`` and ``closing`` trades, high, low and trade count per key."""
    trade = struct(*TRADE_SERIES.order, "price")
    return unique_trades.groupBy(*keys).agg(
        F.min(trade).alias("opening"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(trade).alias("closing"),
        count("*").alias("tick_count"),
    )


def true_ohlc_bars(
    ticks: DataFrame, resolutions: Sequence[Resolution] = RESOLUTIONS
) -> DataFrame:
    """Compute OHLC bars from deduplicated trades, per resolution, product and window."""
    bucket_seconds = math.gcd(*(resolution.seconds for resolution in resolutions))
    bucket_start = window_start("event_time", bucket_seconds)
    deduplicated_df = deduplicate_trades(trades(ticks)).withColumn(
        "part_start", bucket_start
    )
    return (
        _aggregate_candles(deduplicated_df, "part_start", "product_id")
        .select("*", enclosing_windows("part_start", resolutions))
        .groupBy("resolution", "product_id", col("start").alias("window_start"))
        .agg(
            expr("min(opening).price AS open_price"),
            expr("max(high_price) AS high_price"),
            expr("min(low_price) AS low_price"),
            expr("max(closing).price AS close_price"),
            expr("sum(tick_count) AS tick_count"),
        )
    )


def traded_volume_bars(
    ticks: DataFrame, resolution: Resolution = FIVE_MINUTES
) -> DataFrame:
    """Derive the volume traded in each window from the exchange's cumulative daily volume.

    Traded volume is unknown (null) after a window with no ticks, except in a day's first window.
    """
    max_volume_df = (
        normalize_keyed_ticks(ticks)
        .filter(is_finite_positive("volume_24h"))
        .groupBy(
            "product_id",
            window_start("event_time", resolution.seconds).alias("window_start"),
        )
        .agg(F.max("volume_24h").alias("day_volume"))
        .withColumn("trade_date", utc_date("window_start"))
    )
    day_window = Window.partitionBy("product_id", "trade_date").orderBy("window_start")
    start_seconds = unix_seconds("window_start")
    volume = col("day_volume")
    is_consecutive = (
        start_seconds - lag(start_seconds).over(day_window) == resolution.seconds
    )
    volume_delta = volume - lag(volume).over(day_window)
    traded_volume = when(start_seconds % DAY == 0, volume).when(
        is_consecutive, volume_delta
    )
    return max_volume_df.withColumn(
        "day_volume", F.max(volume).over(rows_through_current(day_window))
    ).select(
        "product_id", "window_start", "day_volume", traded_volume.alias("traded_volume")
    )


def tick_count_bars(ticks: DataFrame, size: int = 50) -> DataFrame:
    """Build bars of ``size`` consecutive trades. Each product's last bar may have fewer."""
    numbered_df = with_row_number(slice_trades(trades(ticks)), TRADE_SERIES, "serial")
    bucketed_df = numbered_df.withColumn(
        "bar_number", floor_div(col("serial") - 1, size) + 1
    )
    return _aggregate_candles(bucketed_df, "bar_number", "product_id").selectExpr(
        "product_id",
        "bar_number",
        "opening.event_time AS first_time",
        "closing.event_time AS last_time",
        "opening.price AS open_price",
        "high_price",
        "low_price",
        "closing.price AS close_price",
        "tick_count",
    )


def range_bars(ticks: DataFrame, span_ratio: float = 1.005) -> DataFrame:
    """Build range bars, each closing on the first trade where ``high >= low * span_ratio``."""
    rule = EpisodeRule(
        "price",
        lambda low, high, price: (price >= low * span_ratio)
        | (high >= price * span_ratio),
    )
    return find_episodes(slice_trades(trades(ticks)), TRADE_SERIES, rule).selectExpr(
        "product_id",
        "episode AS bar_number",
        "first_event_time AS first_time",
        "last_event_time AS last_time",
        "first_price AS open_price",
        "high AS high_price",
        "low AS low_price",
        "last_price AS close_price",
        "row_count AS tick_count",
        "is_stopped AS is_closed",
    )


def daily_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each UTC day's top gainers and losers by last price relative to the exchange's open."""
    daily_stat_cols = ("open_24h", "high_24h", "low_24h")
    valid_df = trades(ticks).filter(is_finite_positive("open_24h"))
    daily_trades_df = valid_df.select(
        "product_id",
        utc_date("event_time").alias("trade_date"),
        *TRADE_SERIES.order,
        "price",
        *daily_stat_cols,
    )
    changes_df = (
        last_by(daily_trades_df, ("product_id", "trade_date"), TRADE_SERIES.order)
        .withColumn("change_pct", percent_change("price", "open_24h"))
        .filter("change_pct != 0")
        .withColumn("side", expr("IF(change_pct > 0, 'gainer', 'loser')"))
    )
    side_window = Window.partitionBy("trade_date", "side")
    rank_window = side_window.orderBy(F.abs("change_pct").desc(), "product_id")
    return (
        changes_df.withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .selectExpr(
            "trade_date",
            "side",
            "mover_rank",
            "product_id",
            "price AS last_price",
            *daily_stat_cols,
            "change_pct",
        )
    )
