"""Market microstructure metrics: time-weighted quotes, trade classification and quote drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickwright.analytics.selection import (
    QUOTE_SERIES,
    TRADE_SERIES,
    has_valid_quote,
    filter_valid_quotes,
    slice_trades,
    latest_quotes_per_timestamp,
    trades,
)
from tickwright.config import FIFTEEN_MINUTES, FIVE_MINUTES, QUALITY_TIERS, Resolution
from tickwright.functions.numbers import floor_to
from tickwright.functions.times import MICROS_PER_SECOND, window_start
from tickwright.operators.scoring import with_mid_price
from tickwright.scaling.asof import asof_join
from tickwright.scaling.series import (
    rows_before_current,
    with_row_window,
    rows_through_current,
)
from tickwright.scaling.slices import SLICE, with_balanced_slices
from tickwright.session import cut_lineage

TIER_DELAYS = tuple(tier.latency_limit_seconds for tier in QUALITY_TIERS)


def time_weighted_quotes(
    ticks: DataFrame, resolution: Resolution = FIVE_MINUTES, quote_ttl_seconds: int = 60
) -> DataFrame:
    """Compute the time-weighted average mid price and spread per product and window.

    A quote is valid until the next one, for at most ``quote_ttl_seconds``.
    """
    valid_quotes = filter_valid_quotes(ticks)
    valid_from = unix_micros("event_time")
    expires_at = valid_from + quote_ttl_seconds * MICROS_PER_SECOND
    quote_intervals = with_row_window(
        with_balanced_slices(
            latest_quotes_per_timestamp(valid_quotes), QUOTE_SERIES, like=valid_quotes
        ),
        QUOTE_SERIES,
        lambda window: {"ends": least(lead(valid_from).over(window), expires_at)},
        after=1,
    )
    window_micros = resolution.seconds * MICROS_PER_SECOND
    window_starts = sequence(
        floor_to(valid_from, window_micros), col("ends") - 1, lit(window_micros)
    )
    overlap = least("ends", col("start") + window_micros) - greatest(
        valid_from, "start"
    )
    return (
        quote_intervals.withColumn("start", explode(window_starts))
        .withColumn("micros", overlap)
        .groupBy("product_id", timestamp_micros("start").alias("window_start"))
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
            expr("sum(mid * micros) / sum(micros) AS mean_mid"),
            expr("sum(spread * micros) / sum(micros) AS mean_spread"),
        )
    )


def trade_side_flow(
    ticks: DataFrame, resolution: Resolution = FIFTEEN_MINUTES
) -> DataFrame:
    """Compute buy and sell counts (Lee-Ready) and the effective spread per product and window.

    The quote rule classifies trades above the mid as buys and those below it as sells. Trades at
    the mid fall back to the tick rule: the direction of the last price change, with unbounded
    lookback. Each (product, window, slice) partition is aggregated independently. Trades at the
    mid before a partition's first price change are classified afterwards, using the initial
    direction derived from the partition summaries.
    """
    valid_trades = with_mid_price(trades(ticks).filter(has_valid_quote()))
    partition_keys = ("product_id", "window_start", SLICE)
    partition_window = Window.partitionBy(*partition_keys).orderBy(*TRADE_SERIES.order)
    last_change = last("change", ignorenulls=True).over(
        rows_through_current(partition_window)
    )
    partition_summaries = (
        slice_trades(valid_trades, "mid_price")
        .withColumn("window_start", window_start("event_time", resolution.seconds))
        .withColumns(
            {
                "serial": row_number().over(partition_window),
                "before": lag("price").over(partition_window),
            }
        )
        .withColumn("change", expr("nullif(sign(price - before), 0)"))
        .withColumn("trend", last_change)
        .withColumn("side", expr("coalesce(nullif(sign(price - mid_price), 0), trend)"))
        .groupBy(*partition_keys)
        .agg(
            expr("count_if(side > 0) AS buys"),
            expr("count_if(side < 0) AS sells"),
            expr("count_if(side IS NULL) AS waiting"),
            expr("sum(200 * abs(price - mid_price) / mid_price) AS spread_sum"),
            expr("min_by(price, serial) AS first_price"),
            expr("max_by(price, serial) AS last_price"),
            expr("max_by(trend, serial) AS last_trend"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("window_start", SLICE)
    previous_trend = last(coalesce("last_trend", "change"), ignorenulls=True).over(
        rows_before_current(product_window)
    )
    return (
        partition_summaries.withColumn("before", lag("last_price").over(product_window))
        .withColumn("change", expr("nullif(sign(first_price - before), 0)"))
        .withColumn("entry", coalesce("change", previous_trend))
        .groupBy("product_id", "window_start")
        .agg(
            expr("sum(buys + IF(entry > 0, waiting, 0)) AS buy_count"),
            expr("sum(sells + IF(entry < 0, waiting, 0)) AS sell_count"),
            expr("sum(IF(entry IS NULL, waiting, 0)) AS unknown_count"),
            expr(
                "sum(spread_sum) / sum(buys + sells + waiting) AS effective_spread_pct"
            ),
        )
    )


def quote_drift_by_delay(
    ticks: DataFrame, delays: Sequence[int] = TIER_DELAYS
) -> DataFrame:
    """Compute mid price drift after a quote, in basis points, per product and delay in seconds.

    This measures the cost of acting on a tick in each latency tier. An as-of join finds the
    prevailing quote after each delay, so the work does not grow with the quotes in between.
    """
    quotes = cut_lineage(
        latest_quotes_per_timestamp(filter_valid_quotes(ticks)).select(
            "product_id", "event_time", "mid"
        )
    )
    quote_struct = struct("event_time", "mid")
    joined = asof_join(
        quotes, quote_struct, QUOTE_SERIES.keys, "event_time", "follower", delays=delays
    )
    drift_sql = "IF(follower.event_time > event_time, abs(follower.mid / mid - 1) * 10000, NULL)"
    return (
        joined.withColumn("drift", expr(drift_sql))
        .groupBy("product_id", "delay_seconds")
        .agg(
            count("*").alias("tick_count"),
            count("drift").alias("followed_count"),
            avg("drift").alias("mean_drift_bps"),
            F.max("drift").alias("max_drift_bps"),
        )
    )
