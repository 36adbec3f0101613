"""Trading strategy backtests on each product's one-minute prices. Missing minutes are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, lit, row_number, when

from tickwright.analytics.selection import MINUTE_SERIES, minute_prices, slice_minutes
from tickwright.functions.times import minute_to_label
from tickwright.scaling.episodes import EpisodeRule, find_episodes
from tickwright.scaling.series import with_row_window

# Default (fast, slow) moving average periods, in bars.
CROSSOVERS = ((3, 10), (5, 20), (10, 30), (20, 60))


def crossover_backtest(
    bars: DataFrame,
    crossovers: Sequence[tuple[int, int]] = CROSSOVERS,
    threshold_ratio: float = 1.0005,
    fee_rate: float = 0.001,
) -> DataFrame:
    """Backtest a moving average crossover strategy.

    The strategy is long while the fast average exceeds ``threshold_ratio`` times the slow one,
    and pays ``fee_rate`` on each position change. Open positions are not liquidated at the end.

    Returns one row per product and period pair, with the final equity from an initial equity of 1.
    All pairs are evaluated in one pass over the series.
    """
    periods = sorted({period for pair in crossovers for period in pair})

    def build_moving_averages(window: WindowSpec) -> dict[str, Column]:
        """Build the current and lagged moving averages, warm-up bar count and previous price."""
        columns = {
            f"mean_{period}_{lag}": avg("price").over(
                window.rowsBetween(1 - period - lag, -lag)
            )
            for period in periods
            for lag in (0, 1)
        }
        bar_count = least(row_number().over(window), lit(periods[-1] + 1))
        return columns | {
            "seen": bar_count,
            "previous_price": F.lag("price").over(window),
        }

    def build_signal_sql(fast: int, slow: int, lag: int) -> str:
        return f"seen >= {slow + lag} AND mean_{fast}_{lag} > {threshold_ratio}D * mean_{slow}_{lag}"

    positions_sql = ", ".join(
        f"struct({fast} AS fast_bars, {slow} AS slow_bars,"
        f" {build_signal_sql(fast, slow, 0)} AS holds, {build_signal_sql(fast, slow, 1)} AS held)"
        for fast, slow in crossovers
    )
    return (
        with_row_window(
            slice_minutes(minute_prices(bars)),
            MINUTE_SERIES,
            build_moving_averages,
            before=periods[-1],
        )
        .selectExpr(
            "product_id",
            "ln(price / previous_price) AS log_return",
            f"inline(array({positions_sql}))",
        )
        .groupBy("product_id", "fast_bars", "slow_bars")
        .agg(
            expr("count_if(holds != held) AS switch_count"),
            expr("count_if(holds) AS held_bars"),
            expr("exp(sum(IF(held, log_return, 0))) AS growth"),
        )
        .withColumn("final_equity", col("growth") * F.pow(1 - fee_rate, "switch_count"))
        .drop("growth")
    )


def breakout_backtest(
    bars: DataFrame, lookback: int = 20, stop_ratio: float = 0.99
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop.

    The strategy buys when the price exceeds the previous ``lookback`` prices, and sells when it
    falls to ``stop_ratio`` times the highest price since entry or lower.

    Returns one row per trade. Exit columns and growth are null for a trade still open at the end.
    """

    def build_entry_signal(window: WindowSpec) -> dict[str, Column]:
        prior_high = F.max("price").over(window.rowsBetween(-lookback, -1))
        return {
            "breaks_out": (row_number().over(window) > lookback)
            & (col("price") > prior_high)
        }

    signals_df = with_row_window(
        slice_minutes(minute_prices(bars)),
        MINUTE_SERIES,
        build_entry_signal,
        before=lookback,
    )
    trade_rule = EpisodeRule(
        "price", lambda _, high, price: price <= stop_ratio * high, starts="breaks_out"
    )
    exit_price = when(col("is_stopped"), col("last_price"))
    return find_episodes(signals_df, MINUTE_SERIES, trade_rule).select(
        "product_id",
        minute_to_label("first_minute").alias("entry_ts"),
        when(col("is_stopped"), minute_to_label("last_minute")).alias("exit_ts"),
        col("first_price").alias("entry_price"),
        exit_price.alias("exit_price"),
        (exit_price / col("first_price")).alias("growth"),
    )
