"""Technical indicators and risk metrics computed per product from stored bars."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    stddev_pop,
    when,
    zeroifnull,
)

from tickwright.analytics.selection import (
    MINUTE_SERIES,
    minute_bars,
    minute_prices,
    minute_returns,
    slice_minutes,
)
from tickwright.functions.numbers import floor_div, is_finite_positive
from tickwright.functions.times import (
    HOUR,
    label_to_minute,
    minute_to_timestamp,
    minute_to_label,
    window_start,
)
from tickwright.scaling.episodes import EpisodeRule, find_episodes
from tickwright.scaling.groups import last_by, lookup
from tickwright.scaling.series import (
    with_row_window,
    rows_through_current,
    with_decayed_sums,
    with_running_max,
)
from tickwright.scaling.slices import SeriesSpec
from tickwright.schemas import BAR_KEY
from tickwright.session import cut_lineage


def forward_fill_minute_bars(bars: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Forward-fill each product's price into missing minutes, for up to ``max_age_minutes``.

    The series is not extended past a product's last bar, and prices are never backfilled.
    """
    with_next_minute = with_row_window(
        slice_minutes(minute_prices(bars, "tick_count")),
        MINUTE_SERIES,
        lambda window: {"next_minute": lead("minute").over(window)},
        after=1,
    )
    ages_sql = f"sequence(0, int(least(coalesce(next_minute - minute - 1, 0), {max_age_minutes})))"
    return with_next_minute.withColumn("age_minutes", explode(expr(ages_sql))).select(
        "product_id",
        minute_to_timestamp(expr("minute + age_minutes")).alias("window_start"),
        "price",
        "age_minutes",
        expr("IF(age_minutes = 0, tick_count, 0) AS tick_count"),
    )


def trailing_day_range(bars: DataFrame, span_minutes: int = 24 * 60) -> DataFrame:
    """Compute the rolling 24-hour high, low, tick count and bar count at each one-minute bar.

    The window covers today up to the current time of day, plus yesterday after that time. Each
    bar is duplicated into the next day's partition, so the two parts are cumulative aggregates
    in opposite directions. A sliding frame would aggregate up to 1,440 bars for every row.
    """
    replicated_bars = (
        minute_bars(bars)
        .filter(is_finite_positive("min_price", "max_price", "tick_count"))
        .withColumn("days_old", explode(lit([0, 1])))
        .withColumn("period", floor_div("minute", span_minutes) + col("days_old"))
    )
    # At the same time of day, yesterday's bar sorts first so it is excluded from the window.
    sort_key = 2 * pmod("minute", span_minutes) - col("days_old")
    period_window = Window.partitionBy("product_id", "period")
    asc_frame = rows_through_current(period_window.orderBy("turn"))
    desc_frame = rows_through_current(period_window.orderBy(desc("turn")))

    def aggregate_by_day(
        agg_func: Callable[[Column], Column], column: str
    ) -> tuple[Column, Column]:
        today = agg_func(when(col("days_old") == 0, col(column)))
        yesterday = agg_func(when(col("days_old") == 1, col(column)))
        return today.over(asc_frame), yesterday.over(desc_frame)

    ticks_today, ticks_yesterday = aggregate_by_day(F.sum, "tick_count")
    bars_today, bars_yesterday = aggregate_by_day(count, "tick_count")
    return (
        replicated_bars.withColumn("turn", sort_key)
        .select(
            "product_id",
            "window_start_ts",
            "days_old",
            greatest(*aggregate_by_day(F.max, "max_price")).alias("day_high"),
            least(*aggregate_by_day(F.min, "min_price")).alias("day_low"),
            (ticks_today + zeroifnull(ticks_yesterday)).alias("day_ticks"),
            (bars_today + bars_yesterday).alias("day_bars"),
        )
        .filter("days_old = 0")
        .drop("days_old")
    )


def moving_average_bands(
    bars: DataFrame, length: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands over the last ``length`` bars, per resolution and product."""
    prices = bars.filter(is_finite_positive("avg_price")).select(
        *BAR_KEY,
        label_to_minute("window_start_ts").alias("minute"),
        col("avg_price").alias("price"),
    )

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        agg_funcs = {"seen": count, "moving_mean": avg, "deviation": stddev_pop}
        return {
            name: agg_func("price").over(frame) for name, agg_func in agg_funcs.items()
        }

    bar_series = SeriesSpec(("resolution", "product_id"), ("minute",))
    mean = col("moving_mean")
    half_width = col("deviation") * num_stddevs
    return (
        with_row_window(
            slice_minutes(prices), bar_series, build_rolling_stats, before=length - 1
        )
        .filter(col("seen") == length)
        .select(
            *BAR_KEY,
            "price",
            mean,
            (mean + half_width).alias("upper_band"),
            (mean - half_width).alias("lower_band"),
        )
    )


def trend_indicators(
    bars: DataFrame, ema_spans: Sequence[int] = (12, 26), rsi_span: int = 14
) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI) per product.

    Both run over the full series. EMAs are seeded with the first price, and RSI gains and losses
    with zero. Missing minutes are skipped and do not reset the indicators.
    """
    changes = with_row_window(
        slice_minutes(minute_prices(bars)),
        MINUTE_SERIES,
        lambda window: {"change": col("price") - lag("price").over(window)},
        before=1,
    )
    weights = {f"ema_{span}": 2 / (span + 1) for span in ema_spans}
    terms = changes.selectExpr(
        "product_id",
        "minute",
        "price",
        *(
            f"IF(change IS NULL, price, price * {weight}D) AS {name}"
            for name, weight in weights.items()
        ),
        f"greatest(change, 0) / {rsi_span} AS gain",
        f"greatest(-change, 0) / {rsi_span} AS loss",
    )
    decays = {name: 1 - weight for name, weight in weights.items()}
    decays |= dict.fromkeys(("gain", "loss"), 1 - 1 / rsi_span)
    return with_decayed_sums(
        cut_lineage(terms), MINUTE_SERIES.keys, "minute", decays
    ).select(
        "product_id",
        minute_to_label("minute").alias("window_start_ts"),
        "price",
        *weights,
        expr(f"100 * try_divide(gain, gain + loss) AS rsi_{rsi_span}"),
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute hourly realized volatility per product from minute log returns, not annualised."""
    hour_start = window_start(minute_to_timestamp("minute"), HOUR).alias("hour_start")
    return (
        minute_returns(minute_prices(bars))
        .groupBy("product_id", hour_start)
        .agg(
            count("*").alias("return_count"),
            expr("sqrt(sum(log_return * log_return)) AS volatility"),
            expr("max(abs(log_return)) AS largest_move"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown, with its peak, trough and recovery times, if any.

    Minutes are negated so that ties between peaks or drawdowns resolve to the earliest one.
    """
    prices = minute_prices(bars)
    peak = expr("struct(price, -minute AS earliness)")
    drawdowns = with_running_max(
        slice_minutes(prices), MINUTE_SERIES, "peak", peak
    ).selectExpr(
        "product_id",
        "(1 - price / peak.price) * 100 AS drawdown_pct",
        "-minute AS earliness",
        "peak",
    )
    max_drawdowns = last_by(
        drawdowns, ["product_id"], ("drawdown_pct", "earliness")
    ).selectExpr(
        "product_id",
        "drawdown_pct",
        "peak.price AS peak_price",
        "-peak.earliness AS peak",
        "-earliness AS trough",
    )
    recovery_minute = expr(
        "min(minute) FILTER (WHERE minute > trough AND price >= peak_price)"
    )
    labels = [
        when(col("drawdown_pct") > 0, minute_to_label(name)).alias(f"{name}_ts")
        for name in ("peak", "trough", "recovered")
    ]
    return (
        lookup(prices, max_drawdowns, ["product_id"])
        .groupBy(*max_drawdowns.columns)
        .agg(recovery_minute.alias("recovered"))
        .select("product_id", "drawdown_pct", *labels)
    )


def compress_price_series(bars: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compress each series into the fewest constant segments within ``tolerance`` of every price.

    A segment is extended while a single level is within tolerance of both its low and its high.
    """
    lower_factor = 1 - tolerance
    upper_factor = 1 + tolerance
    rule = EpisodeRule(
        "price",
        lambda low, high, price: (price * lower_factor > low * upper_factor)
        | (high * lower_factor > price * upper_factor),
        keeps_stop=False,
    )
    return find_episodes(
        slice_minutes(minute_prices(bars)), MINUTE_SERIES, rule
    ).select(
        "product_id",
        minute_to_label("first_minute").alias("first_ts"),
        minute_to_label("last_minute").alias("last_ts"),
        col("row_count").alias("bar_count"),
        ((col("high") * lower_factor + col("low") * upper_factor) / 2).alias(
            "level_price"
        ),
    )
