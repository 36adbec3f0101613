"""Per-product anomaly scores, as an alternative to the fixed quality tiers.

A 1% spread is normal for an illiquid product but anomalous for a liquid one. Each product
therefore gets its own baseline of medians and quantile ranges, which are robust to outliers,
and each tick is scored by its robust z-score against that baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickwright.analytics.selection import (
    TRADE_SERIES,
    has_valid_quote,
    slice_trades,
    trades,
)
from tickwright.functions.times import MINUTE, seconds_between
from tickwright.operators.scoring import with_spread_pct
from tickwright.scaling.groups import lookup
from tickwright.scaling.series import with_row_window
from tickwright.session import cut_lineage

# Minimum scale for each signal, to avoid division by zero when the signal is constant.
_SCALE_FLOORS = {"spread": 0.1, "latency": 0.1, "move": 1e-5}
# The 10th to the 90th percentile of a normal distribution span this many standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def tick_signals(ticks: DataFrame) -> DataFrame:
    """Compute three approximately normal signals for each distinct trade with a valid quote.

    ``spread`` and ``latency`` are log-scaled. ``move`` is the log return from the median price of
    the previous three trades, so that reverting from a bad print does not count as a move. It is
    scaled down by the elapsed time, and is null for a product's first three trades.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        prices = sort_array(
            array(*(F.lag("price", lag).over(window) for lag in (1, 2, 3)))
        )
        return {"usual_price": prices[1], "since": F.lag("event_time", 3).over(window)}

    valid_trades = with_spread_pct(trades(ticks).filter(has_valid_quote()))
    sliced = slice_trades(valid_trades, "spread_pct", "ingestion_time")
    time_scale = sqrt(1 + seconds_between("since", "event_time") / MINUTE)
    return with_row_window(sliced, TRADE_SERIES, build_lag_columns, before=3).select(
        "tick_id",
        "product_id",
        "event_time",
        log1p(100 * col("spread_pct")).alias("spread"),
        asinh(seconds_between("event_time", "ingestion_time")).alias("latency"),
        ((ln("price") - ln("usual_price")) / time_scale).alias("move"),
    )


def fit_baselines(signals: DataFrame, min_ticks: int = 30) -> DataFrame:
    """Compute each signal's 10th, 50th and 90th percentiles per product, as a ``habits`` struct.

    Products with fewer than ``min_ticks`` ticks fall back to the market-wide baseline.
    """
    percentiles = (
        percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name)
        for name in _SCALE_FLOORS
    )
    aggregates = count("*").alias("ticks"), struct(*percentiles).alias("habits")
    stats = cut_lineage(signals.rollup("product_id").agg(*aggregates))
    market_baseline = stats.filter("product_id IS NULL").select("habits").scalar()
    baseline = when(col("ticks") >= min_ticks, col("habits")).otherwise(market_baseline)
    return stats.filter("product_id IS NOT NULL").select(
        "product_id", baseline.alias("habits")
    )


def score_signals(
    signals: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score signals against fitted baselines; products without a baseline get nulls.

    ``anomaly_score`` is the largest of the three z-scores, ``main_cause`` names its signal, and
    ``is_anomaly`` flags scores above ``threshold``. Move and latency use absolute z-scores, while
    spread keeps its sign so that a tight spread is never penalized.
    """

    def compute_z_score(name: str) -> Column:
        p10, median, p90 = (col("habits")[name][i] for i in range(3))
        scale = greatest(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, lit(_SCALE_FLOORS[name])
        )
        return ((col(name) - median) / scale).alias(f"{name}_z")

    z_scores = {
        "move": F.abs("move_z"),
        "spread": col("spread_z"),
        "latency": F.abs("latency_z"),
    }
    score = greatest(*z_scores.values())
    cause = coalesce(
        *(when(z_score == score, name) for name, z_score in z_scores.items())
    )
    return (
        lookup(signals, baselines, ["product_id"], "left")
        .select(
            "tick_id", "product_id", "event_time", *map(compute_z_score, _SCALE_FLOORS)
        )
        .withColumns(
            {
                "anomaly_score": score,
                "main_cause": cause,
                "is_anomaly": score > threshold,
            }
        )
    )


def score_tick_anomalies(ticks: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Fit baselines on raw ticks and score the same ticks against them."""
    signals = cut_lineage(tick_signals(ticks))
    return score_signals(signals, fit_baselines(signals), threshold)
