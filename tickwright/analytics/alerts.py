"""Alert conditions on trades. ``streaming.ordered`` reuses these functions for streaming alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    unix_micros,
    unix_seconds,
)

from tickwright.functions.numbers import floor_div, percent_change
from tickwright.functions.times import MICROS_PER_SECOND, seconds_between
from tickwright.scaling.episodes import EpisodeRule, find_episodes
from tickwright.scaling.series import with_row_window
from tickwright.scaling.slices import (
    SLICE,
    SeriesSpec,
    with_balanced_slices,
    with_fixed_slices,
)
from tickwright.schemas import TRADE_KEY
from tickwright.session import SLICE_MINUTES

SILENCE_SECONDS = 300


@dataclass(frozen=True)
class JumpRule:
    """Thresholds for price jump alerts.

    A jump is a price change of more than ``limit_pct`` percent from the previous trade, provided
    that trade is at most ``max_gap_seconds`` older.
    """

    limit_pct: float = 2.0
    max_gap_seconds: int = 300
    pause_seconds: int = 60


def silences(
    ticks: DataFrame, now: Column, threshold_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return the gaps longer than ``threshold_seconds`` in each product's ticks.

    ``resumed_at`` is null for a gap still open at ``now``. A qualifying gap cannot fit inside a
    bucket of ``threshold_seconds``, so ticks are pre-aggregated to each bucket's min and max time.
    """
    bucket = floor_div(unix_seconds("event_time"), threshold_seconds).alias("cell")
    buckets_df = ticks.groupBy("product_id", bucket).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("silent_since"),
    )
    gaps_df = with_row_window(
        with_fixed_slices(buckets_df, "cell", SLICE_MINUTES.get(ticks.sparkSession)),
        SeriesSpec(("product_id",), ("cell",)),
        lambda window: {"resumed_at": lead("first_time").over(window)},
        after=1,
    )
    gap_seconds = seconds_between("silent_since", coalesce("resumed_at", now))
    return gaps_df.filter(gap_seconds > threshold_seconds).select(
        "product_id", "silent_since", "resumed_at"
    )


def price_jump_alerts(trades: DataFrame, rule: JumpRule = JumpRule()) -> DataFrame:
    """Return price jump alerts, suppressing jumps in the cooldown after a product's last alert.

    Trades are deduplicated, and timestamp ties are ordered by price. An optional ``was_raised``
    column holds earlier alert decisions, which are preserved; null means undecided.
    """
    series = SeriesSpec(("product_id",), ("event_time", "price"))
    was_raised = (
        col("was_raised")
        if "was_raised" in trades.columns
        else lit(None).cast("boolean")
    )
    deduplicated_df = trades.groupBy(*TRADE_KEY).agg(
        F.max(was_raised).alias("was_raised")
    )
    lagged_df = with_row_window(
        with_balanced_slices(deduplicated_df, series, like=trades),
        series,
        lambda window: {
            "previous_price": lag("price").over(window),
            "previous_time": lag("event_time").over(window),
        },
        before=1,
    )
    change_pct = percent_change("price", "previous_price")
    is_recent = seconds_between("previous_time", "event_time") <= rule.max_gap_seconds
    is_jump = is_recent & (F.abs(change_pct) > rule.limit_pct)
    jumps_df = lagged_df.filter(coalesce("was_raised", is_jump)).select(
        *TRADE_KEY, SLICE, "previous_price", unix_micros("event_time").alias("micros")
    )
    cooldown_micros = rule.pause_seconds * MICROS_PER_SECOND
    cooldown_rule = EpisodeRule(
        "micros",
        lambda raised_at, _, now: now - raised_at >= cooldown_micros,
        keeps_stop=False,
    )
    first_jump_exprs = (
        f"first_{name} AS {name}" for name in ("event_time", "price", "previous_price")
    )
    return (
        find_episodes(jumps_df, series, cooldown_rule)
        .selectExpr("product_id", *first_jump_exprs)
        .withColumn("change_pct", change_pct)
    )
