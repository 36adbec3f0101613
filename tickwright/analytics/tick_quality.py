"""Reports on the raw ticks that cleaning, deduplication and the quality gate drop or miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tickwright.analytics.selection import TRADE_SERIES, slice_trades, trades
from tickwright.config import DEFAULT_RULES, RESOLUTIONS, QualityRules, Resolution
from tickwright.functions.numbers import percent_change
from tickwright.functions.times import (
    HOUR,
    MINUTE,
    epoch_minute,
    seconds_between,
    window_start,
)
from tickwright.operators.bars import BAR_INPUTS, clean_and_dedupe_ticks
from tickwright.operators.cleaning import (
    clean_ticks,
    dedupe_ticks,
    normalize_symbol,
    with_rejection,
)
from tickwright.operators.scoring import is_within_limits, passes_gate, score_ticks
from tickwright.scaling.series import (
    with_row_window,
    rows_through_current,
    with_running_max,
)
from tickwright.scaling.slices import SeriesSpec, with_balanced_slices
from tickwright.schemas import STORED_ARRIVAL_ORDER, TRADE_KEY


def tick_funnel(ticks: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Count, per product, the raw ticks dropped at each stage and those accepted into bars.

    Rejected ticks go through the same deduplication, keyed separately by rejection reason, so
    all counts are computed in a single pass.
    """
    validated = normalize_symbol(with_rejection(ticks)).select(
        *BAR_INPUTS, "tick_id", "reason"
    )
    deduplicated = score_ticks(
        dedupe_ticks(validated, keys=(*TRADE_KEY, "reason")), rules
    )

    def count_copies(condition: Column, excluded_per_key: int = 0) -> Column:
        return F.sum(when(condition, col("copy_count") - excluded_per_key).otherwise(0))

    reason = col("reason")
    is_accepted = passes_gate(rules.min_score)
    is_valid = reason.isNull()
    is_slow = col("latency_seconds") >= rules.latency_limit_seconds
    return deduplicated.groupBy("product_id").agg(
        F.sum("copy_count").alias("raw_count"),
        count_copies(reason == "missing_field").alias("missing_count"),
        count_copies(reason == "out_of_range").alias("range_count"),
        count_copies(reason == "crossed_quote").alias("crossed_count"),
        count_copies(is_valid, excluded_per_key=1).alias("duplicate_count"),
        count_if(is_valid & is_slow).alias("slow_count"),
        count_if(is_valid & ~is_slow & ~is_accepted).alias("wide_count"),
        count_if(is_valid & is_accepted).alias("accepted_count"),
    )


def hourly_quality_report(
    ticks: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Report quality scores, suspicious spreads and latency of valid ticks per product and hour.

    The 95th percentile is exact. It is computed from a histogram of whole-second latencies, which
    avoids sorting or collecting an hour's ticks.
    """
    scores = dict.fromkeys([*(tier.score for tier in rules.tiers), 0])
    conditions = {
        f"score_{score}_count": col("quality_score") == score for score in scores
    }
    conditions["suspicious_count"] = col("is_suspicious_spread")
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    hour_start = window_start("event_time", HOUR).alias("hour_start")
    histogram = (
        score_ticks(clean_ticks(ticks), rules)
        .groupBy("product_id", hour_start, "latency_seconds")
        .agg(count("*").alias("ticks"), *counts)
    )
    hour_window = Window.partitionBy("product_id", "hour_start")
    cumulative_ticks = F.sum("ticks").over(
        rows_through_current(hour_window.orderBy("latency_seconds"))
    )
    return (
        histogram.withColumn(
            "covers_95", cumulative_ticks * 100 >= F.sum("ticks").over(hour_window) * 95
        )
        .groupBy("product_id", "hour_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            *(F.sum(name).alias(name) for name in conditions),
            expr("sum(double(latency_seconds) * ticks) / sum(ticks) AS mean_latency"),
            expr("min(latency_seconds) FILTER (WHERE covers_95) AS p95_latency"),
        )
    )


def conflicting_duplicates(
    ticks: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Find trades whose duplicates have conflicting quotes or volumes.

    ``good_copy_lost`` is true if the first copy fails the quality gate but a later one passes.
    """
    is_accepted = passes_gate(rules.min_score)
    scored = score_ticks(clean_ticks(ticks), rules).withColumn("passes", is_accepted)
    variants = scored.groupBy(*TRADE_KEY, "bid", "ask", "volume_24h").agg(
        F.min(struct(*STORED_ARRIVAL_ORDER, "passes")).alias("first_copy"),
        count("*").alias("copies"),
        count_if("passes").alias("passing"),
    )
    return (
        variants.groupBy(*TRADE_KEY)
        .agg(
            F.min("first_copy").alias("first_copy"),
            F.sum("copies").alias("copy_count"),
            count("*").alias("variant_count"),
            F.sum("passing").alias("passing_count"),
        )
        .filter("variant_count > 1")
        .selectExpr(
            "first_copy.tick_id AS first_tick_id",
            "product_id",
            "event_time",
            "price",
            "copy_count",
            "variant_count",
            "passing_count",
            "passing_count > 0 AND NOT first_copy.passes AS good_copy_lost",
        )
    )


def gate_threshold_sweep(
    ticks: DataFrame,
    latency_limits: Sequence[int] = (5, 10, 30, 60),
    spread_limits: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Count the ticks and one-minute bars retained per product for each combination of limits.

    All combinations are counted in one per-minute aggregation; only those counts are exploded.
    """
    threshold_counts = [
        struct(
            lit(latency).alias("latency_limit"),
            lit(spread).alias("spread_limit"),
            count_if(is_within_limits(latency, spread)).alias("passed"),
        )
        for latency in latency_limits
        for spread in spread_limits
    ]
    return (
        score_ticks(clean_and_dedupe_ticks(ticks))
        .groupBy("product_id", epoch_minute("event_time").alias("minute"))
        .agg(count("*").alias("kept"), array(*threshold_counts).alias("trials"))
        .select("product_id", "kept", inline("trials"))
        .groupBy("product_id", "latency_limit", "spread_limit")
        .agg(
            expr("sum(passed) AS passed_count"),
            expr("sum(passed) / sum(kept) AS passed_share"),
            expr("count_if(passed > 0) AS bar_count"),
        )
    )


def late_tick_audit(
    ticks: DataFrame, resolutions: Sequence[Resolution] = RESOLUTIONS
) -> DataFrame:
    """Find ticks that lag the high-water mark by more than the smallest allowed lateness.

    The high-water mark (``frontier``) is the latest event time ingested strictly earlier, across
    all products. Ticks with the same ingestion time are ordered by event time, so none of them
    makes another late.
    """
    min_lateness, *higher_limits = sorted(
        {resolution.lateness_seconds for resolution in resolutions}
    )
    tick_times = ticks.filter("event_time IS NOT NULL").select(
        "tick_id", "event_time", "ingestion_time"
    )
    arrival_series = SeriesSpec((), ("ingestion_time", "event_time", "tick_id"))
    sliced = with_balanced_slices(tick_times, arrival_series)
    lateness = seconds_between("event_time", "frontier")
    return (
        with_running_max(sliced, arrival_series, "frontier", col("event_time"))
        .filter(lateness > min_lateness)
        .select(
            "tick_id",
            "frontier",
            lateness.alias("behind_seconds"),
            *(
                (lateness > limit).alias(f"beyond_{limit / MINUTE:g}m")
                for limit in higher_limits
            ),
        )
    )


def price_spike_ticks(
    ticks: DataFrame,
    history: int = 11,
    max_age_seconds: int = 15 * MINUTE,
    limit_pct: float = 3,
) -> DataFrame:
    """Find trades that deviate from the product's rolling median price by over ``limit_pct``.

    The median covers the previous ``history`` trades. A trade is not flagged if it has fewer
    preceding trades, or if the earliest of them is more than ``max_age_seconds`` older.
    """
    if history % 2 == 0:
        raise ValueError(
            "history must be odd, so that the median is a price that was traded"
        )

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        lagged_prices = array(
            *(F.lag("price", lag).over(window) for lag in range(1, history + 1))
        )
        return {
            "median_price": sort_array(lagged_prices)[history // 2],
            "history_start": F.lag("event_time", history).over(window),
        }

    deviation = percent_change("price", "median_price")
    return (
        with_row_window(
            slice_trades(trades(ticks)),
            TRADE_SERIES,
            build_rolling_stats,
            before=history,
        )
        .filter(seconds_between("history_start", "event_time") <= max_age_seconds)
        .select(
            "tick_id",
            "product_id",
            "event_time",
            "price",
            "median_price",
            deviation.alias("deviation_pct"),
        )
        .filter(F.abs("deviation_pct") > limit_pct)
    )
