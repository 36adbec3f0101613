"""Tick enrichment and the quality gate. All transformations also support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, unix_seconds, when

from tickwright.config import (
    DEFAULT_RULES,
    MIN_SCORE,
    QUALITY_TIERS,
    SUSPICIOUS_SPREAD_PCT,
    QualityRules,
    QualityTier,
)


def with_spread(ticks: DataFrame) -> DataFrame:
    """Add ``spread``, the ask minus the bid."""
    return ticks.withColumn("spread", col("ask") - col("bid"))


def with_spread_pct(ticks: DataFrame) -> DataFrame:
    """Add ``spread_pct``, the spread as a percentage of the trade price (not the mid price)."""
    return ticks.withColumn(
        "spread_pct", try_divide(col("ask") - col("bid"), "price") * 100
    )


def with_mid_price(ticks: DataFrame) -> DataFrame:
    """Add ``mid_price``, the midpoint of the bid and ask."""
    return ticks.withColumn("mid_price", (col("bid") + col("ask")) / 2)


def with_latency(ticks: DataFrame) -> DataFrame:
    """Add ``latency_seconds`` from timestamps truncated to seconds. The result may be negative."""
    latency = unix_seconds("ingestion_time") - unix_seconds("event_time")
    return ticks.withColumn("latency_seconds", latency)


def is_within_limits(latency_limit_seconds: float, spread_limit_pct: float) -> Column:
    """Check whether an enriched tick's latency and spread are both strictly below the limits."""
    is_low_latency = col("latency_seconds") < latency_limit_seconds
    return is_low_latency & (col("spread_pct") < spread_limit_pct)


def with_quality_score(
    ticks: DataFrame, tiers: Sequence[QualityTier] = QUALITY_TIERS
) -> DataFrame:
    """Add ``quality_score`` from the first matching tier, or 0 if no tier matches."""
    scores = [
        when(
            is_within_limits(tier.latency_limit_seconds, tier.spread_limit_pct),
            tier.score,
        )
        for tier in tiers
    ]
    return ticks.withColumn("quality_score", coalesce(*scores, lit(0)))


def flag_suspicious_spread(
    ticks: DataFrame, threshold_pct: float = SUSPICIOUS_SPREAD_PCT
) -> DataFrame:
    """Add ``is_suspicious_spread``, true when ``spread_pct`` strictly exceeds ``threshold_pct``."""
    return ticks.withColumn("is_suspicious_spread", col("spread_pct") > threshold_pct)


def score_ticks(ticks: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add all six derived columns: spreads, mid price, latency, score and the spread flag."""
    enriched_ticks = with_latency(with_mid_price(with_spread_pct(with_spread(ticks))))
    scored_ticks = with_quality_score(enriched_ticks, rules.tiers)
    return flag_suspicious_spread(scored_ticks, rules.suspicious_spread_pct)


def passes_gate(min_score: int = MIN_SCORE) -> Column:
    """Check whether a scored tick meets the quality requirements for bar aggregation."""
    return (col("quality_score") >= min_score) & ~col("is_suspicious_spread")


def apply_quality_gate(
    scored_ticks: DataFrame, min_score: int = MIN_SCORE
) -> DataFrame:
    """Keep ticks that score at least ``min_score`` and have no suspicious spread."""
    return scored_ticks.filter(passes_gate(min_score))


def score_and_filter_ticks(
    ticks: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Score valid ticks and keep those that pass the quality gate."""
    return apply_quality_gate(score_ticks(ticks, rules), rules.min_score)
