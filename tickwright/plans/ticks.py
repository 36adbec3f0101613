"""Validation and data quality queries on stored ticks: individual rules, followed by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import tick_quality
from tickwright.operators import cleaning, scoring
from tickwright.sources.datasets import read_dataset


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "ticks")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks with a non-null product, price, bid, ask and event time."""
    return cleaning.require_fields(_read_ticks(spark, data_dir))


def require_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks with a positive price, bid and ask, and a non-negative volume."""
    return cleaning.require_valid_ranges(_read_ticks(spark, data_dir))


def drop_crossed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks whose bid does not exceed their ask."""
    return cleaning.drop_crossed_quotes(_read_ticks(spark, data_dir))


def normalize_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each tick's product ID to the format used in bar keys."""
    return cleaning.normalize_symbol(_read_ticks(spark, data_dir)).select(
        "tick_id", "product_id"
    )


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that pass all validation rules, with normalised symbols."""
    return cleaning.clean_ticks(_read_ticks(spark, data_dir))


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid ticks, returning each trade's first arrival and its copy count."""
    valid_ticks = clean_ticks(spark, data_dir)
    return cleaning.dedupe_ticks(valid_ticks.drop("open_24h", "high_24h", "low_24h"))


def with_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's bid-ask spread."""
    return scoring.with_spread(_read_ticks(spark, data_dir)).select("tick_id", "spread")


def with_spread_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's spread as a percentage of its price, or null if the price is zero."""
    return scoring.with_spread_pct(_read_ticks(spark, data_dir)).select(
        "tick_id", "spread_pct"
    )


def with_mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's mid price."""
    return scoring.with_mid_price(_read_ticks(spark, data_dir)).select(
        "tick_id", "mid_price"
    )


def with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's latency in whole seconds."""
    return scoring.with_latency(_read_ticks(spark, data_dir)).select(
        "tick_id", "latency_seconds"
    )


def with_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid tick's quality score."""
    tick_metrics = scoring.with_latency(
        scoring.with_spread_pct(clean_ticks(spark, data_dir))
    )
    return scoring.with_quality_score(tick_metrics).select("tick_id", "quality_score")


def flag_suspicious_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid ticks whose spread is suspiciously wide."""
    tick_metrics = scoring.with_spread_pct(clean_ticks(spark, data_dir))
    return scoring.flag_suspicious_spread(tick_metrics).select(
        "tick_id", "is_suspicious_spread"
    )


def score_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid tick's spread, mid price, latency, score and quality gate result."""
    return scoring.score_ticks(clean_ticks(spark, data_dir)).select(
        "tick_id",
        "product_id",
        "spread",
        "spread_pct",
        "mid_price",
        "latency_seconds",
        "quality_score",
        "is_suspicious_spread",
        scoring.passes_gate().alias("passes_gate"),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ticks that pass the quality gate, including duplicates."""
    accepted_ticks = scoring.score_and_filter_ticks(clean_ticks(spark, data_dir))
    return accepted_ticks.select(
        "tick_id", "product_id", "event_time", "price", "quality_score"
    )


def tick_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks dropped at each stage and those aggregated into bars, per product."""
    return tick_quality.tick_funnel(_read_ticks(spark, data_dir))


def hourly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality scores, suspicious spreads and latency per product and hour."""
    return tick_quality.hourly_quality_report(_read_ticks(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates and flag those where only a later copy passes the quality gate."""
    return tick_quality.conflicting_duplicates(_read_ticks(spark, data_dir))


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and bars retained per product under different quality gate thresholds."""
    return tick_quality.gate_threshold_sweep(_read_ticks(spark, data_dir))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order ticks that exceed the allowed lateness thresholds."""
    return tick_quality.late_tick_audit(_read_ticks(spark, data_dir))


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers that pass the validation rules."""
    return tick_quality.price_spike_ticks(_read_ticks(spark, data_dir))
