"""Queries that return estimates from sketches and fitted models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import sketches
from tickwright.analytics.selection import final_minute_bars
from tickwright.models import (
    anomalies,
    autoregression,
    factors,
    forecasts,
    regimes,
    volatility,
)
from tickwright.plans.moments import TRAINING_CUTOFF
from tickwright.session import scratch_dir
from tickwright.sources.datasets import read_dataset


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per product and for the whole feed."""
    return sketches.approx_latency_quantiles(read_dataset(spark, data_dir, "ticks"))


def approx_spread_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly spread summaries and roll them up into approximate daily percentiles."""
    summary_table = sketches.spread_summary_table(
        spark, scratch_dir(spark, "spread-summaries")
    )
    ticks = read_dataset(spark, data_dir, "ticks")
    summary_table.replace_partitions(sketches.hourly_spread_summaries(ticks))
    return sketches.daily_spread_percentiles(summary_table.read())


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade counts per hour, per day and overall."""
    return sketches.approx_distinct_ticks(read_dataset(spark, data_dir, "ticks"))


def approx_busy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently traded products and price levels."""
    return sketches.frequent_price_levels(read_dataset(spark, data_dir, "ticks"))


def fit_return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model to each product's one-minute returns."""
    return autoregression.fit_return_autoregression(
        read_dataset(spark, data_dir, "serving_bars")
    )


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per product and forecast next-period volatility."""
    return volatility.fit_volatility_model(
        read_dataset(spark, data_dir, "serving_bars")
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three factors of market returns and each product's exposure to them."""
    return factors.return_factors(read_dataset(spark, data_dir, "serving_bars"))


def cluster_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-minute bars into four regimes by activity and price range."""
    return regimes.cluster_market_regimes(read_dataset(spark, data_dir, "serving_bars"))


def predict_bar_direction(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on bars before ``cut`` and predict the up-bar probability for each later minute."""
    history = read_dataset(spark, data_dir, "bar_history")
    return forecasts.predict_bar_direction(final_minute_bars(history), cut)


def forecast_tick_load(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on bars before ``cut`` and forecast the tick count for each later minute."""
    history = read_dataset(spark, data_dir, "bar_history")
    return forecasts.forecast_tick_load(final_minute_bars(history), cut)


def score_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trade's spread, latency and price change are for its product."""
    return anomalies.score_tick_anomalies(read_dataset(spark, data_dir, "ticks"))
