"""Queries that replay the stored ticks through the streaming analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright.config import CASH_ASSET
from tickwright.plans.moments import DELIVERY_CUTOFFS
from tickwright.session import scratch_dir
from tickwright.sources.datasets import read_dataset
from tickwright.sources.replay import replay_at_cutoffs, replay_ticks
from tickwright.streaming.dedupe import UniqueTicksJob
from tickwright.streaming.lateness import LateTicksJob
from tickwright.streaming.ordered import (
    ConvertedPricesJob,
    PriceJumpAlertsJob,
    SilenceAlertsJob,
)
from tickwright.streaming.windows import BarRevisionsJob, ClosedBarsJob, SlidingStatsJob


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time trades within and across micro-batches."""
    return UniqueTicksJob(spark, scratch_dir(spark, "unique")).drain(
        *replay_ticks(spark, data_dir)
    )


def stream_bar_revisions(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Return the 15-minute bars updated by each delivery, with their running totals."""
    deliveries = replay_at_cutoffs(read_dataset(spark, data_dir, "ticks"), cuts)
    return BarRevisionsJob(spark, scratch_dir(spark, "revisions")).drain(*deliveries)


def stream_late_ticks(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Return the ticks in each delivery that are outside each resolution's allowed lateness."""
    deliveries = replay_at_cutoffs(read_dataset(spark, data_dir, "ticks"), cuts)
    return LateTicksJob(spark, scratch_dir(spark, "late")).drain(*deliveries)


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised five-minute bars, each emitted once."""
    return ClosedBarsJob(spark, scratch_dir(spark, "closed")).drain(
        *replay_ticks(spark, data_dir)
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics over five-minute windows that slide every minute."""
    return SlidingStatsJob(spark, scratch_dir(spark, "sliding")).drain(
        *replay_ticks(spark, data_dir)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each product was inactive for over five minutes, and when it resumed."""
    return SilenceAlertsJob(spark, scratch_dir(spark, "silence")).drain(
        *replay_ticks(spark, data_dir)
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on tick-to-tick price jumps above two percent, at most once a minute per product."""
    return PriceJumpAlertsJob(spark, scratch_dir(spark, "jumps")).drain(
        *replay_ticks(spark, data_dir)
    )


def stream_converted_prices(
    spark: SparkSession, data_dir: str, cash_asset: str = CASH_ASSET
) -> DataFrame:
    """Convert prices quoted in other assets to the cash asset, using rates from the same stream."""
    job = ConvertedPricesJob(
        spark, scratch_dir(spark, "converted"), cash_asset=cash_asset
    )
    return (
        job.drain(*replay_ticks(spark, data_dir))
        .select("tick_id", "product_id", "rate_time", "rate", "cash_price")
        .withColumnRenamed("cash_price", f"price_{cash_asset.lower()}")
    )
