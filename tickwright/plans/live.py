"""Queries that replay stored input through the streaming bar job, its steps or the full pipeline."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.config import FIFTEEN_MINUTES, FIVE_MINUTES, ONE_MINUTE, Resolution
from tickwright.functions.times import as_utc
from tickwright.jobs.end_to_end import frames_to_candles
from tickwright.operators.bars import BAR_INPUTS
from tickwright.operators.cleaning import clean_ticks
from tickwright.plans.moments import DASHBOARD_NOW, RESTART_AT
from tickwright.schemas import BAR_KEY, BAR_MEASURES, STORED_ARRIVAL_ORDER, TRADE_KEY
from tickwright.session import cut_lineage, scratch_dir
from tickwright.sources.datasets import read_dataset, stream_dataset
from tickwright.sources.log import FileLog
from tickwright.sources.stores import BarStores
from tickwright.sources.table import batch_table
from tickwright.streaming import dedupe, live_bars
from tickwright.streaming.backlog import Backlog
from tickwright.streaming.runtime import (
    DISABLE_NO_DATA_BATCHES,
    await_all,
    start_query,
    build_update_writer,
)

_TRADE = ("tick_id", *TRADE_KEY)

# The input streams that a query processes sequentially between a start and a stop.
Run = Iterable[DataFrame]


def _runs(
    spark: SparkSession,
    data_dir: str,
    resolution: Resolution,
    restart_at: datetime | None = None,
) -> Iterator[Run]:
    """Yield valid, on-time ticks as one run, or as two runs split at ``restart_at``."""
    ticks = clean_ticks(read_dataset(spark, data_dir, "ticks")).select(
        "tick_id", *BAR_INPUTS
    )
    splits = [ticks]
    if restart_at is not None:
        is_before_restart = col("ingestion_time") < as_utc(restart_at)
        splits = [ticks.filter(is_before_restart), ticks.filter(~is_before_restart)]
    backlog = Backlog(spark, scratch_dir(spark, "backlog"), STORED_ARRIVAL_ORDER)
    for run_index, split in enumerate(splits):
        yield (
            batch.on_time(resolution.lateness_seconds)
            for batch in backlog.deliver(split, run_index)
        )


def _run_stream_step(
    spark: SparkSession, runs: Iterable[Run], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a streaming step to the valid ticks in all runs and return the output trades."""
    work_dir = scratch_dir(spark, "trades")
    for ticks in chain.from_iterable(runs):
        trades = step(ticks).select(*_TRADE)
        table = batch_table(spark, f"{work_dir}/trades", trades.schema)
        writer = build_update_writer(trades, table.write_batch)
        await_all(
            [
                start_query(
                    spark,
                    writer,
                    f"{work_dir}/checkpoint",
                    settings=DISABLE_NO_DATA_BATCHES,
                )
            ]
        )
    return table.read().drop("batch_id")


def _iter_serving_snapshots(
    spark: SparkSession, runs: Iterable[Run], resolution: Resolution
) -> Iterator[DataFrame]:
    """Run the bar query for one resolution, yielding the serving store contents after each run."""
    work_dir = scratch_dir(spark, "bars")
    stores = BarStores.under(spark, work_dir)
    sink = stores.sink(resolution)
    checkpoint_dir = f"{work_dir}/checkpoint"
    for run in runs:
        for ticks in run:
            bar_updates = live_bars.stream_bars(
                ticks, resolution, order_by=STORED_ARRIVAL_ORDER
            )
            await_all(
                [
                    live_bars.start_bar_query(
                        bar_updates,
                        sink,
                        checkpoint_dir,
                        settings=DISABLE_NO_DATA_BATCHES,
                    )
                ]
            )
        yield stores.serving.read()


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a backlog with no late data, keeping the first valid record per trade."""
    return _run_stream_step(
        spark, _runs(spark, data_dir, ONE_MINUTE), _dedupe_on_time_ticks
    )


def bound_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades across two runs with a one-minute watermark.

    The second run drops ticks a minute or more behind the first run's latest event time.
    """
    runs = _runs(spark, data_dir, ONE_MINUTE, RESTART_AT)
    return _run_stream_step(spark, runs, _dedupe_on_time_ticks)


def _dedupe_on_time_ticks(ticks: DataFrame) -> DataFrame:
    watermarked_ticks = dedupe.with_watermark(ticks.select(*_TRADE, "ingestion_time"))
    return dedupe.dedupe_stream(watermarked_ticks, order_by=STORED_ARRIVAL_ORDER)


def resolution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades included in five-minute bars when ticks arrive in two runs."""
    return _run_stream_step(
        spark,
        _runs(spark, data_dir, FIVE_MINUTES, RESTART_AT),
        lambda ticks: live_bars.resolution_stream(
            ticks, FIVE_MINUTES, order_by=STORED_ARRIVAL_ORDER
        ),
    )


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored ticks and return the 15-minute bars from the serving store."""
    (serving_bars,) = _iter_serving_snapshots(
        spark, _runs(spark, data_dir, FIFTEEN_MINUTES), FIFTEEN_MINUTES
    )
    return serving_bars


def resumable_bar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct 15-minute bar versions served at a mid-window stop and after resuming."""
    runs = _runs(spark, data_dir, FIFTEEN_MINUTES, RESTART_AT)
    before_restart, after_restart = map(
        cut_lineage, _iter_serving_snapshots(spark, runs, FIFTEEN_MINUTES)
    )
    return (
        before_restart.union(after_restart).select(*BAR_KEY, *BAR_MEASURES).distinct()
    )


def start_bar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute bars from the log at the live trigger interval until caught up."""
    work_dir = scratch_dir(spark, "bars")
    stores = BarStores.under(spark, work_dir)
    job = live_bars.BarJob(stores.sink, f"{work_dir}/checkpoints", [ONE_MINUTE])
    job.catch_up(stream_dataset(spark, data_dir, "tick_log"), at_cadence=True)
    return stores.serving.read()


def tick_log_to_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar job over the log at all three resolutions and return the serving bars."""
    work_dir = scratch_dir(spark, "bars")
    stores = BarStores.under(spark, work_dir)
    job = live_bars.BarJob(stores.sink, f"{work_dir}/checkpoints")
    job.catch_up(stream_dataset(spark, data_dir, "tick_log"))
    return stores.serving.read()


def live_bars_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Restart the bar job mid-window and return the five-minute serving bars."""
    work_dir = scratch_dir(spark, "bars")
    log = FileLog(spark, f"{work_dir}/log")
    stores = BarStores.under(spark, work_dir)
    job = live_bars.BarJob(stores.sink, f"{work_dir}/checkpoints", [FIVE_MINUTES])
    records = read_dataset(spark, data_dir, "tick_log")
    is_before_restart = col("appended_at") < as_utc(stop_at)
    for run_index, run_filter in enumerate((is_before_restart, ~is_before_restart)):
        log.publish(records.filter(run_filter), run_index)
        job.catch_up(log.stream())
    return stores.serving.read().select("product_id", "window_start_ts", *BAR_MEASURES)


def feed_to_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_NOW
) -> DataFrame:
    """Run the full pipeline: raw messages to tick log to stored bars to one-minute candles."""
    messages = stream_dataset(spark, data_dir, "feed_messages")
    products = read_dataset(spark, data_dir, "subscribed_products")
    candles = frames_to_candles(
        messages, products, scratch_dir(spark, "system"), as_of, [ONE_MINUTE]
    )
    return candles.drop("resolution")
