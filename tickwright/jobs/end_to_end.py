"""End-to-end pipeline: ingest raw frames into a tick log, store bars and build chart candles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickwright.config import DEFAULT_RULES, RESOLUTIONS, QualityRules, Resolution
from tickwright.operators.dashboard import candles_view
from tickwright.operators.feed import Products
from tickwright.sources.log import FileLog
from tickwright.sources.stores import BarStores
from tickwright.streaming.ingest import FeedIngestJob
from tickwright.streaming.live_bars import BarJob


def frames_to_candles(
    frames: DataFrame,
    products: Products,
    base_dir: str,
    as_of: datetime,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    rules: QualityRules = DEFAULT_RULES,
    history_format: str = "parquet",
) -> DataFrame:
    """Ingest all available frames from the stream, update the bars and return the candles view.

    The log, both stores and all checkpoints live under ``base_dir``, so later calls with the same
    directory are incremental and process only newly arrived frames.
    """
    spark = frames.sparkSession
    log = FileLog(spark, f"{base_dir}/log")
    stores = BarStores.under(spark, base_dir, history_format)
    FeedIngestJob(spark, f"{base_dir}/ingest", products, log).drain(frames)
    BarJob(stores.sink, f"{base_dir}/checkpoints", resolutions, rules).catch_up(
        log.stream()
    )
    return candles_view(stores.serving.read(), as_of)
