"""Time bar aggregation, rollups and version selection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    day,
    inline,
    lit,
    month,
    struct,
    timestamp_seconds,
    unix_seconds,
    year,
)

from tickwright.config import (
    DEFAULT_RULES,
    LONG_RESOLUTIONS,
    ONE_MINUTE,
    RESOLUTIONS,
    QualityRules,
    Resolution,
)
from tickwright.functions import ColumnOrName
from tickwright.functions.numbers import finite_or_null, is_finite_positive
from tickwright.functions.times import (
    label_to_timestamp,
    utc_date,
    utc_label,
    window_start,
)
from tickwright.operators.cleaning import clean_ticks, dedupe_ticks
from tickwright.operators.scoring import score_and_filter_ticks
from tickwright.scaling.groups import last_by
from tickwright.schemas import (
    BAR,
    BAR_KEY,
    BAR_MEASURES,
    FIRST_REPAIR_BATCH,
    STORED_ARRIVAL_ORDER,
    TRADE_KEY,
)

# Columns needed for quality checks and aggregation. Pruning the rest reduces shuffle and state size.
BAR_INPUTS = (*TRADE_KEY, "bid", "ask", "volume_24h", "ingestion_time")


def price_measures() -> list[Column]:
    """Return aggregate expressions for the average, minimum and maximum price and tick count."""
    agg_funcs = {
        "avg_price": avg,
        "min_price": F.min,
        "max_price": F.max,
        "tick_count": count,
    }
    return [agg_func("price").alias(name) for name, agg_func in agg_funcs.items()]


def bars(ticks: DataFrame, resolution: Resolution = ONE_MINUTE) -> DataFrame:
    """Aggregate batch or streaming ticks into one bar per product and epoch-aligned ``window``.

    Empty windows produce no rows. ``total_volume`` sums the exchange's cumulative daily volume
    across ticks. For the volume traded in the window, use ``analytics.candles.traded_volume_bars``.
    """
    window = F.window("event_time", f"{resolution.seconds} seconds")
    return (
        ticks.groupBy("product_id", window)
        .agg(*price_measures(), F.sum("volume_24h").alias("total_volume"))
        .withColumn("resolution", lit(resolution.label))
    )


def enclosing_windows(
    timestamp: ColumnOrName, resolutions: Sequence[Resolution]
) -> Column:
    """Explode a timestamp into the ``resolution``, ``start`` and ``end`` of each enclosing window."""
    windows = []
    for resolution in resolutions:
        start = window_start(timestamp, resolution.seconds)
        end = timestamp_seconds(unix_seconds(start) + resolution.seconds)
        label = lit(resolution.label)
        windows.append(
            struct(label.alias("resolution"), start.alias("start"), end.alias("end"))
        )
    return inline(array(*windows))


def _merge_partial_bars(
    partial_bars: DataFrame, resolutions: Sequence[Resolution]
) -> DataFrame:
    """Roll up partial bars, which must have ``part_start`` and ``price_sum``, to each resolution."""
    return (
        partial_bars.select("*", enclosing_windows("part_start", resolutions))
        .groupBy("resolution", "product_id", "start", "end")
        .agg(
            (F.sum("price_sum") / F.sum("tick_count")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("total_volume").alias("total_volume"),
            count("*").alias("part_count"),
        )
        .withColumn("window", struct("start", "end"))
        .drop("start", "end")
    )


def multi_resolution_bars(
    ticks: DataFrame, resolutions: Sequence[Resolution] = RESOLUTIONS
) -> DataFrame:
    """Compute ``bars`` at multiple resolutions in a single pass over a batch of ticks.

    Ticks are pre-aggregated into windows sized to the greatest common divisor of the resolutions,
    so only the partial bars are exploded and shuffled again.
    """
    base_seconds = math.gcd(*(resolution.seconds for resolution in resolutions))
    partial_bars = ticks.groupBy(
        "product_id", window_start("event_time", base_seconds).alias("part_start")
    ).agg(
        *price_measures(),
        F.sum("price").alias("price_sum"),
        F.sum("volume_24h").alias("total_volume"),
    )
    return _merge_partial_bars(partial_bars, resolutions).drop("part_count")


def with_date_partitions(windowed_bars: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` partition columns from ``window.start`` in UTC."""
    date = utc_date("window.start")
    return windowed_bars.withColumns(
        {"year": year(date), "month": month(date), "day": day(date)}
    )


def with_window_labels(windowed_bars: DataFrame) -> DataFrame:
    """Replace ``window`` with the UTC labels ``window_start_ts`` and ``window_end_ts``."""
    labels = {
        f"window_{bound}_ts": utc_label(f"window.{bound}") for bound in ("start", "end")
    }
    return windowed_bars.withColumns(labels).drop("window")


def with_doc_id(labeled_bars: DataFrame) -> DataFrame:
    """Add ``doc_id``, which uniquely identifies a bar within its resolution."""
    return labeled_bars.withColumn(
        "doc_id", concat_ws("_", "product_id", "window_start_ts")
    )


def to_stored_bars(windowed_bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert bars with a ``window`` column to the storage schema, keeping ``extra_columns``."""
    stored_bars = with_doc_id(with_window_labels(with_date_partitions(windowed_bars)))
    return stored_bars.select(*BAR.names, *extra_columns)


def clean_and_dedupe_ticks(
    ticks: DataFrame, order_by: Sequence[str] = STORED_ARRIVAL_ORDER
) -> DataFrame:
    """Prepare a batch of raw ticks for the quality gate, keeping the first valid record per trade."""
    required_columns = dict.fromkeys((*BAR_INPUTS, *order_by))
    return dedupe_ticks(clean_ticks(ticks).select(*required_columns), order_by=order_by)


def ticks_to_bars(
    ticks: DataFrame,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate, deduplicate, quality-filter and aggregate a batch of raw ticks into storable bars.

    Deduplication runs before the quality gate, so a trade is dropped if its first record fails,
    even when a later duplicate would pass.
    """
    accepted_ticks = score_and_filter_ticks(clean_and_dedupe_ticks(ticks), rules)
    return to_stored_bars(multi_resolution_bars(accepted_ticks, resolutions))


def filter_resolution(
    stored_bars: DataFrame, label: str = ONE_MINUTE.label
) -> DataFrame:
    """Filter stored bars to a single resolution."""
    return stored_bars.filter(col("resolution") == label)


def rollup_minute_bars(
    stored_bars: DataFrame, resolutions: Sequence[Resolution] = LONG_RESOLUTIONS
) -> DataFrame:
    """Roll up valid one-minute bars to coarser resolutions, weighting averages by tick count."""
    valid_bars = filter_resolution(stored_bars).filter(
        is_finite_positive("avg_price", "min_price", "max_price", "tick_count")
    )
    partial_bars = valid_bars.select(
        "product_id",
        label_to_timestamp("window_start_ts").alias("part_start"),
        (col("avg_price") * col("tick_count")).alias("price_sum"),
        "min_price",
        "max_price",
        "tick_count",
        finite_or_null("total_volume").alias("total_volume"),
    )
    return with_window_labels(_merge_partial_bars(partial_bars, resolutions)).select(
        *BAR_KEY, *BAR_MEASURES, col("part_count").alias("minute_count")
    )


def most_complete_versions(history: DataFrame) -> DataFrame:
    """Select one version per bar, preferring repaired, then highest tick count, then latest batch."""
    flagged_history = history.withColumn(
        "_is_repaired", col("batch_id") >= FIRST_REPAIR_BATCH
    )
    return last_by(
        flagged_history, BAR_KEY, ("_is_repaired", "tick_count", "batch_id")
    ).drop("_is_repaired")


def last_written_versions(history: DataFrame) -> DataFrame:
    """Select the latest version of each bar, equivalent to upserting the batches in order."""
    return last_by(history, BAR_KEY, ("batch_id",))
