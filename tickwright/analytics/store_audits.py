"""Bar store audits: reconciliation, cross-resolution consistency, settling time and gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    struct,
    when,
)

from tickwright.analytics.selection import MINUTE_SERIES, minute_bars, slice_minutes
from tickwright.config import FIFTEEN_MINUTES, FIVE_MINUTES, ONE_MINUTE, Resolution
from tickwright.functions.times import (
    HOUR,
    as_utc,
    label_to_timestamp,
    minute_to_timestamp,
    seconds_between,
    utc_label,
    window_start,
)
from tickwright.operators.bars import (
    enclosing_windows,
    most_complete_versions,
    last_written_versions,
)
from tickwright.scaling.series import with_row_window, with_row_number
from tickwright.scaling.slices import SLICE, SeriesSpec
from tickwright.schemas import BAR_KEY, BAR_MEASURES


def reconcile_bar_stores(
    serving: DataFrame, history: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Find bars that differ between a serving snapshot and the history as of ``snapshot_time``.

    Served bars that predate the history are not reported as missing from it.
    """
    measures = struct(*BAR_MEASURES)
    history_at_snapshot = history.filter(col("emitted_at") <= as_utc(snapshot_time))
    versions = history_at_snapshot.select(
        *BAR_KEY, "batch_id", measures.alias("archived")
    )
    history_start = history.agg(F.min("emitted_at")).scalar()
    finding_sql = """
        CASE WHEN served IS NULL THEN 'missing_in_serving'
             WHEN archived IS NULL THEN 'missing_in_history'
             WHEN served.tick_count < archived.tick_count THEN 'serving_behind'
             WHEN served.tick_count > archived.tick_count THEN 'serving_ahead'
             WHEN served != archived THEN 'values_differ'
        END AS finding"""
    return (
        serving.select(*BAR_KEY, measures.alias("served"))
        .join(last_written_versions(versions), list(BAR_KEY), "full")
        .filter(
            isnotnull("archived")
            | (label_to_timestamp("window_start_ts") >= history_start)
        )
        .selectExpr(
            *BAR_KEY,
            finding_sql,
            "served.tick_count AS serving_ticks",
            "archived.tick_count AS history_ticks",
        )
        .filter("finding IS NOT NULL")
    )


def resolution_consistency(
    history: DataFrame,
    resolutions: Sequence[Resolution] = (FIVE_MINUTES, FIFTEEN_MINUTES),
) -> DataFrame:
    """Find coarse bars that do not match the rollup of their one-minute bars.

    Each resolution reads the ticks independently with its own allowed lateness, so they can drift.
    """
    final_bars = most_complete_versions(
        history.select(*BAR_KEY, "tick_count", "batch_id", "min_price", "max_price")
    )
    is_minute_bar = col("stored_as") == ONE_MINUTE.label

    def aggregate_where(condition: Column) -> Column:
        return struct(
            F.sum(when(condition, col("tick_count"))).alias("tick_count"),
            F.min(when(condition, col("min_price"))).alias("min_price"),
            F.max(when(condition, col("max_price"))).alias("max_price"),
        )

    finding_sql = """
        CASE WHEN coarse.tick_count IS NULL THEN 'no_coarse_bar'
             WHEN fine.tick_count IS NULL THEN 'no_minute_bars'
             WHEN coarse.tick_count != fine.tick_count THEN 'count_differs'
             WHEN coarse != fine THEN 'range_differs'
        END AS finding"""
    return (
        final_bars.withColumnRenamed("resolution", "stored_as")
        .withColumn("bar_start", label_to_timestamp("window_start_ts"))
        .select("*", enclosing_windows("bar_start", resolutions))
        .filter(is_minute_bar | (col("stored_as") == col("resolution")))
        .groupBy("resolution", "product_id", "start")
        .agg(
            aggregate_where(~is_minute_bar).alias("coarse"),
            aggregate_where(is_minute_bar).alias("fine"),
        )
        .withColumn("window_start_ts", utc_label("start"))
        .selectExpr(
            *BAR_KEY,
            finding_sql,
            "coarse.tick_count AS coarse_ticks",
            "fine.tick_count AS minute_ticks",
        )
        .filter("finding IS NOT NULL")
    )


def bar_settling_report(history: DataFrame) -> DataFrame:
    """Report bar write counts and settling times per resolution and hour.

    The ratio of ``version_count`` to ``bar_count`` is the write amplification from the publishing
    cadence, and ``retried_count`` counts duplicate rows left by retried batches. A bar settles
    when its last version is written; ``max_settle_seconds`` is the longest delay from window end
    to that write, which is how long a reader must wait before treating a bar as final.
    """
    settle_seconds = seconds_between(label_to_timestamp("window_end_ts"), "emitted_at")
    hour_start = window_start(label_to_timestamp("window_start_ts"), HOUR).alias(
        "hour_start"
    )
    return (
        history.groupBy(*BAR_KEY)
        .agg(
            count("*").alias("rows"),
            count_distinct("batch_id").alias("versions"),
            F.max(settle_seconds).alias("settle_seconds"),
        )
        .groupBy("resolution", hour_start)
        .agg(
            count("*").alias("bar_count"),
            F.sum("versions").alias("version_count"),
            F.sum(col("rows") - col("versions")).alias("retried_count"),
            count_if(col("settle_seconds") > 0).alias("changed_after_end_count"),
            F.max("settle_seconds").alias("max_settle_seconds"),
        )
    )


def bar_gaps(serving: DataFrame) -> DataFrame:
    """Find gaps in each product's one-minute bars and count the outage minutes in each gap.

    An outage is a minute in which no product has a bar. All other minutes get consecutive row
    numbers, so two subtractions give the outage count for a gap of any length.
    """
    product_minutes = slice_minutes(minute_bars(serving).select("product_id", "minute"))
    global_series = SeriesSpec((), ("minute",))
    active_minutes = with_row_number(
        product_minutes.select("minute", SLICE).distinct(), global_series, "serial"
    )
    with_gap_lengths = with_row_window(
        product_minutes.join(active_minutes.drop(SLICE), "minute"),
        MINUTE_SERIES,
        lambda window: {
            "missing_minutes": col("minute") - lag("minute").over(window) - 1,
            "active_minutes": col("serial") - lag("serial").over(window) - 1,
        },
        before=1,
    )
    return with_gap_lengths.filter("missing_minutes > 0").select(
        "product_id",
        minute_to_timestamp(expr("minute - missing_minutes")).alias("gap_start"),
        minute_to_timestamp("minute").alias("gap_end"),
        "missing_minutes",
        expr("missing_minutes - active_minutes AS outage_minutes"),
    )
