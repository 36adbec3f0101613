"""Approximate aggregations with known error, using sketches that stay small at any tick volume."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    ln,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import MapType

from tickwright.analytics.selection import (
    has_valid_quote,
    normalize_keyed_ticks,
    trades,
)
from tickwright.functions.times import DAY, HOUR, micros_between, utc_date, window_start
from tickwright.operators.scoring import with_spread_pct
from tickwright.scaling.series import rows_through_current
from tickwright.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE_KEY,
    build_schema,
)
from tickwright.sources.table import Table

SPREAD_SUMMARY = build_schema(
    product_id=STRING,
    hour_start=TIMESTAMP,
    ticks_by_spread=MapType(DOUBLE, LONG),
    trade_date=DATE,
)


def approx_latency_quantiles(
    ticks: DataFrame, ranks: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate latency percentiles in microseconds, per product and overall (null product)."""
    quantiles = [rank / 100 for rank in ranks]
    accuracy = math.ceil(1 / rank_error)
    latency = micros_between("event_time", "ingestion_time")
    latency_by_rank = map_from_arrays(lit(list(ranks)), "latencies")
    return (
        normalize_keyed_ticks(ticks)
        .rollup("product_id")
        .agg(
            count("*").alias("tick_count"),
            percentile_approx(latency, quantiles, accuracy).alias("latencies"),
        )
        .select(
            "*", explode(latency_by_rank).alias("percentile_rank", "latency_micros")
        )
        .select("product_id", "percentile_rank", "tick_count", "latency_micros")
    )


def spread_summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores ``hourly_spread_summaries``, partitioned by date."""
    return Table(spark, path, SPREAD_SUMMARY, ("trade_date",))


def hourly_spread_summaries(
    ticks: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Build a spread histogram per product and hour, mergeable by summing bucket counts.

    Spreads are rounded to log-scale buckets, so each changes by at most ``relative_error`` and
    histogram size grows with the logarithm of their range, not the tick count. Zero maps to zero.
    """
    log_step = 2 * math.log1p(relative_error)
    bucket = coalesce(exp(rint(ln("spread_pct") / log_step) * log_step), lit(0.0))
    return (
        with_spread_pct(trades(ticks).filter(has_valid_quote()))
        .groupBy(
            "product_id",
            window_start("event_time", HOUR).alias("hour_start"),
            bucket.alias("spread"),
        )
        .count()
        .groupBy("product_id", "hour_start")
        .agg(
            map_from_entries(collect_list(struct("spread", "count"))).alias(
                "ticks_by_spread"
            )
        )
        .withColumn("trade_date", utc_date("hour_start"))
    )


def daily_spread_percentiles(
    summaries: DataFrame, ranks: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute spread percentiles per product and day by merging the hourly histograms."""
    histogram = (
        summaries.select(
            "product_id",
            "trade_date",
            explode("ticks_by_spread").alias("spread", "ticks"),
        )
        .groupBy("product_id", "trade_date", "spread")
        .agg(F.sum("ticks").alias("ticks"))
    )
    day_window = Window.partitionBy("product_id", "trade_date")
    counts = {
        "reached": F.sum("ticks").over(
            rows_through_current(day_window.orderBy("spread"))
        ),
        "total": F.sum("ticks").over(day_window),
    }
    percentiles = (
        expr(
            f"min(spread) FILTER (WHERE reached * 100 >= total * {rank}) AS p{rank}_spread_pct"
        )
        for rank in ranks
    )
    return (
        histogram.withColumns(counts)
        .groupBy("product_id", "trade_date")
        .agg(F.sum("ticks").alias("tick_count"), *percentiles)
    )


def approx_distinct_ticks(ticks: DataFrame, precision_bits: int = 17) -> DataFrame:
    """Estimate distinct trade counts per ingestion hour, per ingestion day and overall.

    One HyperLogLog sketch is built per hour, then merged for the coarser grains. At 17 bits the
    standard error is 0.3%.
    """
    hourly_sketches = (
        trades(ticks)
        .groupBy(window_start("ingestion_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("ticks"),
            hll_sketch_agg(xxhash64(*TRADE_KEY), precision_bits).alias("sketch"),
        )
    )
    period_starts = array("hour_start", window_start("hour_start", DAY), lit(None))
    start_by_grain = map_from_arrays(lit(["hour", "day", "all"]), period_starts)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        hourly_sketches.select(
            "*", explode(start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            least(estimate, F.sum("ticks")).alias("unique_estimate"),
        )
    )


def frequent_price_levels(ticks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (product, 1% price bucket) pairs with at least ``min_share`` of all trades.

    Each product trades in few buckets, so partial aggregation shrinks the data before the
    shuffle and exact counts cost no more than a sketch would.
    """
    level_counts = (
        trades(ticks)
        .groupBy("product_id", expr("int(floor(100 * ln(price))) AS price_level"))
        .agg(count("*").alias("tick_estimate"))
    )
    total = level_counts.agg(F.sum("tick_estimate")).scalar()
    return level_counts.filter(col("tick_estimate") / total >= min_share)
