"""Analytics on dashboard requests, their responses and viewer sessions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    make_date,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tickwright.functions.numbers import floor_div
from tickwright.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_minute,
    label_to_timestamp,
    label_to_minute,
    add_seconds,
    seconds_between,
    utc_label,
)
from tickwright.operators.dashboard import (
    CHART_KEY,
    LOOKBACK,
    is_drawable,
    price_direction,
)
from tickwright.scaling.asof import asof_join
from tickwright.scaling.groups import lookup
from tickwright.scaling.series import with_range_window, with_running_max
from tickwright.scaling.slices import (
    SeriesSpec,
    with_balanced_slices,
    with_fixed_slices,
)
from tickwright.schemas import BAR_KEY
from tickwright.session import SLICE_MINUTES, cut_lineage


def filter_requested_bars(
    bars: DataFrame, requests: DataFrame, lookback: timedelta
) -> DataFrame:
    """Keep the bars that start within their chart's requested time range, including the lookback.

    The overall date and label bounds are collected as literals to enable partition and file
    pruning. The remaining rows are joined on the chart key before any sort.
    """
    earliest = add_seconds(
        F.min("requested_at"), lit(-math.ceil(lookback.total_seconds()))
    )
    bounds = (
        utc_label(earliest).alias("first"),
        utc_label(F.max("requested_at")).alias("last"),
    )
    chart_bounds = requests.groupBy(
        col("symbol").alias("product_id"), "resolution"
    ).agg(*bounds)
    first, last = requests.agg(*bounds).first()
    first_day, last_day = (
        lit(label).cast("string").try_cast("date") for label in (first, last)
    )
    day = make_date("year", "month", "day")
    start = col("window_start_ts")
    pruned = bars.filter(day.between(first_day, last_day) & start.between(first, last))
    matched = lookup(pruned, chart_bounds, CHART_KEY)
    return matched.filter(start.between(col("first"), col("last"))).select(
        *bars.columns
    )


def answer_chart_requests(
    requests: DataFrame, serving: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the bar count, candle count and latest bar in each distinct request's lookback.

    Bars are minute-aligned, so all requests strictly inside the same minute get the same response.
    Time is therefore bucketed into two steps per minute: on the boundary and after it. Responses
    are computed once per chart and requested step, avoiding a range join of requests to bars.
    """
    minutes, remainder = divmod(lookback, timedelta(minutes=1))
    if remainder:
        raise ValueError("the lookback must be a whole number of minutes")
    is_inside_minute = unix_micros("requested_at") % (MINUTE * MICROS_PER_SECOND) != 0
    request_steps = requests.select(
        "request_id",
        col("symbol").alias("product_id"),
        "resolution",
        (2 * epoch_minute("requested_at") + is_inside_minute.cast("int")).alias("step"),
    )
    join_keys = [*CHART_KEY, "step"]
    bars = filter_requested_bars(serving, requests, lookback)
    responses = _aggregate_chart_responses(
        request_steps.select(*join_keys).distinct(), bars, 2 * minutes
    )
    return lookup(request_steps.distinct(), responses, join_keys, "left").selectExpr(
        "request_id",
        "coalesce(bar_count, 0) AS bar_count",
        "coalesce(candle_count, 0) AS candle_count",
        "newest.window_start_ts",
        "newest.avg_price AS price",
        "newest.max_price AS high_price",
        "newest.min_price AS low_price",
        "newest.tick_count",
    )


def _aggregate_chart_responses(
    request_keys: DataFrame, serving: DataFrame, lookback_steps: int
) -> DataFrame:
    """Compute counts and the ``newest`` bar for each chart and ``step`` with a bar in range."""
    bar_columns = (
        "window_start_ts",
        "avg_price",
        "max_price",
        "min_price",
        "tick_count",
    )
    bars = serving.select(
        *CHART_KEY,
        (2 * label_to_minute("window_start_ts")).alias("step"),
        is_drawable().alias("is_drawable"),
        struct(*bar_columns).alias("bar"),
    )

    def build_aggs(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rangeBetween(-lookback_steps, 0)
        return {
            "bar_count": count("bar").over(lookback_window),
            "candle_count": count_if("is_drawable").over(lookback_window),
            "newest": F.last("bar", ignorenulls=True).over(window),
        }

    timeline = bars.unionByName(request_keys, allowMissingColumns=True)
    slice_width = 2 * SLICE_MINUTES.get(serving.sparkSession)
    responses = with_range_window(
        timeline, CHART_KEY, "step", build_aggs, lookback_steps, slice_width
    )
    return responses.filter("bar IS NULL AND bar_count > 0").drop("bar", "is_drawable")


def replay_viewer_prices(
    requests: DataFrame, history: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Reconstruct the point-in-time price shown for each request, with its age and direction.

    A version is visible once it has been emitted and its window has started. A request shows the
    latest visible version of the latest visible window, if that window starts within the lookback.
    """
    renamed = requests.withColumnsRenamed(
        {"symbol": "product_id", "requested_at": "at"}
    )
    valid_requests = renamed.dropna(subset=CHART_KEY)
    history = filter_requested_bars(history, requests, lookback)
    start = label_to_timestamp("window_start_ts")
    versions = history.select(
        *CHART_KEY,
        greatest(start, "emitted_at").alias("at"),
        struct(start.alias("start"), "batch_id", "avg_price", "emitted_at").alias(
            "version"
        ),
    )
    event_times = valid_requests.select(*CHART_KEY, "at", "request_id").union(
        history.select(*CHART_KEY, "emitted_at", "batch_id")
    )
    displayed_prices = cut_lineage(
        asof_join(
            valid_requests.distinct(),
            versions,
            CHART_KEY,
            "at",
            "version",
            like=event_times,
        )
        .filter(seconds_between("version.start", "at") <= lookback.total_seconds())
        .select(
            *valid_requests.columns,
            utc_label("version.start").alias("window_start_ts"),
            col("version.avg_price").alias("price"),
            seconds_between("version.emitted_at", "at").alias("age_seconds"),
        )
    )
    series = SeriesSpec(("viewer_id", "product_id"), ("at", "request_id"))
    return price_direction(
        with_balanced_slices(displayed_prices, series), series
    ).select(
        "request_id", "viewer_id", "window_start_ts", "price", "age_seconds", "price_up"
    )


def viewer_sessions(requests: DataFrame, max_gap_seconds: int = 30) -> DataFrame:
    """Sessionize each viewer's requests, splitting on gaps longer than ``max_gap_seconds``.

    Requests are pre-aggregated into time buckets of that length, which cannot contain such a gap.
    ``session_window`` would instead sort all requests from one viewer, or a bot, in a single task.
    """
    slice_width = SLICE_MINUTES.get(requests.sparkSession)
    series = SeriesSpec(("viewer_id",), ("cell",))
    bucket = floor_div(unix_seconds("requested_at"), max_gap_seconds).alias("cell")
    buckets = requests.groupBy("viewer_id", bucket).agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        count_distinct("request_id").alias("requests"),
    )

    def compute_gap(window: WindowSpec) -> dict[str, Column]:
        return {"pause": seconds_between(lag("last_at").over(window), "first_at")}

    with_gaps = with_range_window(
        buckets, series.keys, "cell", compute_gap, 1, slice_width
    )
    session_start = when(
        isnull("pause") | (col("pause") > max_gap_seconds), col("first_at")
    )
    return (
        with_running_max(
            with_fixed_slices(with_gaps, "cell", slice_width),
            series,
            "started_at",
            session_start,
        )
        .groupBy("viewer_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"), F.sum("requests").alias("request_count")
        )
    )


def revision_price_direction(history: DataFrame) -> DataFrame:
    """Flag each distinct bar version as up or down from the previous version in its chart."""
    series = SeriesSpec(CHART_KEY, ("start", "tick_count", "batch_id"))
    versions = history.withColumn(
        "start", label_to_timestamp("window_start_ts")
    ).select(*BAR_KEY, *series.order, col("avg_price").alias("price"))
    sliced = with_balanced_slices(versions.distinct(), series, like=versions)
    return price_direction(sliced, series).drop("start", "tick_count")
