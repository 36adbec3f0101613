"""Transport health metrics for feed connections, feed messages and tick log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    map_entries,
    struct,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from tickwright.functions.json_text import (
    json_type,
    add_string_prefix,
    parse_prefixed_object,
    strip_string_prefix,
)
from tickwright.functions.times import seconds_between
from tickwright.operators.feed import (
    TICKER_FIELDS,
    feed_to_ticks,
    is_complete,
    route_feed_messages,
    tickers,
)
from tickwright.operators.wire import parse_ticks
from tickwright.scaling.series import with_row_window
from tickwright.scaling.slices import (
    SLICE,
    SeriesSpec,
    with_balanced_slices,
    with_fixed_slices,
)
from tickwright.schemas import SPARSE_PARTITION
from tickwright.session import BLOCK_ROWS, cut_lineage


def log_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets in each log partition.

    Records that ingest writes to a file-based log are excluded: their offsets skip every
    non-tick frame, so gaps are expected.
    """
    sequential_records = records.filter(col("log_partition") != SPARSE_PARTITION)
    offsets = sequential_records.select("log_partition", "log_offset", "appended_at")
    with_previous = with_row_window(
        with_fixed_slices(offsets, "log_offset", BLOCK_ROWS.get(records.sparkSession)),
        SeriesSpec(("log_partition",), ("log_offset",)),
        lambda window: {
            "offset_before": lag("log_offset").over(window),
            "before_at": lag("appended_at").over(window),
        },
        before=1,
    )
    return with_previous.filter("log_offset - offset_before > 1").selectExpr(
        "log_partition",
        "offset_before + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - offset_before - 1 AS missing_count",
        "before_at",
        "appended_at AS after_at",
    )


def log_key_audit(records: DataFrame) -> DataFrame:
    """Report each record key's volume and the keying errors that can break per-product ordering.

    Ordering is only guaranteed within a partition, so ``stray_count`` counts a key's records
    outside its most used partition. ``mismatch_count`` counts records whose product ID differs
    from the key. Missing keys and invalid UTF-8 keys are grouped under null.
    """
    key = try_validate_utf8(col("record_key").cast("string"))
    is_mismatch = isnotnull("product_id") & ~key.eqNullSafe(col("product_id"))
    return (
        parse_ticks(records)
        .groupBy(key.alias("record_key"), "log_partition")
        .agg(
            count("*").alias("records"),
            F.sum(zeroifnull(length("record_value"))).alias("bytes"),
            count_if(is_mismatch).alias("mismatches"),
        )
        .groupBy("record_key")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("value_bytes"),
            count("*").alias("partition_count"),
            (F.sum("records") - F.max("records")).alias("stray_count"),
            F.sum("mismatches").alias("mismatch_count"),
        )
    )


def subscription_coverage(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compare the tickers received for each product with the ingest job's subscriptions.

    ``status`` is ``unsubscribed`` if ingest ignores the product, ``silent`` if no tickers were
    received, ``incomplete`` if none of its tickers can be published, and ``flowing`` otherwise.
    """
    received = (
        feed_to_ticks(tickers(route_feed_messages(messages)))
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("ticker_count"),
            count_if(is_complete()).alias("complete_count"),
            F.max("received_at").alias("last_at"),
        )
    )
    subscribed = subscriptions.select(
        "product_id", lit(True).alias("is_subscribed")
    ).distinct()
    status = (
        when(isnull("is_subscribed"), "unsubscribed")
        .when(col("ticker_count") == 0, "silent")
        .when(col("complete_count") == 0, "incomplete")
        .otherwise("flowing")
    )
    return (
        received.join(subscribed, "product_id", "full")
        .fillna(0, ["ticker_count", "complete_count"])
        .select(
            "product_id",
            status.alias("status"),
            "ticker_count",
            "complete_count",
            "last_at",
        )
    )


def feed_connection_health(messages: DataFrame) -> DataFrame:
    """Report message counts, subscription confirmation, last error and longest gap per connection.

    Messages are pre-aggregated per slice; gaps between slices are derived from those aggregates.
    """
    series = SeriesSpec(("connection_id",), ("received_at", "message_id"))
    sliced = with_balanced_slices(messages, series)
    prev_received_at = lag("received_at").over(series.within_slice())
    error = when(col("route") == "error", struct(*series.order, "error_message"))
    slice_stats = (
        route_feed_messages(sliced)
        .withColumn("silence", seconds_between(prev_received_at, "received_at"))
        .groupBy("connection_id", SLICE)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("messages"),
            expr("count_if(route = 'ticker') AS tickers"),
            expr("count_if(route = 'error') AS errors"),
            expr("bool_or(route = 'subscriptions') AS is_confirmed"),
            F.max(error).alias("error"),
            F.max("silence").alias("silence"),
        )
    )
    slice_gap = seconds_between(lag("last_at").over(series.across_slices()), "first_at")
    return (
        slice_stats.withColumn("silence", greatest("silence", slice_gap))
        .groupBy("connection_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("message_count"),
            F.sum("tickers").alias("ticker_count"),
            F.sum("errors").alias("error_count"),
            bool_or("is_confirmed").alias("is_confirmed"),
            F.max("error")["error_message"].alias("last_error"),
            F.max("silence").alias("longest_silence_seconds"),
        )
    )


def feed_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile top-level ticker fields by JSON type, with frequency and first and last seen times.

    This exposes drift that the fixed schema hides by ignoring new fields and using defaults for
    fields whose type changed.
    """
    frames = messages.select(
        "received_at", parse_prefixed_object(col("payload")).alias("frame")
    )
    fields = transform(
        map_entries("frame"),
        lambda entry: struct(
            strip_string_prefix(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    profile = cut_lineage(
        frames.filter(
            col("frame")[add_string_prefix("type")] == add_string_prefix("ticker")
        )
        .select("received_at", inline(array_distinct(fields)))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    # Every ticker has a "type" field, so the highest field count is the total ticker count.
    ticker_count = profile.agg(F.max("message_count")).scalar()
    return profile.select(
        "field_name",
        "json_type",
        "message_count",
        (col("message_count") / ticker_count).alias("message_share"),
        "first_at",
        "last_at",
        col("field_name").isin("type", *TICKER_FIELDS).alias("is_known"),
    )
