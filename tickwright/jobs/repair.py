"""Repair one-minute serving bars by merging in ticks rejected only for high latency."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tickwright.config import DEFAULT_RULES, ONE_MINUTE, QualityRules
from tickwright.functions.numbers import is_finite_positive
from tickwright.operators.bars import bars, clean_and_dedupe_ticks, to_stored_bars
from tickwright.operators.scoring import score_and_filter_ticks, with_latency
from tickwright.schemas import (
    BAR,
    BAR_KEY,
    BAR_MEASURES,
    FIRST_REPAIR_BATCH,
    STRING,
    build_schema,
)
from tickwright.session import cached
from tickwright.sources.keyed_table import KeyedTable
from tickwright.sources.stores import (
    BarStores,
    append_bar_history,
    serving_table,
    upsert_bars,
)
from tickwright.sources.table import Table

_ORIGINAL_BAR = build_schema(BAR, merge_action=STRING)


def originals_table(spark: SparkSession, path: str) -> Table:
    """Return the table that holds a snapshot of each bar from before its first repair."""
    return replace(serving_table(spark, path).revisions, schema=_ORIGINAL_BAR)


def delayed_ticks(ticks: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return valid, deduplicated ticks that fail the quality filter only because of latency."""
    delayed = with_latency(clean_and_dedupe_ticks(ticks)).filter(
        col("latency_seconds") >= rules.latency_limit_seconds
    )
    return score_and_filter_ticks(
        delayed.withColumn("ingestion_time", col("event_time")), rules
    )


def merge_delayed_ticks(
    ticks: DataFrame,
    stores: BarStores,
    originals: Table,
    rules: QualityRules = DEFAULT_RULES,
) -> None:
    """Merge delayed ticks into their serving bars. Pass all raw ticks for the minutes to repair.

    Each bar is snapshotted in ``originals`` before its first repair and is always recomputed from
    that snapshot plus all its delayed ticks. Retrying after a failure or rerunning after more ticks
    arrive therefore never double-counts. Invalid stored bars are replaced.

    Repaired bars are appended to history first, as versions that take precedence over streaming
    versions, so they survive sync, compaction and restore.
    """
    join_keys, serving = list(BAR_KEY), stores.serving
    with cached(
        to_stored_bars(bars(delayed_ticks(ticks, rules), ONE_MINUTE))
    ) as delayed_bars:
        affected = serving.partitions_of(delayed_bars)
        unrepaired = delayed_bars.join(
            originals.read_partitions(affected), join_keys, "left_anti"
        )
        originals.append(
            _with_merge_action(unrepaired, serving.read_partitions(affected))
        )
        repaired = _merge_with_originals(
            delayed_bars, originals.read_partitions(affected)
        )
        batch_id = lit(FIRST_REPAIR_BATCH + time.time_ns() // 1000)
        versions = repaired.withColumns(
            {"batch_id": batch_id, "emitted_at": current_timestamp()}
        )
        append_bar_history(versions, stores.history)
        upsert_bars(repaired, serving)


def _merge_with_originals(delayed_bars: DataFrame, originals: DataFrame) -> DataFrame:
    """Merge each delayed-tick bar with its original snapshot, whose measures may all be null."""
    original_measures = originals.select(*BAR_KEY, struct(*BAR_MEASURES).alias("old"))
    tick_count = col("tick_count") + zeroifnull("old.tick_count")
    price_sum = expr("avg_price * tick_count + old.avg_price * old.tick_count")
    return delayed_bars.join(original_measures, list(BAR_KEY)).withColumns(
        {
            "avg_price": coalesce(price_sum / tick_count, "avg_price"),
            "min_price": least("min_price", "old.min_price"),
            "max_price": greatest("max_price", "old.max_price"),
            "tick_count": tick_count,
            "total_volume": col("total_volume") + zeroifnull("old.total_volume"),
        }
    )


def _with_merge_action(delayed_bars: DataFrame, serving_bars: DataFrame) -> DataFrame:
    """Return each delayed bar's ``merge_action`` and stored measures (null if absent or invalid)."""
    stored = serving_bars.select(*BAR_KEY, *BAR_MEASURES, lit(True).alias("is_stored"))
    is_valid = is_finite_positive("avg_price", "min_price", "max_price", "tick_count")
    action = (
        when(is_valid, "merged")
        .when(col("is_stored"), "replaced")
        .otherwise("inserted")
    )
    valid_measures = {name: when(is_valid, col(name)) for name in BAR_MEASURES}
    return (
        delayed_bars.drop(*BAR_MEASURES)
        .join(stored, list(BAR_KEY), "left")
        .withColumns(valid_measures | {"merge_action": action})
    )


def repaired_bars(serving: KeyedTable, originals: Table) -> DataFrame:
    """Return the serving bars that have been repaired, each with its ``merge_action``."""
    return (
        originals.read()
        .select(*BAR_KEY, "merge_action")
        .join(serving.read(), list(BAR_KEY))
    )
