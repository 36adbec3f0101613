"""Batch jobs that build bar tables from stored ticks, in full or for a date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_date

from tickwright.config import DEFAULT_RULES, RESOLUTIONS, QualityRules, Resolution
from tickwright.functions.times import label_to_timestamp
from tickwright.operators.bars import ticks_to_bars
from tickwright.session import cached
from tickwright.sources.table import Table

# Sentinel ``batch_id`` for history rows written by a backfill rather than a stream.
BACKFILL_BATCH = -1


def build_bar_tables(
    ticks: DataFrame,
    target: Table,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    rules: QualityRules = DEFAULT_RULES,
) -> None:
    """Aggregate raw ticks into bars and overwrite the partitions for the dates they cover."""
    target.replace_partitions(ticks_to_bars(ticks, resolutions, rules))


def backfill_history(
    ticks: DataFrame,
    history: Table,
    start_date: date,
    end_date: date,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    rules: QualityRules = DEFAULT_RULES,
) -> None:
    """Rebuild bar history for the UTC dates from ``start_date`` to ``end_date``, inclusive.

    Existing rows for those dates are removed even if the ticks produce no replacement bars.
    ``emitted_at`` is set to each bar's window end, which makes the backfill idempotent.
    """
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    start = datetime.combine(start_date, time(), timezone.utc)
    end = datetime.combine(end_date + timedelta(days=1), time(), timezone.utc)
    ticks_in_range = ticks.filter(
        (col("event_time") >= start) & (col("event_time") < end)
    )
    versions = ticks_to_bars(ticks_in_range, resolutions, rules).withColumns(
        {
            "batch_id": lit(BACKFILL_BATCH).cast("long"),
            "emitted_at": label_to_timestamp("window_end_ts"),
        }
    )
    existing = history.read().filter(
        make_date("year", "month", "day").between(start_date, end_date)
        & col("resolution").isin([resolution.label for resolution in resolutions])
    )
    with cached(versions):
        old_parts = history.partitions_of(existing)
        new_parts = history.partitions_of(versions)
        history.replace_partitions(versions)
        for partition in old_parts:
            if partition not in new_parts:
                history.replace_partition(versions.limit(0), **partition)
