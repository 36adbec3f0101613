"""Maintenance jobs for the bar stores: sync, compaction and point-in-time restore."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_date

from tickwright.functions.times import as_utc
from tickwright.operators.bars import most_complete_versions, last_written_versions
from tickwright.sources.keyed_table import KeyedTable
from tickwright.sources.stores import block_end, upsert_bars
from tickwright.sources.table import Table


def upsert_versions(versions: DataFrame, serving: KeyedTable) -> None:
    """Upsert the last written version of each bar into the serving store.

    Upserts are last-write-wins, so a single upsert is equivalent to replaying every batch in order.
    """
    upsert_bars(last_written_versions(versions), serving)


def compact_history(history: Table, before: date | None = None) -> None:
    """Compact history into fewer files, keeping only the final version of each bar.

    If a bar job is running, set ``before`` to exclude the dates it is still appending to.
    """
    versions = history.read()
    if before is not None:
        versions = versions.filter(make_date("year", "month", "day") < before)
    history.replace_partitions(most_complete_versions(versions))


def compact_serving(serving: KeyedTable, until: datetime) -> None:
    """Compact blocks ending at or before ``until`` into fewer files, with one row per bar.

    If a bar job is running, ``until`` must lag it by more than its maximum allowed lateness.
    """
    serving.compact(block_end() <= as_utc(until))


def restore_serving(versions: DataFrame, serving: KeyedTable, as_of: datetime) -> None:
    """Restore the serving state at ``as_of`` from bar versions into a new serving store."""
    emitted = versions.filter(col("emitted_at") <= as_utc(as_of))
    upsert_versions(emitted, serving)
