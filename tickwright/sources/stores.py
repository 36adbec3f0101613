"""Bar storage: a serving table with each bar's latest version and a history of all versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from tickwright.config import Resolution
from tickwright.functions.times import DAY, label_to_timestamp
from tickwright.operators.bars import filter_resolution
from tickwright.schemas import (
    BAR,
    BAR_PARTITION_COLUMNS,
    BAR_VERSION,
    LONG,
    build_schema,
)
from tickwright.sources.keyed_table import REVISION, KeyedTable
from tickwright.sources.sinks import SEARCH_SOURCE, BatchSink, fan_out
from tickwright.sources.table import Table

# Number of consecutive windows within a date that share a serving table partition.
BLOCK_WINDOWS = 120

_FILE_SORT_ORDER = ("product_id", "window_start_ts")


def bar_table(spark: SparkSession, path: str, file_format: str = "parquet") -> Table:
    """Return a table of final bars, partitioned by resolution and date and overwritten by date."""
    return Table(spark, path, BAR, BAR_PARTITION_COLUMNS, file_format, _FILE_SORT_ORDER)


def serving_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> KeyedTable:
    """Return a table with one row per bar that supports frequent upserts and concurrent reads.

    Each date is partitioned into blocks of ``BLOCK_WINDOWS`` windows, so earlier blocks can be
    compacted while a live job is still writing the latest.
    """
    derived = {"block": floor(pmod(_window_start(), DAY) / _block_seconds())}
    schema = build_schema(BAR, **{REVISION: LONG})
    partition_by = (*BAR_PARTITION_COLUMNS, "block")
    revisions = Table(
        spark, path, schema, partition_by, file_format, _FILE_SORT_ORDER, derived
    )
    return KeyedTable(revisions, (*BAR_PARTITION_COLUMNS, *_FILE_SORT_ORDER))


def block_end() -> Column:
    """Return the end time of the last window in a bar's serving block."""
    block_start = _window_start() - pmod(pmod(_window_start(), DAY), _block_seconds())
    next_midnight = _window_start() - pmod(_window_start(), DAY) + DAY
    return timestamp_seconds(least(block_start + _block_seconds(), next_midnight))


def _window_start() -> Column:
    return unix_seconds(label_to_timestamp("window_start_ts"))


def _block_seconds() -> Column:
    return (
        unix_seconds(label_to_timestamp("window_end_ts")) - _window_start()
    ) * BLOCK_WINDOWS


def history_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> Table:
    """Return a table of bar versions, partitioned by resolution and date.

    Versions are cumulative, so summing them double-counts ticks.
    """
    return Table(
        spark, path, BAR_VERSION, BAR_PARTITION_COLUMNS, file_format, _FILE_SORT_ORDER
    )


def upsert_bars(
    bars: DataFrame, serving: KeyedTable, resolution: str | None = None
) -> None:
    """Upsert bars into the serving table by resolution and ``doc_id``.

    If there may be concurrent writers, pass the ``resolution`` shared by all the bars.
    """
    serving.upsert(bars, **_resolution_partition(resolution))


def append_bar_history(
    versions: DataFrame, history: Table, resolution: str | None = None
) -> None:
    """Append bar versions. Pass their shared ``resolution`` if there may be concurrent writers."""
    history.append(versions, **_resolution_partition(resolution))


def _resolution_partition(resolution: str | None) -> dict[str, str]:
    return {} if resolution is None else {"resolution": resolution}


def read_bars(table: Table | KeyedTable, resolution: str | None = None) -> DataFrame:
    """Read bars from a table, pruning to the ``resolution`` partition if one is given."""
    return (
        table.read()
        if resolution is None
        else filter_resolution(table.read(), resolution)
    )


def read_indexed_bars(
    spark: SparkSession,
    nodes: str,
    index: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read bars written by ``search_index_sink`` from an Elasticsearch index or index pattern."""
    # Elasticsearch maps window labels as dates. Disable rich dates to read the original strings.
    es_options = {"es.nodes": nodes, "es.mapping.date.rich": "false", **(options or {})}
    indexed = spark.read.format(SEARCH_SOURCE).options(**es_options).load(index)
    return indexed.select(*(col(field.name).cast(field.dataType) for field in BAR))


def serving_sink(
    serving: KeyedTable, resolution: Resolution | None = None
) -> BatchSink:
    """Return an idempotent sink that upserts each micro-batch of changed bars."""

    def upsert_batch(bars: DataFrame, batch_id: int) -> None:
        upsert_bars(bars, serving, resolution and resolution.label)

    return upsert_batch


def history_sink(history: Table, resolution: Resolution) -> BatchSink:
    """Return a sink that appends one resolution's changed bars as new versions.

    A retried batch writes duplicate rows with the same ``batch_id``, which readers deduplicate.
    """

    def append_batch(bars: DataFrame, batch_id: int) -> None:
        metadata = {
            "batch_id": lit(batch_id).cast("long"),
            "emitted_at": current_timestamp(),
        }
        append_bar_history(bars.withColumns(metadata), history, resolution.label)

    return append_batch


@dataclass(frozen=True)
class BarStores:
    """The serving and history tables maintained by a bar job."""

    serving: KeyedTable
    history: Table

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, history_format: str = "parquet"
    ) -> BarStores:
        """Return both tables, located in subdirectories of ``base_dir``."""
        return cls(
            serving_table(spark, f"{base_dir}/serving"),
            history_table(spark, f"{base_dir}/history", history_format),
        )

    def sink(self, resolution: Resolution) -> BatchSink:
        """Return a sink that writes one resolution's changed bars to serving, then to history."""
        upsert_sink = serving_sink(self.serving, resolution)
        return fan_out(upsert_sink, history_sink(self.history, resolution))
