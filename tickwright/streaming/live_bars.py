"""Bar job that aggregates a tick log into continuously updated bars at multiple resolutions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwright.config import DEFAULT_RULES, RESOLUTIONS, QualityRules, Resolution
from tickwright.operators.bars import BAR_INPUTS, bars, to_stored_bars
from tickwright.operators.cleaning import clean_ticks
from tickwright.operators.scoring import score_and_filter_ticks
from tickwright.operators.wire import parse_ticks, stamp_ingestion
from tickwright.schemas import LOG_ARRIVAL_ORDER
from tickwright.sources.files import exists
from tickwright.sources.log import FileLog, TickLog
from tickwright.sources.sinks import BatchSink
from tickwright.streaming.backlog import Backlog, Delivery
from tickwright.streaming.dedupe import with_watermark, dedupe_stream
from tickwright.streaming.runtime import (
    AGGREGATE_AFTER_DEDUPE,
    DISABLE_NO_DATA_BATCHES,
    await_all,
    await_caught_up,
    start_query,
    stop_all,
    build_update_writer,
)


def valid_log_ticks(records: DataFrame, clock: str | None = "appended_at") -> DataFrame:
    """Parse log records and return the valid ticks.

    Ingestion time comes from the ``clock`` column, or from the wall clock if ``clock`` is None.
    """
    return clean_ticks(stamp_ingestion(parse_ticks(records), clock))


def resolution_stream(
    ticks: DataFrame,
    resolution: Resolution,
    rules: QualityRules = DEFAULT_RULES,
    order_by: Sequence[str] = LOG_ARRIVAL_ORDER,
) -> DataFrame:
    """Watermark, deduplicate and quality-filter valid ticks for one resolution.

    A query can have only one watermark, so it is set before deduplication. A valid tick
    therefore advances it even if the quality filter later rejects that tick.
    """
    projected = ticks.select(*dict.fromkeys((*BAR_INPUTS, *order_by)))
    watermarked = with_watermark(projected, resolution.lateness_seconds)
    return score_and_filter_ticks(dedupe_stream(watermarked, order_by=order_by), rules)


def stream_bars(
    ticks: DataFrame,
    resolution: Resolution,
    rules: QualityRules = DEFAULT_RULES,
    order_by: Sequence[str] = LOG_ARRIVAL_ORDER,
) -> DataFrame:
    """Aggregate valid ticks into bars in the storage schema.

    Each micro-batch emits the bars that changed, with their cumulative values.
    """
    return to_stored_bars(
        bars(resolution_stream(ticks, resolution, rules, order_by), resolution)
    )


def start_bar_query(
    changed_bars: DataFrame,
    sink: BatchSink,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that writes the output of ``stream_bars`` to a sink.

    Offsets, deduplication state and open bars are restored from the checkpoint on restart.
    """
    spark = changed_bars.sparkSession
    writer = build_update_writer(changed_bars, sink)
    settings = AGGREGATE_AFTER_DEDUPE | (settings or {})
    return start_query(spark, writer, checkpoint_dir, trigger_seconds, settings)


@dataclass(frozen=True)
class BarJob:
    """Runs one query per resolution, each with its own watermark, trigger, checkpoint and sink."""

    sink_for: Callable[[Resolution], BatchSink]
    checkpoint_dir: str
    resolutions: Sequence[Resolution] = RESOLUTIONS
    rules: QualityRules = DEFAULT_RULES

    def start(self, ticks: DataFrame | Delivery, live: bool) -> list[StreamingQuery]:
        """Start a query over valid ticks for each resolution.

        With ``live``, queries run at their trigger intervals. Otherwise they stop once caught up.
        """
        queries = []
        is_backlog = isinstance(ticks, Delivery)
        try:
            for resolution in self.resolutions:
                input_ticks = (
                    ticks.on_time(resolution.lateness_seconds) if is_backlog else ticks
                )
                query = start_bar_query(
                    stream_bars(input_ticks, resolution, self.rules),
                    self.sink_for(resolution),
                    f"{self.checkpoint_dir}/{resolution.label}",
                    resolution.trigger_seconds if live else None,
                    DISABLE_NO_DATA_BATCHES if is_backlog else None,
                )
                queries.append(query)
        except BaseException:
            stop_all(queries)
            raise
        return queries

    def catch_up(self, records: DataFrame, at_cadence: bool = False) -> None:
        """Process the backlog of unread records, measuring latency by log append time.

        Records are parsed once and produce the same bars regardless of batching or read order.
        Ticks count as late only relative to those from an earlier call. ``at_cadence`` throttles
        writes to the live trigger intervals, which limits the load on a store that is in use.
        """
        ticks = valid_log_ticks(records).select(
            *dict.fromkeys((*BAR_INPUTS, *LOG_ARRIVAL_ORDER))
        )
        await_queries = await_caught_up if at_cadence else await_all
        for delivery in Backlog(records.sparkSession, self._backlog_dir).take_in(ticks):
            await_queries(self.start(delivery, live=at_cadence))

    def follow(self, log: TickLog) -> list[StreamingQuery]:
        """Run live from the log's latest offsets, measuring latency by the wall clock."""
        if not isinstance(log, FileLog) and exists(log.spark, self._backlog_dir):
            raise ValueError(
                "checkpoints that have read a backlog's files cannot follow a topic"
            )
        return self.start(
            valid_log_ticks(log.tail(self.checkpoint_dir), clock=None), live=True
        )

    @property
    def _backlog_dir(self) -> str:
        return f"{self.checkpoint_dir}/backlog"
