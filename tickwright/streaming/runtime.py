"""Helpers for configuring, starting, awaiting and stopping streaming queries."""

from __future__ import annotations

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwright.session import is_local, session_settings, get_shuffle_partitions
from tickwright.sources.sinks import BatchSink

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_EXECUTION_PACKAGE = "org.apache.spark.sql.execution.streaming"
_POLL_SECONDS = 0.1
_QUERY_START_LOCK = threading.Lock()

# RocksDB lets state exceed memory, and changelog checkpointing uploads only each batch's changes.
# Row count tracking is disabled because that progress metric costs a read before every write.
_STATE_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_EXECUTION_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns shell processes for every rename.
_LOCAL_DISK_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_EXECUTION_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# For queries that aggregate the output of ``dedupe_stream``. Spark rejects chained aggregations
# in update mode because the first may re-emit a key, but ``dedupe_stream`` never does.
AGGREGATE_AFTER_DEDUPE = {
    f"{_STREAMING_CONF_PREFIX}.statefulOperator.checkCorrectness.enabled": "false"
}

# For queries that emit nothing when only the watermark advances. Expired state is then evicted by
# the next batch that has data, instead of by a separate no-data batch.
DISABLE_NO_DATA_BATCHES = {
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false"
}

# Name of the optional observed metric with the ``count`` of late rows a query filters out itself.
LATE_ROWS = "late_rows"

logger = logging.getLogger(__name__)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query that stores its progress and state in ``checkpoint_path``.

    With ``trigger_seconds`` it runs until stopped; otherwise it stops after the available data.
    A query captures its settings at startup, so the session's settings are restored afterwards.
    """
    defaults, overrides = dict(_STATE_DEFAULTS), dict(settings or {})
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        overrides["spark.sql.shuffle.partitions"] = str(
            min(get_shuffle_partitions(spark), cores)
        )
        if urlparse(checkpoint_path).scheme in ("", "file"):
            defaults |= _LOCAL_DISK_DEFAULTS

    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        )
    with _QUERY_START_LOCK:
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        with session_settings(spark, unset_defaults | overrides):
            return writer.option("checkpointLocation", checkpoint_path).start()


def build_update_writer(stream: DataFrame, sink: BatchSink) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new and updated rows to ``sink``."""
    return stream.writeStream.outputMode("update").foreachBatch(sink)


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name unique across queries and stable across retries. Only valid in a sink."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("only the sink of a running query can name its batch")
    return f"{query_id}-{batch_id}"


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    running, last_logged = list(queries), [-1] * len(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
            if logger.isEnabledFor(logging.INFO):
                last_logged = list(map(_log_batches, queries, last_logged))
    finally:
        stop_all(running)


def _log_batches(query: StreamingQuery, last_logged: int) -> int:
    """Log the batches completed since ``last_logged`` and return the last logged batch ID."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_logged:
        return last_logged
    for progress in query.recentProgress:
        if progress.batchId > last_logged and "addBatch" in progress.durationMs:
            last_logged = progress.batchId
            filtered_count = progress.observedMetrics.get(LATE_ROWS, {"count": 0})[
                "count"
            ]
            logger.info(
                "query %s, batch %d: %d rows read, %d dropped as late, %d ms",
                query.id,
                progress.batchId,
                progress.numInputRows,
                filtered_count
                + sum(op.numRowsDroppedByWatermark for op in progress.stateOperators),
                progress.batchDuration,
            )
    return last_logged


def await_next_batch(
    queries: Sequence[StreamingQuery], after_epoch_seconds: float
) -> None:
    """Wait until each active query completes a trigger that started at or after the given time."""

    def get_last_trigger_time(query: StreamingQuery) -> float:
        progress = query.lastProgress
        return (
            datetime.fromisoformat(progress.timestamp).timestamp()
            if progress
            else -math.inf
        )

    for query in queries:
        while get_last_trigger_time(
            query
        ) < after_epoch_seconds and not query.awaitTermination(_POLL_SECONDS):
            continue


def await_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait for active queries to process all available data, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_all(queries)


def stop_all(queries: Iterable[StreamingQuery], grace_seconds: float = 30) -> None:
    """Stop the queries, waiting up to ``grace_seconds`` in total for running batches to finish.

    Stopping interrupts any write in progress. The queries can resume from their checkpoints.
    """
    deadline = time.monotonic() + grace_seconds
    for query in queries:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that the query requires."""
        return {}

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = self.writer(stream)
        checkpoint_path = f"{self.folder}/checkpoint"
        return start_query(
            self.spark, writer, checkpoint_path, trigger_seconds, self.settings()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data from each stream sequentially and return the result."""
        for stream in streams:
            await_all([self.start(stream)])
        return self.result()
