"""Process a backlog of ticks with bounded state and no data loss.

In log order, a backlog must be read as a single batch, or one batch advances the watermark and
causes ticks in the next to be dropped. This module stages the backlog once, sorted by event time.
Event time then increases across batches of any size, so no tick is late, the first occurrence of
a trade precedes its duplicates, and state is evicted incrementally. All of the job's queries read
the same column-pruned copy.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, unix_micros

from tickwright.functions.times import MICROS_PER_SECOND
from tickwright.schemas import LOG_ARRIVAL_ORDER, TRADE_KEY, build_schema
from tickwright.sources import files
from tickwright.sources.replay import stream_in_order, write_in_order
from tickwright.sources.table import batch_table
from tickwright.streaming.runtime import (
    LATE_ROWS,
    await_all,
    start_query,
    build_update_writer,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A ``stream`` of ticks from one backlog run.

    ``frontier`` is the maximum event time of all earlier runs, in epoch microseconds.
    """

    stream: DataFrame
    frontier: int | None

    def on_time(self, lateness_seconds: int) -> DataFrame:
        """Drop and count ticks that are ``lateness_seconds`` or more behind ``frontier``.

        A watermark would do the same, but only with millisecond precision.
        """
        if self.frontier is None:
            return self.stream
        is_late = (
            unix_micros("event_time")
            <= self.frontier - lateness_seconds * MICROS_PER_SECOND
        )
        return self.stream.observe(LATE_ROWS, count_if(is_late).alias("count")).filter(
            ~is_late
        )


@dataclass(frozen=True)
class Backlog:
    """Stages a job's runs under ``folder``. A run holds all ticks received since the previous one.

    Process each delivery to completion before requesting the next. An interrupted run is
    redelivered, and each query uses its own checkpoint to skip data it has already processed.
    """

    spark: SparkSession
    folder: str
    arrival_order: Sequence[str] = LOG_ARRIVAL_ORDER

    def take_in(self, ticks: DataFrame) -> Iterator[Delivery]:
        """Stage and replay new ticks from a stream of valid ticks, however batched or ordered."""
        landing_table = batch_table(self.spark, f"{self.folder}/landed", ticks.schema)
        writer = build_update_writer(ticks, landing_table.write_batch)
        await_all([start_query(self.spark, writer, f"{self.folder}/checkpoint")])

        # A run's ID is the ID of its last batch in the landing table.
        last_completed, _ = self._last_done()
        candidates = {
            max(self._numbers_in(subdir), default=last_completed)
            for subdir in ("sorted", "landed")
        }
        for run_id in sorted(
            candidate for candidate in candidates if candidate > last_completed
        ):
            partitions = (
                {"batch_id": batch_id}
                for batch_id in range(last_completed + 1, run_id + 1)
            )
            yield from self.deliver(
                landing_table.read_partitions(partitions).drop("batch_id"), run_id
            )
            last_completed = run_id

    def deliver(self, ticks: DataFrame, run_id: int) -> Iterator[Delivery]:
        """Replay a static DataFrame of valid ticks as ``run_id``, which must be the next run."""
        sorted_dir = self._sorted(run_id)
        max_event_time = self._frontier()
        if not files.exists(self.spark, f"{sorted_dir}/_SUCCESS"):
            write_in_order(ticks, (*TRADE_KEY, *self.arrival_order), sorted_dir)
        for stream in stream_in_order(
            self.spark, sorted_dir, build_schema(ticks.schema)
        ):
            yield Delivery(stream, max_event_time)
        # The completion marker stores its data in the file name, so the write is atomic.
        files.write_bytes(
            self.spark, f"{self.folder}/done/after={max_event_time},run={run_id}", b""
        )
        logger.info("run %d of the backlog in %s is done", run_id, self.folder)

    def _sorted(self, run_id: int) -> str:
        return f"{self.folder}/sorted/run={run_id}"

    def _numbers_in(self, subdir: str) -> dict[int, str]:
        names = files.list_directory(self.spark, f"{self.folder}/{subdir}")
        entries = (entry.rpartition("=") for entry in names)
        return {
            int(number): prefix for prefix, _, number in entries if number.isdigit()
        }

    def _last_done(self) -> tuple[int, int | None]:
        """Return the last completed run's ID and the maximum event time before that run."""
        run_id, marker = max(self._numbers_in("done").items(), default=(-1, "None"))
        max_event_time = marker.removeprefix("after=").removesuffix(",run")
        return run_id, None if max_event_time == "None" else int(max_event_time)

    def _frontier(self) -> int | None:
        run_id, previous_max = self._last_done()
        if run_id < 0:
            return None
        event_times = self.spark.read.schema("event_time timestamp").parquet(
            self._sorted(run_id)
        )
        return event_times.agg(
            greatest(unix_micros(F.max("event_time")), lit(previous_max))
        ).first()[0]
