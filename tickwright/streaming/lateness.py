"""Audit late ticks that a watermark would silently drop."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_millis, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from tickwright.config import RESOLUTIONS, Resolution
from tickwright.functions import literal_map
from tickwright.functions.times import seconds_between
from tickwright.operators.cleaning import clean_ticks
from tickwright.schemas import INT, LONG, STORED_TICK, STRING, TIMESTAMP, build_schema
from tickwright.sources.table import Table
from tickwright.streaming.carry import BatchStateStore
from tickwright.streaming.runtime import StreamJob, build_update_writer

_PARTITION_COLUMNS = ("outcome", "resolution", "batch_id")
_CLASSIFIED_TICK = build_schema(
    STORED_TICK, delivery=INT, outcome=STRING, resolution=STRING, batch_id=LONG
)


@dataclass(frozen=True)
class LateTicksJob(StreamJob):
    """Classifies valid ticks as ``late`` or ``admitted`` by each resolution's allowed lateness.

    As with a watermark, lateness is measured from the maximum event time of all earlier batches,
    truncated to milliseconds. Input ticks must have a ``delivery`` column.
    """

    resolutions: Sequence[Resolution] = RESOLUTIONS

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/ticks",
            _CLASSIFIED_TICK,
            _PARTITION_COLUMNS,
            rebalance=False,
        )

    @property
    def frontier(self) -> BatchStateStore:
        return BatchStateStore(
            self.spark, f"{self.folder}/frontier", build_schema(event_time=TIMESTAMP)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return build_update_writer(clean_ticks(stream), self.apply_batch)

    def apply_batch(self, ticks: DataFrame, batch_id: int) -> None:
        previous_state = self.frontier.into(batch_id)
        max_event_time = previous_state.agg(
            timestamp_millis(unix_millis(F.max("event_time")))
        ).scalar()
        allowed_lateness = literal_map(
            {res.label: res.lateness_seconds for res in self.resolutions}
        )
        is_late = seconds_between("event_time", max_event_time) >= col("allowance")
        self.table.replace_partitions(
            ticks.select(
                "*", explode(allowed_lateness).alias("resolution", "allowance")
            )
            .withColumn("outcome", when(is_late, "late").otherwise("admitted"))
            .withColumn("batch_id", lit(batch_id))
        )
        event_times = ticks.select("event_time").union(previous_state)
        self.frontier.leave(
            event_times.agg(F.max("event_time").alias("event_time")), batch_id
        )

    def result(self) -> DataFrame:
        late_ticks = self.table.read().filter("outcome = 'late'")
        return late_ticks.select("resolution", "tick_id", "delivery", "event_time")
