"""Monitoring jobs that read the same tick log as the bar job but never drop late records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, pmod
from pyspark.sql.streaming import DataStreamWriter

from tickwright.functions.times import MINUTE, utc_date, window_start
from tickwright.operators.cleaning import normalize_symbol, with_rejection
from tickwright.operators.wire import parse_ticks
from tickwright.scaling.groups import last_by
from tickwright.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOG_ARRIVAL_ORDER,
    LOG_POSITION,
    LOG_RECORD,
    LONG,
    STRING,
    TICK,
    TIMESTAMP,
    build_schema,
)
from tickwright.sources.sinks import fan_out
from tickwright.sources.table import Table, batch_table
from tickwright.streaming.live_bars import valid_log_ticks
from tickwright.streaming.runtime import StreamJob, build_update_writer

DEAD_LETTER = build_schema(LOG_RECORD, reason=STRING, failed_field=STRING)
LATEST_QUOTE = build_schema(
    product_id=STRING,
    event_time=TIMESTAMP,
    price=DOUBLE,
    bid=DOUBLE,
    ask=DOUBLE,
    volume_24h=DOUBLE,
)
REJECT_RATE = build_schema(
    log_partition=LONG,
    minute_start=TIMESTAMP,
    record_count=LONG,
    rejected_count=LONG,
    is_alert=BOOLEAN,
)


@dataclass(frozen=True)
class DeadLettersJob(StreamJob):
    """Writes valid ticks and quarantines the rest with their raw payload and rejection reason."""

    @property
    def quarantine(self) -> Table:
        return batch_table(self.spark, f"{self.folder}/quarantine", DEAD_LETTER)

    @property
    def valid_ticks(self) -> Table:
        return batch_table(
            self.spark, f"{self.folder}/valid", build_schema(LOG_POSITION, TICK)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_rejected(batch_df: DataFrame, batch_id: int) -> None:
            self.quarantine.write_batch(batch_df.filter("reason IS NOT NULL"), batch_id)

        def write_valid(batch_df: DataFrame, batch_id: int) -> None:
            valid_df = normalize_symbol(batch_df.filter("reason IS NULL"))
            self.valid_ticks.write_batch(valid_df, batch_id)

        validated_df = with_rejection(parse_ticks(stream))
        pruned_df = validated_df.withColumn(
            "record_value", expr("IF(reason IS NULL, NULL, record_value)")
        )
        return build_update_writer(pruned_df, fan_out(write_rejected, write_valid))

    def result(self) -> DataFrame:
        value_bytes = length("record_value").cast("long").alias("value_bytes")
        return self.quarantine.read().select(
            "log_partition", "log_offset", "reason", "failed_field", value_bytes
        )


@dataclass(frozen=True)
class LatestQuotesJob(StreamJob):
    """Upserts the latest valid tick per product. Late or duplicate ticks never replace newer ones.

    The table is the only state: each batch's latest ticks are merged with the existing rows. It
    is hash-partitioned into ``shards`` by product, and only shards with new data are rewritten.
    """

    shards: int = 4

    @property
    def table(self) -> Table:
        schema = build_schema(LATEST_QUOTE, LOG_POSITION, shard=INT)
        return Table(self.spark, f"{self.folder}/quotes", schema, ("shard",))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        shard = pmod(F.hash("product_id"), self.shards)
        ticks = valid_log_ticks(stream).withColumn("shard", shard)
        return build_update_writer(
            ticks.select(*self.table.schema.names), self.apply_batch
        )

    def apply_batch(self, ticks: DataFrame, _: int) -> None:
        def get_latest_ticks(df: DataFrame) -> DataFrame:
            return last_by(df, ["product_id"], ("event_time", *LOG_ARRIVAL_ORDER))

        self.table.merge(
            get_latest_ticks(ticks),
            lambda existing, updates: get_latest_ticks(existing.unionByName(updates)),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*LATEST_QUOTE.names)


@dataclass(frozen=True)
class RejectRatesJob(StreamJob):
    """Counts total and rejected records per log partition and minute, and flags rejection spikes.

    Without a watermark, a streaming aggregation would keep state for every minute indefinitely,
    so each batch's counts are merged into the table instead. Each row stores the ID of the last
    batch applied to it, so a retried batch is not counted twice.
    """

    min_rejected: int = 2
    min_share: float = 0.2

    @property
    def table(self) -> Table:
        schema = build_schema(REJECT_RATE, batch_id=LONG, log_date=DATE)
        return Table(self.spark, f"{self.folder}/rates", schema, ("log_date",))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        validated_df = with_rejection(parse_ticks(stream)).select(
            "log_partition",
            window_start("appended_at", MINUTE).alias("minute_start"),
            utc_date("appended_at").alias("log_date"),
            "reason",
        )
        return build_update_writer(validated_df, self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = ["log_partition", "minute_start", "log_date"]
        batch_counts = batch_df.groupBy(*key_columns).agg(
            count("*").alias("new_records"), count("reason").alias("new_rejects")
        )

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            should_update = (
                f"new_records IS NOT NULL AND coalesce(batch_id, -1) < {batch_id}"
            )
            totals = existing.join(updates, key_columns, "full").selectExpr(
                *key_columns,
                f"coalesce(record_count, 0) + IF({should_update}, new_records, 0) AS record_count",
                f"coalesce(rejected_count, 0) + IF({should_update}, new_rejects, 0) AS rejected_count",
                f"IF({should_update}, {batch_id}L, batch_id) AS batch_id",
            )
            reject_rate = col("rejected_count") / col("record_count")
            is_alert = (col("rejected_count") >= self.min_rejected) & (
                reject_rate >= self.min_share
            )
            return totals.withColumn("is_alert", is_alert)

        self.table.merge(batch_counts, merge_counts)

    def result(self) -> DataFrame:
        return self.table.read().select(*REJECT_RATE.names)
