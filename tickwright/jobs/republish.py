"""Republish stored ticks to a log, for example to bootstrap a new consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.operators.feed import drop_incomplete
from tickwright.scaling.series import with_row_number
from tickwright.scaling.slices import SeriesSpec, with_balanced_slices
from tickwright.schemas import STORED_ARRIVAL_ORDER
from tickwright.sources.log import BatchName, TickLog, publish_ticks


def republish_ticks(ticks: DataFrame, log: TickLog, batch: BatchName) -> None:
    """Publish complete ticks exactly as stored, in arrival order within each product.

    Each key gets its own log partition with offsets starting at 1, and records keep their
    original arrival time.
    """
    spec = SeriesSpec(("product_id",), STORED_ARRIVAL_ORDER)
    sliced = with_balanced_slices(drop_incomplete(ticks), spec)
    with_offsets = with_row_number(sliced, spec, "log_offset")
    metadata_exprs = (
        "xxhash64(product_id) AS log_partition",
        "ingestion_time AS appended_at",
    )
    publish_ticks(with_offsets.selectExpr("*", *metadata_exprs), log, batch)
