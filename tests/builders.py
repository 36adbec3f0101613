"""Test data builders for synthetic ticks, log records, feed messages and bars."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright import schemas, session
from tickwright.sources.datasets import DATASETS, dataset_path
from tickwright.streaming.runtime import StreamJob

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
BAR_SECONDS = {"1m": 60, "5m": 300, "15m": 900}

# Size thresholds low enough that a few thousand rows exercise every large-input code path.
TINY_SIZES = {
    session.SLICE_ROWS.key: 40,
    session.SLICE_MINUTES.key: 17,
    session.BLOCK_ROWS.key: 150,
    session.TILE_PRODUCTS.key: 4,
    session.BROADCAST_ROWS.key: 2,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def label(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%S")


def tick(
    second: float = 0, price: float | None = 100.0, delay: float = 1, **changes
) -> dict:
    """Build a tick whose default values pass all validation rules."""
    defaults = {
        "product_id": "AAA-ORV",
        "price": price,
        "bid": 99.9,
        "ask": 100.1,
        "volume_24h": 10.0,
    }
    return (
        defaults
        | {"event_time": at(second), "ingestion_time": at(second + delay)}
        | changes
    )


def record(of_tick: dict, **changes) -> dict:
    """Serialize a tick as a log record, using its ingestion time as the append time."""
    value = {name: of_tick.get(name) for name in schemas.TICK_FIELDS}
    return {
        "log_partition": 0,
        "appended_at": of_tick["ingestion_time"],
        "record_key": (of_tick["product_id"] or "").encode(),
        "record_value": json.dumps(value, default=datetime.isoformat).encode(),
    } | changes


def ticker(**changes) -> str:
    """Build a ticker JSON payload with valid defaults. Set a field to ``...`` to omit it."""
    defaults = {
        "type": "ticker",
        "product_id": "AAA-ORV",
        "time": "2026-03-02T12:00:00.000001Z",
    }
    numeric_fields = {
        "price": "100",
        "best_bid": "99.9",
        "best_ask": "100.1",
        "volume_24h": "10",
    }
    fields = (
        defaults
        | numeric_fields
        | dict.fromkeys(("open_24h", "high_24h", "low_24h"), "90")
        | changes
    )
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def message(payload: str | None, second: float = 1) -> dict:
    return {"connection_id": 1, "received_at": at(second), "payload": payload}


def bar(
    start: datetime,
    price: float = 100.0,
    resolution="1m",
    product_id="AAA-ORV",
    **changes,
) -> dict:
    """Build a stored bar, or its first version, ranging from ``price - 1`` to ``price + 1``."""
    return {
        "resolution": resolution,
        "product_id": product_id,
        "avg_price": price,
        "min_price": price - 1,
        "max_price": price + 1,
        "tick_count": 1,
        "total_volume": 10.0,
        "window_start_ts": label(start),
        "window_end_ts": label(start + timedelta(seconds=BAR_SECONDS[resolution])),
        "year": start.year,
        "month": start.month,
        "day": start.day,
        "doc_id": f"{product_id}_{label(start)}",
        "batch_id": 0,
        "emitted_at": start + timedelta(seconds=5),
    } | changes


def make_table(schema: StructType, rows: Iterable[dict], first_id: int = 0) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing ids and offsets sequentially."""
    id_cols = ("tick_id", "message_id", "log_offset", "request_id")
    rows_with_ids = [
        dict.fromkeys(id_cols, i) | row for i, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def write_datasets(data_dir: Path, rows: dict[str, list[dict]]) -> str:
    """Write all datasets to ``data_dir`` and return its path. Those not in ``rows`` are empty."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_table(schema, rows.get(name, [])), dataset_path(str(data_dir), name)
        )
    return str(data_dir)


def frame(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_table(schema, rows), schema)


def tick_frame(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.STORED_TICK, rows)


def bar_frame(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.BAR_VERSION, rows)


class StreamInput:
    """A streaming file source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType) -> None:
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.count = 0
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows: dict) -> DataFrame:
        """Write the rows as one Parquet file and return the streaming DataFrame."""
        pq.write_table(
            make_table(self.schema, rows, self.count),
            self.folder / f"{self.count}.parquet",
        )
        self.count += len(rows)
        return self.stream


def crash_and_resume(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    """Drain the stream, simulate a crash between the last batch's write and commit, and resume."""
    job.drain(stream_df)
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return job.drain(stream_df)
