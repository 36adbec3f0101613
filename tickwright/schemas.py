"""Explicit schema definitions. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``bases``, followed by ``columns``."""
    base_columns = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_columns | columns).items()]
    )


TICK_NUMERIC_FIELDS = (
    "price",
    "bid",
    "ask",
    "volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
)
TICK = build_schema(
    product_id=STRING,
    **dict.fromkeys(TICK_NUMERIC_FIELDS, DOUBLE),
    event_time=TIMESTAMP,
)
TICK_FIELDS = tuple(TICK.names)

# Deduplication key: ticks that match on these columns are the same trade. The timestamp comes
# first because it is the most selective column in sort comparisons.
TRADE_KEY = ("event_time", "product_id", "price")

STORED_TICK = build_schema(build_schema(tick_id=LONG), TICK, ingestion_time=TIMESTAMP)
STORED_ARRIVAL_ORDER = ("ingestion_time", "tick_id")

LOG_POSITION = build_schema(log_partition=LONG, log_offset=LONG, appended_at=TIMESTAMP)
LOG_RECORD = build_schema(LOG_POSITION, record_key=BINARY, record_value=BINARY)
LOG_ARRIVAL_ORDER = ("appended_at", "log_partition", "log_offset")
# Sentinel partition for records whose offsets are ordered but not consecutive.
SPARSE_PARTITION = -(2**63)

FEED_MESSAGE = build_schema(
    message_id=LONG, connection_id=LONG, received_at=TIMESTAMP, payload=STRING
)
SUBSCRIPTION = build_schema(product_id=STRING, channel_name=STRING)

BAR = build_schema(
    resolution=STRING,
    product_id=STRING,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    tick_count=LONG,
    total_volume=DOUBLE,
    window_start_ts=STRING,
    window_end_ts=STRING,
    year=INT,
    month=INT,
    day=INT,
    doc_id=STRING,
)
BAR_KEY = ("resolution", "product_id", "window_start_ts")
BAR_MEASURES = ("avg_price", "min_price", "max_price", "tick_count", "total_volume")
BAR_PARTITION_COLUMNS = ("resolution", "year", "month", "day")
BAR_VERSION = build_schema(BAR, batch_id=LONG, emitted_at=TIMESTAMP)
# Batch IDs for repaired versions start here, above any streaming batch ID.
FIRST_REPAIR_BATCH = 2**62

CHART_REQUEST = build_schema(
    request_id=LONG,
    viewer_id=LONG,
    requested_at=TIMESTAMP,
    symbol=STRING,
    resolution=STRING,
)
