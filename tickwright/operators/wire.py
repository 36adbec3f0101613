"""Tick serialization for the log: a product ID key and a nine-field JSON value, both in UTF-8.

Non-finite numbers are serialized unquoted (``NaN``, ``Infinity``). Quoted values are always
treated as strings, not numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    is_valid_utf8,
    isnull,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import VariantType

from tickwright.functions import ColumnOrName, as_column
from tickwright.functions.json_text import json_text_pattern, parse_object, text_or_null
from tickwright.functions.times import format_iso_timestamp, parse_iso_timestamp
from tickwright.schemas import STRING, TICK, TICK_NUMERIC_FIELDS, build_schema

# A variant preserves the JSON type of product_id; a string field would coerce any value to a string.
_WIRE_TICK_SCHEMA = build_schema(TICK, product_id=VariantType(), event_time=STRING)

# Spark quotes non-finite doubles on write and parses these quoted tokens as numbers on read.
_NON_FINITE_PATTERN = json_text_pattern(
    "NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF"
)
_QUOTED_NON_FINITE_PATTERN = (
    rf'("{json_text_pattern(*TICK_NUMERIC_FIELDS)}"\s*:\s*)"({_NON_FINITE_PATTERN})"'
)


def _rewrite_quoted_non_finite(text: Column, replacement: str) -> Column:
    may_match = reduce(or_, map(text.contains, ('NaN"', 'Infinity"', 'INF"', "\\u00")))
    rewritten = regexp_replace(text, _QUOTED_NON_FINITE_PATTERN, replacement)
    return when(may_match, rewritten).otherwise(text)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``record_value``, preserving full numeric and timestamp precision.

    A string ``event_time`` is written unchanged, even if it is not a valid timestamp.
    """
    is_string = ticks.schema["event_time"].dataType == STRING
    event_time = col("event_time") if is_string else format_iso_timestamp("event_time")
    tick = struct("product_id", *TICK_NUMERIC_FIELDS, event_time.alias("event_time"))
    serialized_ticks = ticks.withColumn(
        "record_value", to_json(tick, {"ignoreNullFields": "false"})
    )
    value = _rewrite_quoted_non_finite(col("record_value"), "$1$2")
    return serialized_ticks.withColumns(
        {
            "record_key": col("product_id").cast("binary"),
            "record_value": value.cast("binary"),
        }
    )


def parse_ticks(records: DataFrame) -> DataFrame:
    """Parse ``record_value`` into the nine tick fields and ``is_malformed``, keeping all records.

    A value that is not a single complete UTF-8 JSON object is malformed, and all nine fields are
    null. Otherwise, only missing or mistyped fields are null, and unknown fields are ignored.
    """
    text = col("record_value").cast("string")
    sanitized_text = when(
        is_valid_utf8(text), _rewrite_quoted_non_finite(text, "$1null")
    )
    return records.select(
        "*", parse_object(sanitized_text, _WIRE_TICK_SCHEMA).alias("tick")
    ).select(
        *records.columns,
        text_or_null(col("tick.product_id")).alias("product_id"),
        *(f"tick.{name}" for name in TICK_NUMERIC_FIELDS),
        parse_iso_timestamp("tick.event_time").alias("event_time"),
        isnull("tick").alias("is_malformed"),
    )


def stamp_ingestion(
    ticks: DataFrame, arrival_time: ColumnOrName | None = None
) -> DataFrame:
    """Add ``ingestion_time`` from the current timestamp, or from ``arrival_time`` when replaying.

    Latency is measured against this column, so historical ticks all fail the quality gate if
    the current timestamp is used.
    """
    ingestion_time = (
        current_timestamp() if arrival_time is None else as_column(arrival_time)
    )
    return ticks.withColumn("ingestion_time", ingestion_time)
