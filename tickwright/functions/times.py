"""UTC time arithmetic. All expressions are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    overlay,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickwright.functions import ColumnOrName, as_column
from tickwright.functions.numbers import floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# ISO 8601 extended format. Spark's cast alone would also accept "2026" and "12:00".
_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
# Convert basic format (no separators) to extended format and normalize decimal commas.
_TO_EXTENDED = (
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5"),
    (",", "."),
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def format_label(dt: datetime) -> str:
    """Format a datetime as a window label, for string comparison with other labels."""
    return as_utc(dt).replace(tzinfo=None).isoformat()


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string with microsecond precision, returning null if it is invalid.

    Values without an offset are treated as UTC.
    """
    raw_text = text = as_column(text)
    for pattern, replacement in _TO_EXTENDED:
        text = regexp_replace(text, pattern, replacement)
    full_pattern = rf"^{_DATE}{_CLOCK}{_SECONDS}{_OFFSET}\z"
    with_offset = (
        when(raw_text.rlike(full_pattern), raw_text)
        .when(text.rlike(full_pattern), text)
        .when(text.rlike(rf"^{_DATE}{_CLOCK}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"^{_DATE}{_CLOCK}{_OFFSET}\z"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(text.rlike(rf"^{_DATE}{_CLOCK}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def utc_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC like ``2026-01-01T00:05:00``, with fractional seconds if any."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, preserving microseconds."""
    return concat(utc_label(timestamp), lit("Z"))


def label_to_timestamp(label: ColumnOrName) -> Column:
    """Convert a window label to a timestamp."""
    return concat(label, lit("Z")).try_cast("timestamp")


def label_to_minute(label: ColumnOrName) -> Column:
    """Convert a window label to an epoch minute."""
    return epoch_minute(label_to_timestamp(label))


def window_start(timestamp: ColumnOrName, window_seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), window_seconds))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), DAY).cast("int"))


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return floor_div(unix_seconds(timestamp), MINUTE)


def minute_to_timestamp(minute: ColumnOrName) -> Column:
    """Convert an epoch minute to its start timestamp."""
    return timestamp_seconds(as_column(minute) * MINUTE)


def minute_to_label(minute: ColumnOrName) -> Column:
    """Convert an epoch minute to a window label."""
    return utc_label(minute_to_timestamp(minute))


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + as_column(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
