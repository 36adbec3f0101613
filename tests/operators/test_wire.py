"""Tests for the log's wire format. All records, including the corrupt ones, are synthetic."""

import json
import math
from datetime import datetime, timezone

import pytest

from tests.builders import NOON, at, frame, record, tick, tick_frame
from tests.compare import assert_same_rows, collect_single_row, collect_rows
from tickwright.operators import wire
from tickwright.schemas import LOG_RECORD, TICK_FIELDS

VALID_TICK = {
    "product_id": "AAA-ORV",
    "price": 100,
    "bid": 99.5,
    "event_time": "2026-03-02T12:00:00Z",
}


def parse_values(spark, *values):
    records = [record(tick(), record_value=value) for value in values]
    return wire.parse_ticks(frame(spark, LOG_RECORD, records))


def test_encode_parse_round_trip_is_lossless(spark):
    ticks = tick_frame(
        spark,
        tick(0.000001, 0.1 + 0.2, bid=5e-324, ask=1.7976931348623157e308),
        tick(1.5, math.nan, bid=-math.inf, ask=math.inf, volume_24h=None),
        tick(product_id=' ç"\\\t😀 '),
        tick(product_id='"price":"NaN"'),
        tick(product_id="NaN"),
    )
    parsed = wire.parse_ticks(wire.encode_ticks(ticks).select("record_value"))
    assert_same_rows(
        parsed.select(*TICK_FIELDS), ticks.select(*TICK_FIELDS), tolerance=0
    )


def test_record_is_plain_json_keyed_by_product(spark):
    encoded = collect_single_row(
        wire.encode_ticks(tick_frame(spark, tick(0.25, product_id="ÇÇÇ-ORV")))
    )
    value = json.loads(encoded["record_value"])
    assert encoded["record_key"] == "ÇÇÇ-ORV".encode()
    assert tuple(value) == TICK_FIELDS
    assert datetime.fromisoformat(value["event_time"]) == at(0.25)


@pytest.mark.parametrize(
    ("field", "mistyped"),
    [
        ("price", "100"),
        ("price", "NaN"),
        ("price", True),
        ("price", {"amount": 1, "bid": 2}),
        ("price", [1]),
        ("product_id", 7),
        ("event_time", 1772452800),
        ("event_time", "pending"),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, mistyped):
    row = collect_single_row(
        parse_values(spark, json.dumps(VALID_TICK | {field: mistyped}).encode())
    )
    assert {name: row[name] for name in VALID_TICK} == VALID_TICK | {
        "event_time": NOON,
        field: None,
    }
    assert not row["is_malformed"]


def test_parsing_ignores_unknown_fields_and_is_case_sensitive(spark):
    row = collect_single_row(
        parse_values(spark, b'{"Price": 1, "extra": {"price": 2}, "bid": NaN}')
    )
    assert row["price"] is None
    assert math.isnan(row["bid"])


def test_malformed_record_is_flagged_with_all_fields_null(spark):
    payload = json.dumps(VALID_TICK).encode()
    malformed = [
        None,
        b"",
        b"[1]",
        payload[:-1],
        payload[:40],
        payload + b"x",
        payload.replace(b"A", b"\xff"),
    ]
    rows = collect_rows(
        parse_values(spark, *malformed).select("is_malformed", *TICK_FIELDS)
    )
    assert rows == [(True, *[None] * 9)] * len(malformed)


def test_ingestion_time_uses_wall_clock_unless_column_is_given(spark):
    records = frame(spark, LOG_RECORD, [record(tick(delay=3))])
    before = datetime.now(timezone.utc)
    ingestion_time = collect_single_row(wire.stamp_ingestion(records))["ingestion_time"]
    assert before <= ingestion_time <= datetime.now(timezone.utc)
    assert collect_single_row(wire.stamp_ingestion(records, "appended_at"))[
        "ingestion_time"
    ] == at(3)
