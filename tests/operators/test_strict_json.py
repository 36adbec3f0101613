"""Test strict JSON parsing on malformed and unusual but valid input. All payloads are synthetic."""

import math

from tests.builders import frame, message, record, tick
from tests.compare import assert_same_rows, collect_column, collect_rows
from tickwright.analytics.transport import feed_schema_drift
from tickwright.operators.feed import route_feed_messages
from tickwright.operators.wire import parse_ticks
from tickwright.schemas import FEED_MESSAGE, LOG_RECORD

VALID_JSON = '{"type":"ticker","price":1}'
MALFORMED_JSON = [
    VALID_JSON + '],"x":[',
    VALID_JSON + '],"x":[0',
    VALID_JSON + ',{}],"x":[0',
    VALID_JSON + ',{}],"is_whole":true}',
    VALID_JSON + '],"is_whole":true}',
    '1],"items":[' + VALID_JSON,
    VALID_JSON + ",",
    '{"type":"ticker","price":+INF}',
    '{"type":"ticker","x":[+Infinity]}',
]


def parse_texts(spark, texts):
    records = (record(tick(), record_value=text.encode()) for text in texts)
    return parse_ticks(frame(spark, LOG_RECORD, records))


def test_malformed_json_is_not_accepted_as_complete_object(spark):
    texts = [
        VALID_JSON,
        '{"type":"ticker","price":1,"x":"\\" +INF ],"}',
        *MALFORMED_JSON,
    ]
    routed = route_feed_messages(frame(spark, FEED_MESSAGE, map(message, texts)))
    assert collect_column(routed, "route", "message_id") == ["ticker"] * 2 + [
        "malformed"
    ] * len(MALFORMED_JSON)
    ticks = parse_texts(spark, texts).select("is_malformed", "price")
    assert collect_rows(ticks) == [(False, 1)] * 2 + [(True, None)] * len(
        MALFORMED_JSON
    )


def test_quoted_numbers_parse_as_null_regardless_of_escaping(spark):
    quoted_fields = [
        r'"price":"\u004eaN"',
        r'"pr\u0069ce" : "NaN"',
        r'"price":"\u002DInfinit\u0079"',
    ]
    ticks = parse_texts(
        spark, (f'{{{field},"bid":-Infinity}}' for field in quoted_fields)
    )
    assert collect_rows(ticks.select("price", "bid")) == [(None, -math.inf)] * 3


def test_schema_drift_infers_field_types_regardless_of_nested_content(spark):
    payload = '{"type":"ticker","x":{"a":1,"a":2},"price":"1",'
    payload += '"":NaN,"b":[],"c":null,"d":"{","e":true}'
    ignored_payloads = ['{"type":["ticker"]}', payload + "]"]
    drift = feed_schema_drift(
        frame(spark, FEED_MESSAGE, map(message, [payload, *ignored_payloads]))
    )
    field_types = {
        "x": "object",
        "": "number",
        "b": "array",
        "c": "null",
        "e": "boolean",
    }
    field_types |= dict.fromkeys(("type", "price", "d"), "string")
    expected = [(name, json_type, 1) for name, json_type in field_types.items()]
    assert_same_rows(drift.select("field_name", "json_type", "message_count"), expected)
