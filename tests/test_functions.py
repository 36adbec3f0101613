"""Tests for column expressions. The non-UTC session also verifies time zone independence."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.builders import NOON, at
from tests.compare import collect_single_row
from tickwright.functions import numbers, symbols, times


@pytest.fixture
def value_of(spark):
    return lambda expression: collect_single_row(
        spark.range(1).select(expression.alias("value"))
    )["value"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("101.5", 101.5),
        (" -2 ", -2),
        ("1e-3", 0.001),
        (".5", 0.5),
        ("-Infinity", -math.inf),
    ],
)
def test_parse_decimal_accepts_numeric_strings(value_of, text, expected):
    assert value_of(numbers.parse_decimal(lit(text))) == expected


@pytest.mark.parametrize("text", ["", "n/a", "1,5", "1d", "0x1p3", "1 2"])
def test_parse_decimal_returns_null_for_invalid_strings(value_of, text):
    assert value_of(numbers.parse_decimal(lit(text))) is None


@pytest.mark.parametrize("value", [-7, -1, 0, 5, 2**62 + 1])
def test_floor_division_is_exact_and_rounds_down(value_of, value):
    assert value_of(numbers.floor_div(lit(value), 3)) == value // 3


@pytest.mark.parametrize("value", [0.0, -1.0, math.nan, math.inf])
def test_is_finite_positive_rejects_non_positive_and_non_finite_values(value_of, value):
    assert value_of(numbers.is_finite_positive(lit(1e-300))) is True
    assert value_of(numbers.is_finite_positive(lit(1.0), lit(value))) is False


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2026-03-02T12:00:00.000001Z", at(1e-6)),
        ("2026-03-02T12:00:00", NOON),
        ("2026-03-02T17:30:00+05:30", NOON),
        ("2026-03-02T04:00:00-0800", NOON),
        ("2026-03-02T12:00Z", NOON),
        ("20260302T120000Z", NOON),
        ("20260302T1300+0100", NOON),
        ("2026-03-02T12:00:00,5Z", at(0.5)),
        ("20260302", None),
        ("2026-03-02", NOON - timedelta(hours=12)),
        ("2026-02-30T12:00:00Z", None),
        ("2026", None),
        ("12:00", None),
        ("", None),
    ],
)
def test_parses_iso_8601_timestamps(value_of, text, expected):
    assert value_of(times.parse_iso_timestamp(lit(text))) == expected


@pytest.mark.parametrize("label", ["2026-03-08T02:30:00", "1969-12-31T23:59:00"])
def test_labels_round_trip_across_dst_and_before_epoch(value_of, label):
    timestamp = times.label_to_timestamp(lit(label))
    assert value_of(times.utc_label(timestamp)) == label
    assert value_of(times.minute_to_label(times.epoch_minute(timestamp))) == label
    assert value_of(times.utc_date(timestamp)) == date.fromisoformat(label[:10])


def test_format_label_uses_utc():
    assert (
        times.format_label(datetime.fromisoformat("2026-03-02T13:00+01:00"))
        == "2026-03-02T12:00:00"
    )
    assert times.format_label(datetime(2026, 3, 2, 12)) == "2026-03-02T12:00:00"


@pytest.mark.parametrize(
    ("sent", "expected"),
    [(" aaa-orv ", "AAA-ORV"), ("\taaa", "\tAAA"), ("   ", ""), ("straße", "STRASSE")],
)
def test_canonical_symbol_only_trims_spaces_and_uppercases(value_of, sent, expected):
    assert value_of(symbols.canonical_symbol(lit(sent))) == expected


@pytest.mark.parametrize("symbol", ["AAA", "-ORV", "AAA-", "A-B-C", "ORV-ORV"])
def test_is_pair_requires_two_distinct_assets(value_of, symbol):
    assert value_of(symbols.is_pair(lit("AAA-ORV"))) is True
    assert value_of(symbols.is_pair(lit(symbol))) is False
