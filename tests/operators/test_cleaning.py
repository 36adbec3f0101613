"""Test tick validation and deduplication."""

import math

import pytest

from tests.builders import tick, tick_frame
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.operators import cleaning
from tickwright.schemas import TRADE_KEY


@pytest.mark.parametrize(
    ("changes", "reason", "failed_field"),
    [
        ({"product_id": None}, "missing_field", "product_id"),
        ({"price": None, "bid": None}, "missing_field", "price"),
        ({"ask": None}, "missing_field", "ask"),
        ({"event_time": None, "price": -1.0}, "missing_field", "event_time"),
        ({"price": 0.0}, "out_of_range", "price"),
        ({"bid": -1.0}, "out_of_range", "bid"),
        ({"ask": 0.0}, "out_of_range", "ask"),
        ({"volume_24h": None}, "out_of_range", "volume_24h"),
        ({"volume_24h": -0.1}, "out_of_range", "volume_24h"),
        ({"bid": 101.0}, "crossed_quote", None),
        ({"bid": math.nan}, "crossed_quote", None),
    ],
)
def test_invalid_tick_is_rejected_with_first_failed_rule(
    spark, changes, reason, failed_field
):
    ticks = tick_frame(spark, tick(**changes))
    rejection = collect_single_row(cleaning.with_rejection(ticks))
    assert (rejection["reason"], rejection["failed_field"]) == (reason, failed_field)
    assert cleaning.clean_ticks(ticks).isEmpty()


def test_edge_case_ticks_pass_validation(spark):
    ticks = tick_frame(
        spark,
        tick(bid=100.0, ask=100.0),
        tick(volume_24h=0.0),
        tick(price=500.0),
        tick(price=math.nan),
        tick(product_id="  "),
    )
    assert cleaning.clean_ticks(ticks).count() == 5
    assert collect_column(cleaning.with_rejection(ticks), "reason") == [None] * 5


def test_finite_only_drops_non_finite_values(spark):
    ticks = tick_frame(spark, tick(), tick(price=math.inf), tick(volume_24h=math.nan))
    assert collect_column(
        cleaning.require_valid_ranges(ticks, finite_only=True), "tick_id"
    ) == [0]


def test_cleaning_is_idempotent_and_does_not_require_24h_prices(spark):
    ticks = tick_frame(spark, tick(product_id=" aaa-orv "), tick(price=-1.0))
    cleaned = cleaning.clean_ticks(ticks.drop("open_24h", "high_24h", "low_24h"))
    assert collect_column(cleaned, "product_id") == ["AAA-ORV"]
    assert_same_rows(cleaning.clean_ticks(cleaned), cleaned)


def test_dedupe_keeps_earliest_arrival_with_original_values(spark):
    ticks = tick_frame(spark, tick(delay=9), tick(delay=2, ask=None), tick(delay=2))
    row = collect_single_row(cleaning.dedupe_ticks(ticks))
    assert (row["tick_id"], row["ask"], row["copy_count"]) == (1, None, 3)


def test_dedupe_key_is_product_price_and_microsecond_timestamp(spark):
    distinct_ticks = [
        tick(),
        tick(0.000001),
        tick(price=math.nan),
        tick(product_id="BBB-ORV"),
    ]
    ticks = tick_frame(spark, *distinct_ticks, *distinct_ticks)
    assert collect_column(cleaning.dedupe_ticks(ticks), "tick_id") == [0, 1, 2, 3]
    unordered = cleaning.dedupe_ticks(ticks.select(*TRADE_KEY), order_by=())
    assert collect_column(unordered, "copy_count") == [2] * 4
