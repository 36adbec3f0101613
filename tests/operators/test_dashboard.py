"""Test the dashboard's candlestick chart, statistics snapshot and price ladder."""

import math

import pytest

from tests.builders import NOON, at, bar, bar_frame
from tests.compare import collect_column, collect_single_row, collect_rows
from tickwright.operators import dashboard

NOW = at(3600)


def rising_bars(count: int) -> list[dict]:
    """Build bars where minute ``n`` has ``n`` ticks and prices from ``99 + n`` to ``102 + n``."""
    return [
        bar(at(60 * n), 100.0 + n, max_price=102.0 + n, tick_count=n)
        for n in range(1, count + 1)
    ]


def test_lookback_includes_both_bounds_and_crosses_midnight(spark):
    one_am = 13 * 3600
    bars = bar_frame(
        spark, *(bar(at(one_am + 60 * n), tick_count=n) for n in (-121, -120, 0, 1))
    )
    assert collect_column(dashboard.lookback(bars, at(one_am)), "tick_count") == [
        -120,
        0,
    ]
    assert collect_column(dashboard.lookback(bars, at(one_am + 0.5)), "tick_count") == [
        0
    ]


def test_filter_symbol_requires_exact_match(spark):
    bars = bar_frame(
        spark, *(bar(NOON, product_id=p) for p in ("AAA-ORV", "BBB-ORV", "aaa-orv"))
    )
    assert collect_column(dashboard.filter_symbol(bars, "AAA-ORV"), "product_id") == [
        "AAA-ORV"
    ]


def test_limit_keeps_earliest_bars_per_series(spark):
    bars = bar_frame(spark, *rising_bars(5), bar(NOW, resolution="5m", tick_count=9))
    assert collect_column(dashboard.bar_series(bars, limit=2), "tick_count") == [
        1,
        2,
        9,
    ]


def test_candles_require_high_and_low_and_use_avg_price_for_open_and_close(spark):
    invalid_bars = [bar(at(600), min_price=low) for low in (None, 0.0, math.nan)]
    candles = dashboard.candles_view(
        bar_frame(spark, *rising_bars(1), *invalid_bars), NOW
    )
    assert collect_rows(candles) == [
        ("AAA-ORV", "1m", at(60).timestamp(), 101, 103, 100, 101)
    ]


def test_snapshot_uses_latest_bar(spark):
    snapshot = collect_single_row(
        dashboard.snapshot_view(bar_frame(spark, *rising_bars(12)), NOW)
    )
    assert (snapshot["price"], snapshot["high_price"], snapshot["low_price"]) == (
        112,
        114,
        111,
    )
    assert (
        snapshot["price_range"],
        snapshot["price_range_pct"],
        snapshot["price_up"],
    ) == (3, 2.679, True)


@pytest.mark.parametrize(
    ("price", "is_up"), [(100.9, False), (0.0, False), (101.0, True), (math.nan, True)]
)
def test_price_up_is_true_unless_price_decreased(spark, price, is_up):
    bars = bar_frame(spark, *rising_bars(1), bar(NOW, price))
    assert collect_single_row(dashboard.snapshot_view(bars, NOW))["price_up"] is is_up


def test_ladder_lists_five_highs_then_five_lows(spark):
    ladder = dashboard.ladder_view(bar_frame(spark, *rising_bars(12)), NOW).orderBy(
        "ladder_position"
    )
    columns = ladder.toArrow().to_pydict()
    assert columns["side"] == ["ask"] * 5 + ["bid"] * 5
    assert columns["shown_price"] == [114, 113, 112, 111, 110, 106, 105, 104, 103, 102]
    assert columns["activity_pct"] == [100, 92, 83, 75, 67, 58, 50, 42, 33, 25]
    assert columns["ladder_spread"] == [8] * 10


@pytest.mark.parametrize(
    "first_bid", [[], [bar(NOON, min_price=0.0)], [bar(NOON, min_price=None)]]
)
def test_ladder_spread_falls_back_to_latest_bar_without_valid_bid(spark, first_bid):
    ladder = dashboard.ladder_view(bar_frame(spark, *rising_bars(5), *first_bid), NOW)
    assert set(collect_column(ladder, "ladder_spread")) == {3}


def test_ladder_without_ticks_avoids_division_by_zero(spark):
    bars = bar_frame(spark, bar(at(0), tick_count=0), bar(at(60), tick_count=None))
    ladder = dashboard.ladder_view(bars, NOW)
    assert collect_column(ladder, "activity_pct", "ladder_position") == [None, 0]
