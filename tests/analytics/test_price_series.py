"""Tests for indicators, backtests and cross-asset analytics, using hand-computed results."""

import math

from tests.builders import NOON, at, bar, bar_frame, label
from tests.compare import assert_same_rows
from tickwright.analytics import backtests, conversion, indicators


def make_price_bars(prices, product_id: str = "AAA-ORV") -> list[dict]:
    """Build one-minute bars from consecutive prices or a ``{minute: price}`` mapping."""
    by_minute = prices.items() if isinstance(prices, dict) else enumerate(prices)
    return [
        bar(at(60 * n), float(price), product_id=product_id) for n, price in by_minute
    ]


def test_forward_fill_stops_at_max_age(spark):
    bars = bar_frame(spark, *make_price_bars({0: 5, 1: math.nan, 4: 7}))
    assert_same_rows(
        indicators.forward_fill_minute_bars(bars, max_age_minutes=2).drop("product_id"),
        [
            (NOON, 5.0, 0, 1),
            (at(60), 5.0, 1, 0),
            (at(120), 5.0, 2, 0),
            (at(240), 7.0, 0, 1),
        ],
    )


def test_trailing_day_range_excludes_bar_exactly_one_day_old(spark):
    ranges = indicators.trailing_day_range(
        bar_frame(spark, *make_price_bars({0: 50, 1439: 10, 1440: 20}))
    )
    assert_same_rows(
        ranges.drop("product_id", "window_start_ts"),
        [(51.0, 49.0, 1, 1), (51.0, 9.0, 2, 2), (21.0, 9.0, 2, 2)],
    )


def test_bands_skip_missing_bars_and_require_a_full_lookback(spark):
    bars = bar_frame(spark, *make_price_bars({0: 2, 1: 0, 50: 6, 51: 6}))
    bands = indicators.moving_average_bands(bars, length=2)
    assert_same_rows(
        bands.select("window_start_ts", "moving_mean", "upper_band", "lower_band"),
        [(label(at(3000)), 4.0, 8.0, 0.0), (label(at(3060)), 6.0, 6.0, 6.0)],
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    bars = bar_frame(
        spark,
        *make_price_bars([8, 8, 4, 8, 16, 8]),
        *make_price_bars([1, 1, 2], "RISING")
    )
    drawdown = ("AAA-ORV", 50.0, *(label(at(second)) for second in (0, 120, 180)))
    assert_same_rows(
        indicators.max_drawdown(bars), [drawdown, ("RISING", 0.0, None, None, None)]
    )


def test_returns_span_hour_boundaries_but_not_gaps(spark):
    prices = {-1: 1, 0: math.exp(3), 1: math.exp(-1), 3: 1000}
    volatility = indicators.realized_volatility(
        bar_frame(spark, *make_price_bars(prices))
    )
    assert_same_rows(volatility, [("AAA-ORV", NOON, 2, 5.0, 4.0)])


def test_compression_starts_new_segment_when_tolerance_is_exceeded(spark):
    segments = indicators.compress_price_series(
        bar_frame(spark, *make_price_bars([2, 6, 7, 8])), 0.5
    )
    expected = [(label(at(0)), label(at(60))), (label(at(120)), label(at(180)))]
    assert_same_rows(segments.select("first_ts", "last_ts"), expected)


def test_crossover_charges_fee_on_every_position_change_including_last_bar(spark):
    result = backtests.crossover_backtest(
        bar_frame(spark, *make_price_bars([1, 2, 8, 4, 5])), [(1, 2)]
    )
    assert_same_rows(result, [("AAA-ORV", 1, 2, 3, 3, 2 * 0.999**3)])


def test_breakout_exits_exactly_at_trailing_stop(spark):
    trades = backtests.breakout_backtest(
        bar_frame(spark, *make_price_bars([2, 2, 3, 8, 4, 5])), 1, 0.5
    )
    assert_same_rows(
        trades.select("entry_price", "exit_price"), [(3.0, 4.0), (5.0, None)]
    )


def oscillating_bars(spark):
    correlated_bars = [
        bar for name in "CAB" for bar in make_price_bars([1, 2, 1, 2], name)
    ]
    other_bars = (
        make_price_bars([2, 1, 2, 1], "MIRROR")
        + make_price_bars([3] * 4, "FLAT")
        + make_price_bars([1, 2, 1], "SHORT")
    )
    return bar_frame(spark, *correlated_bars, *other_bars)


def test_cross_rates_use_listed_pair_direction_and_same_minute(spark):
    prices = {
        "A-C": [6, 9, 9],
        "A-B": [2, 2, 2],
        "B-C": [3, 3],
        "D-A": [1, 1],
        "C-D": [1, 1],
    }
    bars = bar_frame(
        spark, *(row for pair in prices for row in make_price_bars(prices[pair], pair))
    )
    expected = [("A-C", "B", label(at(60)), 9.0, 6.0, 50.0)]
    assert_same_rows(conversion.cross_rate_gaps(bars), expected)


def test_conversion_uses_fewest_hops_and_breaks_ties_by_asset_name(spark):
    prices = {"B-ORV": [9, 2], "ORV-A": [4], "C-B": [100], "C-A": [8], "X-Y": [1]}
    bars = bar_frame(
        spark, *(row for pair in prices for row in make_price_bars(prices[pair], pair))
    )
    reachable = [("A", 1, "ORV", 0.25), ("B", 1, "ORV", 2.0), ("C", 2, "A", 2.0)]
    unreachable = [(asset, None, None, None) for asset in "XY"]
    assert_same_rows(
        conversion.conversion_rates(bars),
        [("ORV", 0, None, 1.0), *reachable, *unreachable],
    )
