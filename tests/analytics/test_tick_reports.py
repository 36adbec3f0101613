"""Tests for reports and candles built from raw ticks, using hand-computed boundary cases."""

import math
from datetime import date

from tests.builders import NOON, at, tick, tick_frame
from tests.compare import assert_same_rows
from tickwright.analytics import candles, microstructure, tick_quality
from tickwright.functions.times import HOUR

AAA = "AAA-ORV"


def quote(second: float, bid: float, ask: float, price: float = 100.0) -> dict:
    return tick(second, price, bid=bid, ask=ask)


def test_funnel_counts_each_tick_under_first_rejecting_stage(spark):
    missing = [tick(0, None, bid=-1.0)]
    out_of_range = [tick(1, volume_24h=None), tick(2, 0.0, bid=101.0)]
    crossed = [tick(3, bid=math.nan)]
    delayed_duplicates = [
        tick(4, delay=31, product_id=" aaa-orv"),
        tick(4, delay=30, bid=50.0),
    ]
    wide_spread = [quote(5, 95.0, 105.0), tick(6, math.nan)]
    accepted = [tick(7, delay=29.9), quote(8, 100.0, 100.0), tick(9, volume_24h=0.0)]
    rows = (
        missing + out_of_range + crossed + delayed_duplicates + wide_spread + accepted
    )
    assert_same_rows(
        tick_quality.tick_funnel(tick_frame(spark, *rows, tick(product_id=None))),
        [(AAA, 11, 1, 2, 1, 1, 1, 2, 3), (None, 1, 1, 0, 0, 0, 0, 0, 0)],
    )


def test_hourly_p95_latency_uses_nearest_rank(spark):
    rows = [tick(delay=4)] * 17 + [
        tick(delay=5),
        tick(delay=10),
        tick(HOUR - 1, delay=37),
    ]
    report = tick_quality.hourly_quality_report(
        tick_frame(spark, *rows, quote(HOUR, 94.0, 105.0))
    )
    expected = [
        (AAA, NOON, 20, 17, 1, 1, 1, 0, 6.0, 10),
        (AAA, at(HOUR), 1, 0, 0, 0, 1, 1, 1.0, 1),
    ]
    assert_same_rows(report, expected)


def test_duplicates_conflict_only_if_quotes_or_volumes_differ(spark):
    quote_conflicts = [tick(0, delay=2), tick(0, delay=2), tick(0, delay=1, bid=50.0)]
    volume_conflicts = [tick(1), tick(1, volume_24h=11.0)]
    exact_duplicates = [tick(2, volume_24h=math.nan)] * 2
    assert_same_rows(
        tick_quality.conflicting_duplicates(
            tick_frame(spark, *quote_conflicts, *volume_conflicts, *exact_duplicates)
        ),
        [(2, AAA, NOON, 100.0, 3, 2, 2, True), (3, AAA, at(1), 100.0, 2, 2, 2, False)],
    )


def test_sweep_thresholds_are_exclusive(spark):
    rows = [
        tick(0, delay=4),
        tick(0, delay=4),
        tick(1, delay=5),
        quote(60, 99.5, 100.5),
    ]
    sweep = tick_quality.gate_threshold_sweep(tick_frame(spark, *rows), (5, 10), (1, 5))
    expected = [
        (5, 1, 1, 1 / 3, 1),
        (5, 5, 2, 2 / 3, 2),
        (10, 1, 2, 2 / 3, 1),
        (10, 5, 3, 1.0, 2),
    ]
    assert_same_rows(sweep.drop("product_id"), expected)


def test_lateness_is_measured_against_ticks_ingested_strictly_earlier(spark):
    arrivals = [(1000, 0), (0, 0), (940, 1), (939.5, 1), (640, 2), (339, 2)]
    rows = [
        tick(second, None, ingestion_time=at(arrival)) for second, arrival in arrivals
    ]
    assert_same_rows(
        tick_quality.late_tick_audit(tick_frame(spark, *rows)).drop("frontier"),
        [(3, 60.5, False, False), (4, 360.0, False, False), (5, 661.0, True, True)],
    )


def test_spike_detection_requires_full_and_recent_lookback(spark):
    prices = [
        (0, 100.0),
        (1, 500.0),
        (2, 100.0),
        (900, 110.0),
        (901.5, 300.0),
        (902, 111.0),
    ]
    spikes = tick_quality.price_spike_ticks(
        tick_frame(spark, *(tick(*p) for p in prices)), 3
    )
    assert_same_rows(spikes, [(3, AAA, at(900), 110.0, 100.0, 10.0)])


def test_open_and_close_are_ordered_by_event_time_then_first_duplicate_id(spark):
    prices = [
        (59, 4.0),
        (0, 2.0),
        (0, 1.0),
        (59, 3.0),
        (59, 4.0),
        (60, 9.0),
        (30, math.inf),
    ]
    bars = candles.true_ohlc_bars(
        tick_frame(spark, *(tick(*p, bid=None) for p in prices))
    )
    minute_bars = [
        ("1m", NOON, 2.0, 4.0, 1.0, 3.0, 4),
        ("1m", at(60), 9.0, 9.0, 9.0, 9.0, 1),
    ]
    coarse_bars = [
        (resolution, NOON, 2.0, 9.0, 1.0, 9.0, 5) for resolution in ("5m", "15m")
    ]
    assert_same_rows(bars.drop("product_id"), minute_bars + coarse_bars)


def test_traded_volume_is_null_after_a_gap_and_resets_at_midnight(spark):
    volumes = [
        (0, 10.0),
        (300, 14.0),
        (600, 12.0),
        (1200, 20.0),
        (12 * HOUR, 3.0),
        (1, math.nan),
    ]
    ticks = tick_frame(
        spark, *(tick(second, volume_24h=volume) for second, volume in volumes)
    )
    assert_same_rows(
        candles.traded_volume_bars(ticks).select("day_volume", "traded_volume"),
        [(10.0, None), (14.0, 4.0), (14.0, 0.0), (20.0, None), (3.0, 3.0)],
    )


def test_tick_count_bars_span_time_gaps_and_allow_partial_last_bar(spark):
    ticks = tick_frame(
        spark, tick(0, 5.0), tick(0, 5.0), tick(10**6, 3.0), tick(10**6, 4.0)
    )
    assert_same_rows(
        candles.tick_count_bars(ticks, size=2).drop("product_id", "last_time"),
        [(1, NOON, 5.0, 5.0, 3.0, 3.0, 2), (2, at(10**6), 4.0, 4.0, 4.0, 4.0, 1)],
    )


def test_range_bar_closes_on_trade_that_reaches_span_ratio(spark):
    ticks = tick_frame(
        spark, *(tick(*args) for args in enumerate([4.0, 7.0, 3.5, 5.0, 9.0]))
    )
    bars = candles.range_bars(ticks, span_ratio=2).drop(
        "product_id", "first_time", "last_time"
    )
    assert_same_rows(
        bars, [(1, 4.0, 7.0, 3.5, 3.5, 3, True), (2, 5.0, 9.0, 5.0, 9.0, 2, False)]
    )


def test_daily_movers_rank_by_last_trade_and_break_ties_by_product_id(spark):
    trades = [
        ("B", 0, 900.0),
        ("B", 0, 150.0),
        ("A", 1, 150.0),
        ("C", 0, 100.0),
        ("D", 0, 75.0),
    ]
    rows = (
        tick(second, price, product_id=name, open_24h=100.0)
        for name, second, price in trades
    )
    movers = candles.daily_movers(tick_frame(spark, *rows))
    expected = [
        ("gainer", 1, "A", 50.0),
        ("gainer", 2, "B", 50.0),
        ("loser", 1, "D", -25.0),
    ]
    actual = movers.select(
        "trade_date", "side", "mover_rank", "product_id", "change_pct"
    )
    assert_same_rows(actual, [(date(2026, 3, 2), *row) for row in expected])


def test_quote_duration_is_capped_at_one_minute_and_split_across_windows(spark):
    rows = [
        quote(0, 1.0, 1.0),
        quote(0, 9.0, 11.0),
        quote(280, 18.0, 22.0),
        quote(290, 3.0, 2.0),
    ]
    assert_same_rows(
        microstructure.time_weighted_quotes(tick_frame(spark, *rows)),
        [(AAA, NOON, 80.0, 12.5, 2.5), (AAA, at(300), 40.0, 20.0, 4.0)],
    )


def test_trade_at_mid_price_is_classified_by_last_price_change(spark):
    prices = [
        (0, 100.0),
        (1, 101.0),
        (900, 100.0),
        (901, 100.0),
        (902, 99.0),
        (903, 100.0),
    ]
    ticks = tick_frame(
        spark, *(quote(second, 99.0, 101.0, price) for second, price in prices)
    )
    expected = [(AAA, NOON, 1, 0, 1, 1.0), (AAA, at(900), 1, 3, 0, 0.5)]
    assert_same_rows(microstructure.trade_side_flow(ticks), expected)


def test_drift_matches_subsequent_quote_exactly_at_delay(spark):
    ticks = tick_frame(
        spark, quote(0, 100.0, 100.0), quote(5, 125.0, 125.0), quote(10, 50.0, 50.0)
    )
    assert_same_rows(
        microstructure.quote_drift_by_delay(ticks, (4, 5, 10)).drop("product_id"),
        [(4, 3, 0, None, None), (5, 3, 2, 4250.0, 6000.0), (10, 3, 2, 5500.0, 6000.0)],
    )


def test_drift_skips_invalid_quotes_and_deduplicates_by_event_time(spark):
    invalid = [tick(1, product_id=None), tick(event_time=None), tick(2, bid=None)]
    invalid += [quote(3, math.nan, 100.0), quote(4, 101.0, 100.0)]
    duplicates = [quote(0, 100.0, 100.0) | {"tick_id": 50}] * 2
    tied = [
        quote(5, 150.0, 150.0) | {"tick_id": 61},
        quote(5, 300.0, 300.0) | {"tick_id": 60},
    ]
    ticks = tick_frame(spark, *invalid, *duplicates, *tied, tick(product_id=" "))
    assert_same_rows(
        microstructure.quote_drift_by_delay(ticks, (5,)),
        [(AAA, 5, 2, 1, 5000.0, 5000.0), ("", 5, 1, 0, None, None)],
    )
    assert microstructure.quote_drift_by_delay(tick_frame(spark)).isEmpty()
