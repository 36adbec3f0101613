"""Test time bar aggregation, rollups and versioning."""

import math
from datetime import datetime

import pytest

from tests.builders import NOON, at, bar, bar_frame, tick, tick_frame
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.config import FIFTEEN_MINUTES, ONE_MINUTE, RESOLUTIONS, Resolution
from tickwright.operators import bars


def test_bar_date_and_key_derive_from_window_start(spark):
    last_second = (
        datetime.fromisoformat("2025-12-31T23:59:59+00:00") - NOON
    ).total_seconds()
    ticks = tick_frame(spark, tick(last_second, 100.0), tick(last_second + 0.9, 101.0))
    assert collect_single_row(bars.ticks_to_bars(ticks, [FIFTEEN_MINUTES])) == {
        "resolution": "15m",
        "product_id": "AAA-ORV",
        "avg_price": 100.5,
        "min_price": 100.0,
        "max_price": 101.0,
        "tick_count": 2,
        "total_volume": 20.0,
        "window_start_ts": "2025-12-31T23:45:00",
        "window_end_ts": "2026-01-01T00:00:00",
        "year": 2025,
        "month": 12,
        "day": 31,
        "doc_id": "AAA-ORV_2025-12-31T23:45:00",
    }


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    ticks = tick_frame(spark, tick(0), tick(59.999999), tick(60), tick(180))
    minute_bars = bars.ticks_to_bars(ticks, [ONE_MINUTE])
    assert collect_column(minute_bars, "tick_count", "window_start_ts") == [2, 1, 1]


def test_deduplication_runs_after_validation_and_before_quality_filter(spark):
    wide_spread_tick = tick(0, bid=50.0)
    invalid_tick = tick(60, bid=None)
    ticks = tick_frame(
        spark, wide_spread_tick, tick(0, delay=2), invalid_tick, tick(60, delay=2)
    )
    minute_bars = bars.ticks_to_bars(ticks, [ONE_MINUTE])
    assert collect_column(minute_bars, "window_start_ts") == ["2026-03-02T12:01:00"]


@pytest.mark.parametrize(
    "resolutions", [RESOLUTIONS, [Resolution("40s", 40), ONE_MINUTE]]
)
def test_multi_resolution_bars_match_single_resolution_bars(spark, resolutions):
    rows = [tick(n * 7.3 - 900, 100.0 + n % 13) for n in range(300)]
    ticks = tick_frame(spark, *rows, tick(volume_24h=math.nan))
    all_bars = bars.to_stored_bars(bars.multi_resolution_bars(ticks, resolutions))
    for resolution in resolutions:
        expected = bars.to_stored_bars(bars.bars(ticks, resolution))
        assert_same_rows(bars.filter_resolution(all_bars, resolution.label), expected)


def test_rollup_weights_valid_minute_bars_by_tick_count(spark):
    stored_bars = bar_frame(
        spark,
        bar(at(0), 100.0, tick_count=3),
        bar(at(60), 200.0, total_volume=math.nan),
        bar(at(120), math.nan),
        bar(at(0), 900.0, "5m"),
    )
    hour_bar = collect_single_row(
        bars.filter_resolution(bars.rollup_minute_bars(stored_bars), "1h")
    )
    assert (hour_bar["avg_price"], hour_bar["min_price"], hour_bar["max_price"]) == (
        125,
        99,
        201,
    )
    assert (
        hour_bar["tick_count"],
        hour_bar["total_volume"],
        hour_bar["minute_count"],
    ) == (4, 10, 2)


def test_most_complete_version_can_differ_from_last_written(spark):
    counts = enumerate([5, 5, 2])
    history = bar_frame(
        spark, *(bar(NOON, batch_id=n, tick_count=count) for n, count in counts)
    )
    assert collect_single_row(bars.most_complete_versions(history))["batch_id"] == 1
    assert collect_single_row(bars.last_written_versions(history))["batch_id"] == 2


def test_resolution_requires_positive_duration():
    with pytest.raises(ValueError, match="positive"):
        Resolution("never", 0)
