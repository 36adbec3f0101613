"""Tests for the feed, log, store and dashboard audits, using hand-computed expected results."""

import math

from tests.builders import (
    NOON,
    at,
    bar,
    bar_frame,
    frame,
    label,
    message,
    record,
    tick,
    ticker,
)
from tests.compare import assert_same_rows
from tickwright.analytics import store_audits, transport, viewers
from tickwright.schemas import CHART_REQUEST, FEED_MESSAGE, LOG_RECORD, SUBSCRIPTION

AAA = "AAA-ORV"


def chart_requests(spark, *requests: float | dict):
    """Build requests for one viewer and chart from offsets in seconds or field overrides."""
    defaults = {"viewer_id": 1, "symbol": AAA, "resolution": "1m", "requested_at": NOON}
    overrides = (
        req if isinstance(req, dict) else {"requested_at": at(req)} for req in requests
    )
    return frame(spark, CHART_REQUEST, (defaults | override for override in overrides))


def test_offset_gaps_are_detected_per_partition(spark):
    offsets = [(0, 7), (0, 8), (0, 12), (1, 10)]
    records = (
        record(tick(n), log_partition=partition, log_offset=n)
        for partition, n in offsets
    )
    gaps = transport.log_offset_gaps(frame(spark, LOG_RECORD, records))
    assert_same_rows(gaps, [(0, 9, 11, 3, at(9), at(13))])


def test_key_audit_detects_partition_and_product_mismatches(spark):
    mismatched = {"record_value": b'{"product_id":"B"}'}
    misrouted = {"log_partition": 1}
    overrides = [
        mismatched,
        {},
        misrouted,
        {"record_key": None},
        {"record_key": b"\xff"} | mismatched,
    ]
    records = (record(tick(), record_value=None) | override for override in overrides)
    audit = transport.log_key_audit(frame(spark, LOG_RECORD, records))
    assert_same_rows(audit, [(AAA, 3, 18, 2, 1, 1), (None, 2, 18, 1, 0, 1)])


def test_every_product_gets_a_subscription_status(spark):
    payloads = [
        ticker(),
        ticker(price="0"),
        ticker(product_id="B", time=""),
        ticker(product_id="b"),
    ]
    subscriptions = frame(
        spark, SUBSCRIPTION, ({"product_id": name} for name in (AAA, "B", "C"))
    )
    messages = frame(spark, FEED_MESSAGE, map(message, payloads))
    expected = [
        (AAA, "flowing", 2, 1),
        ("B", "incomplete", 1, 0),
        ("b", "unsubscribed", 1, 1),
    ]
    coverage = transport.subscription_coverage(messages, subscriptions).drop("last_at")
    assert_same_rows(coverage, [*expected, ("C", "silent", 0, 0)])


def test_connection_health_reports_last_error_and_max_idle_time(spark):
    errors = [
        message(f'{{"type":"error","message":"{text}"}}', 9.5) for text in ("z", "a")
    ]
    non_errors = [
        message(ticker(), 2),
        message(None, 1),
        message('{"type":"subscriptions"}', 0),
    ]
    non_errors.append(message('{"type":"Subscriptions"}') | {"connection_id": 2})
    health = transport.feed_connection_health(
        frame(spark, FEED_MESSAGE, errors + non_errors)
    )
    expected = [
        (1, at(9.5), 5, 1, 2, True, "a", 7.5),
        (2, at(1), 1, 0, 0, False, None, None),
    ]
    assert_same_rows(health.drop("first_at"), expected)


def test_stores_are_reconciled_as_of_snapshot_time(spark):
    history = [bar(at(60 * n), tick_count=2, total_volume=math.nan) for n in range(5)]
    history.append(bar(at(240), tick_count=9, batch_id=1, emitted_at=at(245.5)))
    overrides = {
        1: {"tick_count": 1},
        2: {"tick_count": 3},
        3: {"tick_count": None},
        4: {},
    }
    serving = [history[n] | override for n, override in overrides.items()] + [
        bar(at(-60)),
        bar(at(300)),
    ]
    stores = bar_frame(spark, *serving), bar_frame(spark, *history)
    assert_same_rows(
        store_audits.reconcile_bar_stores(*stores, at(245)).drop(
            "resolution", "product_id"
        ),
        [
            (label(at(0)), "missing_in_serving", None, 2),
            (label(at(60)), "serving_behind", 1, 2),
            (label(at(120)), "serving_ahead", 3, 2),
            (label(at(180)), "values_differ", None, 2),
            (label(at(300)), "missing_in_history", 1, None),
        ],
    )


def test_coarse_bars_are_compared_with_latest_minute_bar_versions(spark):
    consistent_bars = [
        bar(NOON, tick_count=2),
        bar(NOON, batch_id=1),
        bar(at(240), math.nan),
    ]
    consistent_bars.append(bar(NOON, resolution="5m", tick_count=3, max_price=math.nan))
    minute_bars = [bar(at(second)) for second in (300, 600, 900)]
    coarse_bars = [bar(at(300), 101.0, "5m"), bar(at(600), 1.0, "5m", tick_count=2)]
    history = bar_frame(
        spark,
        *consistent_bars,
        *minute_bars,
        *coarse_bars,
        bar(at(1200), resolution="5m"),
    )
    findings = store_audits.resolution_consistency(history).filter("resolution = '5m'")
    mismatched = [("range_differs", 1, 1), ("count_differs", 2, 1)]
    missing = [("no_coarse_bar", None, 1), ("no_minute_bars", 1, None)]
    assert_same_rows(
        findings.select("finding", "coarse_ticks", "minute_ticks"), mismatched + missing
    )


def test_settling_report_counts_retries_and_revisions_after_window_end(spark):
    revisions = [bar(NOON), bar(NOON), bar(NOON, batch_id=1, emitted_at=at(62.5))]
    report = store_audits.bar_settling_report(
        bar_frame(spark, *revisions, bar(at(60), emitted_at=at(120)))
    )
    assert_same_rows(report, [("1m", NOON, 2, 3, 1, 1, 2.5)])


def test_gap_counts_as_outage_only_when_no_product_has_a_bar(spark):
    product_bars = [bar(at(0)), bar(at(60), avg_price=None), bar(at(300))]
    other_bars = [bar(at(120), product_id="B"), bar(at(180), resolution="5m")]
    gaps = store_audits.bar_gaps(bar_frame(spark, *product_bars, *other_bars))
    assert_same_rows(gaps, [(AAA, at(120), at(300), 3, 2)])


def test_chart_request_lookback_bounds_are_inclusive(spark):
    serving = bar_frame(spark, bar(NOON), bar(at(7200), 5.0, min_price=0.0))
    unmatched = [{"symbol": "aaa-orv"}, *[{"request_id": 9, "resolution": None}] * 2]
    responses = viewers.answer_chart_requests(
        chart_requests(spark, 7199.9, 7200, 7200.1, *unmatched), serving
    )
    assert_same_rows(
        responses.select("request_id", "bar_count", "candle_count", "price"),
        [
            (0, 1, 1, 100.0),
            (1, 2, 1, 5.0),
            (2, 1, 0, 5.0),
            (3, 0, 0, None),
            (9, 0, 0, None),
        ],
    )


def test_replay_uses_latest_window_as_of_request_time(spark):
    late_revision = bar(NOON, 500.0, batch_id=2, emitted_at=at(70))
    history = bar_frame(spark, bar(NOON), bar(at(60), 90.0, batch_id=1), late_revision)
    replayed = viewers.replay_viewer_prices(
        chart_requests(spark, 4, 5, 75.5, 7260, 7261), history
    )
    assert_same_rows(
        replayed.select("request_id", "price", "age_seconds", "price_up"),
        [(1, 100.0, 0.0, True), (2, 90.0, 10.5, False), (3, 90.0, 7195.0, True)],
    )


def test_session_ends_when_inactivity_gap_exceeds_timeout(spark):
    sessions = viewers.viewer_sessions(
        chart_requests(spark, 0, 30, 60.5, {"request_id": 0})
    )
    assert_same_rows(sessions, [(1, NOON, at(30), 2), (1, at(60.5), at(60.5), 1)])


def test_revisions_are_compared_across_windows_and_nan_sorts_highest(spark):
    first_window = [
        bar(NOON, math.nan, tick_count=2),
        *[bar(NOON, 5.0, batch_id=1)] * 2,
    ]
    directions = viewers.revision_price_direction(
        bar_frame(spark, *first_window, bar(at(600), 9.0))
    )
    assert_same_rows(
        directions.select("price", "previous_price", "price_up"),
        [(5.0, None, True), (math.nan, 5.0, True), (9.0, math.nan, False)],
    )
