"""Test tick enrichment, quality scoring and filtering."""

import math

import pytest

from tests.builders import tick, tick_frame
from tests.compare import collect_column, collect_single_row
from tickwright.config import QualityRules, QualityTier
from tickwright.operators import scoring


def test_spread_pct_is_relative_to_trade_price(spark):
    scored = collect_single_row(
        scoring.score_ticks(tick_frame(spark, tick(price=200.0, bid=99.0, ask=103.0)))
    )
    assert (scored["spread"], scored["spread_pct"], scored["mid_price"]) == (4, 2, 101)


def test_latency_truncates_timestamps_to_seconds_before_subtracting(spark):
    ticks = tick_frame(
        spark, tick(0.9, delay=4.1), tick(0, delay=4.9), tick(0.1, delay=-0.2)
    )
    assert collect_column(
        scoring.with_latency(ticks), "latency_seconds", "tick_id"
    ) == [5, 4, -1]


@pytest.mark.parametrize(
    ("latency", "spread_pct", "score", "is_suspicious"),
    [
        (-3, 0.5, 100, False),
        (4, 0.5, 100, False),
        (5, 0.5, 80, False),
        (4, 1, 80, False),
        (10, 0.5, 50, False),
        (4, 5, 50, False),
        (29, 9.5, 50, False),
        (30, 0.5, 0, False),
        (0, 10, 0, False),
        (0, 10.5, 0, True),
        (0, math.nan, 0, True),
    ],
)
def test_latency_and_spread_thresholds_are_exclusive(
    spark, latency, spread_pct, score, is_suspicious
):
    ticks = tick_frame(spark, tick(delay=latency, bid=95.0, ask=95.0 + spread_pct))
    scored = collect_single_row(scoring.score_ticks(ticks))
    assert (scored["quality_score"], scored["is_suspicious_spread"]) == (
        score,
        is_suspicious,
    )
    assert scoring.score_and_filter_ticks(ticks).count() == (score >= 50)


def test_custom_rules_apply_to_score_and_spread_filters(spark):
    rules = QualityRules(
        (QualityTier(1, 600, 50),), min_score=1, suspicious_spread_pct=2
    )
    ticks = tick_frame(spark, tick(delay=599), tick(delay=600), tick(bid=97.0))
    assert collect_column(scoring.score_and_filter_ticks(ticks, rules), "tick_id") == [
        0
    ]


@pytest.mark.parametrize(
    ("min_score", "limit"), [(0, math.inf), (50, 30), (80, 10), (101, -math.inf)]
)
def test_latency_limit_comes_from_lowest_passing_tier(min_score, limit):
    assert QualityRules(min_score=min_score).latency_limit_seconds == limit
