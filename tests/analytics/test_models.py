"""Test that models recover injected signals, handle degenerate input and avoid look-ahead bias."""

import math
import random

import numpy as np
import pytest

from tests.builders import at, bar, bar_frame, tick, tick_frame
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.models import (
    anomalies,
    autoregression,
    factors,
    forecasts,
    regimes,
    volatility,
)


def price_bars(returns, product_id="AAA-ORV") -> list[dict]:
    """Build one-minute bars from log returns, with tick counts scaled by the absolute return."""
    bars, price = [], 100.0
    for minute, log_return in enumerate([0, *returns]):
        price *= math.exp(log_return)
        tick_count = 1 + int(abs(log_return) * 5000)
        bars.append(
            bar(at(60 * minute), price, product_id=product_id, tick_count=tick_count)
        )
    return bars


def random_returns(count: int, seed: int) -> list[float]:
    rng = random.Random(seed)
    return [rng.gauss(0, 0.002) for _ in range(count)]


def test_detects_injected_anomalies_against_per_product_baselines(spark):
    rng = random.Random(1)

    def make_baseline_tick(second, product_id, half_spread):
        price = 100 + rng.gauss(0, 0.02)
        quote = {"bid": price - half_spread, "ask": price + half_spread}
        return tick(
            second, price, rng.uniform(0.5, 1.5), product_id=product_id, **quote
        )

    ticks = [
        make_baseline_tick(n, name, half_spread)
        for name, half_spread in (("TIGHT", 0.01), ("WIDE", 1))
        for n in range(300)
    ]
    ticks[50] |= {"bid": 99.0, "ask": 101.0}
    ticks[100] |= {"ingestion_time": at(100 + 25)}
    ticks[150] |= {"price": 101.0}
    scored = anomalies.score_tick_anomalies(tick_frame(spark, *ticks))
    assert_same_rows(
        scored.filter("is_anomaly").select("tick_id", "main_cause"),
        [(50, "spread"), (100, "latency"), (150, "move")],
    )


@pytest.mark.parametrize(
    ("model", "forecast"),
    [
        (forecasts.predict_bar_direction, "prob_up"),
        (forecasts.forecast_tick_load, "forecast_ticks"),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_bars(spark, model, forecast):
    def forecast_through_change_point(future_returns):
        bars = price_bars(random_returns(130, seed=2) + future_returns)
        scored = model(bar_frame(spark, *bars), at(60 * 100))
        truncated = scored.filter(
            scored.window_start_ts <= bars[131]["window_start_ts"]
        )
        return collect_column(truncated, forecast, "window_start_ts")

    baseline = forecast_through_change_point(random_returns(20, seed=3))
    assert len(baseline) == 32
    assert forecast_through_change_point([0.05] * 20) == pytest.approx(
        baseline, rel=1e-6
    )


def test_forecasts_fall_back_on_empty_or_constant_training_data(spark):
    flat_bars = bar_frame(spark, *price_bars([0] * 8))
    assert set(
        collect_column(forecasts.predict_bar_direction(flat_bars, at(0)), "prob_up")
    ) == {0.5}
    assert set(
        collect_column(forecasts.predict_bar_direction(flat_bars, at(400)), "prob_up")
    ) == {1}
    for cutoff in (at(0), at(400)):
        assert set(
            collect_column(
                forecasts.forecast_tick_load(flat_bars, cutoff), "forecast_ticks"
            )
        ) == {1}


def test_load_model_is_robust_to_one_corrupt_tick_count(spark):
    bars = [
        bar(at(60 * n), tick_count=10**12 if n == 40 else 20 + n % 3)
        for n in range(200)
    ]
    forecast = forecasts.forecast_tick_load(bar_frame(spark, *bars), at(60 * 150))
    assert collect_column(forecast, "forecast_ticks") == pytest.approx([21] * 50, abs=2)


def test_load_model_fits_extreme_recurring_bursts(spark):
    bars = [bar(at(60 * n), tick_count=2500 if n % 2 else 1) for n in range(200)]
    forecast = forecasts.forecast_tick_load(bar_frame(spark, *bars), at(60 * 150))
    predictions = collect_column(forecast, "forecast_ticks", "window_start_ts")
    assert predictions == pytest.approx([1, 2500] * 25, rel=0.05)


def test_factors_with_near_equal_variances_converge_or_raise(spark):
    rng = np.random.default_rng(6)
    samples = rng.normal(size=(90, 60))
    scores = np.linalg.qr(samples - samples.mean(axis=0))[0]
    loadings = np.linalg.qr(samples[:60])[0]
    variances = np.append([1, 0.999, 0.998, 0.997], np.linspace(0.99, 0.1, 56))
    returns = 0.01 * scores * np.sqrt(variances) @ loadings.T
    series = (price_bars(column, f"P{n:02}") for n, column in enumerate(returns.T))
    bars = bar_frame(spark, *(row for rows in series for row in rows))
    third_factor = factors.return_factors(bars).filter("factor = 3")
    assert collect_column(third_factor, "variance_share") == pytest.approx(
        [0.998 / variances.sum()] * 60
    )
    assert abs(
        loadings[:, 2] @ collect_column(third_factor, "loading", "product_id")
    ) == pytest.approx(1, abs=1e-5)
    with pytest.raises(ArithmeticError, match="still moving"):
        factors.return_factors(bars, max_passes=1)


def test_regimes_are_refined_on_all_bars_when_outlier_skews_histogram(
    spark, monkeypatch
):
    monkeypatch.setattr(regimes, "_MAX_CELLS", 1)
    counts = [
        centre + step for centre in (10_000, 10_100, 10_200) for step in range(5)
    ] + [10**18]
    bars = [
        bar(at(300 * n), resolution="5m", tick_count=count)
        for n, count in enumerate(counts)
    ]
    clustered = regimes.cluster_market_regimes(bar_frame(spark, *bars))
    assert collect_column(clustered, "regime", "window_start_ts") == [1] * 5 + [
        2
    ] * 5 + [3] * 5 + [4]


def test_series_without_a_unique_fit_are_excluded(spark):
    flat_bars = price_bars([0] * 60, "FLAT")
    alternating_bars = price_bars([0.01, -0.01] * 30, "SEESAW")
    bars = bar_frame(
        spark,
        *flat_bars,
        *alternating_bars,
        *price_bars(random_returns(60, seed=4), "NOISY"),
    )
    assert collect_column(
        autoregression.fit_return_autoregression(bars), "product_id"
    ) == ["NOISY"]
    assert collect_column(volatility.fit_volatility_model(bars), "product_id") == [
        "NOISY",
        "SEESAW",
    ]


def test_single_product_yields_one_factor_with_unit_loading(spark):
    loading = collect_single_row(
        factors.return_factors(
            bar_frame(spark, *price_bars(random_returns(40, seed=5)))
        )
    )
    assert (loading["factor"], loading["loading"], loading["variance_share"]) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    ("tick_counts", "expected"),
    [
        ([5, 5, 5], [1, 1, 1]),
        ([9, 1, 9], [2, 1, 2]),
        ([1, 10**6, 10**6 + 1, 10**6 + 2], [1, 2, 3, 4]),
    ],
)
def test_low_cardinality_input_gets_one_regime_per_distinct_bar(
    spark, tick_counts, expected
):
    bars = [
        bar(at(300 * n), resolution="5m", tick_count=count)
        for n, count in enumerate(tick_counts)
    ]
    clustered = regimes.cluster_market_regimes(bar_frame(spark, *bars))
    assert collect_column(clustered, "regime", "window_start_ts") == expected
