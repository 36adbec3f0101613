"""Check built-in queries with no SQL equivalent against brute-force results and error bounds."""

import bisect
import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_by_product
from tests.compare import assert_same_rows, collect_rows
from tickwright.plans import bars, estimates, streams
from tickwright.plans import sql_parts as sql

SERVING_PRICES_SQL = f"SELECT product_id, window_start_ts, price FROM {sql.minute_prices('serving_bars')}"
HISTORY_PRICES_SQL = f"SELECT product_id, window_start_ts, price FROM {sql.minute_prices(sql.FINAL_VERSIONS)}"
RETURNS_SQL = f"SELECT * FROM {sql.minute_returns('serving_bars')}"
OFFSET_SQL = "abs(epoch_us(ingestion_time) - epoch_us(event_time))"
ON_TIME_TRADES_SQL = f"{sql.TRADES} WHERE {OFFSET_SQL} <= 3e7"


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


@parametrize_query(streams.stream_dedupe_ticks)
def test_stream_deduplication_emits_one_input_row_per_trade(market, result):
    columns = ", ".join(result.column_names)
    candidates = set(
        collect_rows(
            market.sql(f"SELECT {columns} FROM {sql.TRADES} WHERE {OFFSET_SQL} <= 6e7")
        )
    )
    emitted = collect_rows(result)
    assert sorted(row[:3] for row in emitted) == sorted({row[:3] for row in candidates})
    by_id = {row[3]: row for row in candidates}
    assert_same_rows(emitted, [by_id[row[3]] for row in emitted])


@parametrize_query(estimates.approx_latency_quantiles)
def test_latency_quantiles_are_within_rank_error(market, result):
    latency = "epoch_us(ingestion_time) - epoch_us(event_time)"
    groups = group_by_product(
        collect_rows(
            market.sql(
                f"SELECT unnest([product_id, NULL]), {latency} FROM {sql.TICKS_WITH_KEYS}"
            )
        )
    )
    assert Counter(row[:2] for row in collect_rows(result)) == {
        (p, r): 1 for p in groups for r in (50, 90, 99)
    }
    for product, rank, count, estimate in collect_rows(result):
        assert count == len(groups[product])
        assert (
            bisect.bisect_left(groups[product], (estimate,)) / count
            <= rank / 100 + 0.005
        )
        assert (
            bisect.bisect_right(groups[product], (estimate,)) / count
            >= rank / 100 - 0.005
        )


@parametrize_query(estimates.approx_spread_rollup)
def test_spread_percentiles_are_within_one_percent(market, result):
    sorted_spreads = f"list({sql.SPREAD_PCT} ORDER BY {sql.SPREAD_PCT})"
    exact_sql = f"""
        SELECT product_id, event_time::DATE, count(*),
            {sorted_spreads}[(50 * count(*) + 99) // 100], {sorted_spreads}[(95 * count(*) + 99) // 100]
        FROM {sql.TRADES} WHERE {sql.positive("bid", "ask")} AND bid <= ask GROUP BY 1, 2"""
    assert_same_rows(result, market.sql(exact_sql), tolerance=0.01)


@parametrize_query(estimates.approx_distinct_ticks)
def test_distinct_estimates_are_within_two_percent(market, result):
    exact_sql = f"""
        SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, ingestion_time) END,
            count(*), count(DISTINCT (product_id, event_time, price))
        FROM {sql.TRADES}, unnest(['hour', 'day', 'all']) grains(grain) GROUP BY 1, 2"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(market.sql(exact_sql))}
    assert_same_rows([row[:3] for row in collect_rows(result)], exact_counts)
    for *period, count, estimate in collect_rows(result):
        assert estimate <= count
        assert estimate == pytest.approx(exact_counts[*period, count], rel=0.02, abs=3)


@parametrize_query(estimates.approx_busy_price_levels)
def test_busy_price_levels_match_exact_heavy_hitters(market, result):
    levels = market.sql(
        f"SELECT product_id, floor(100 * ln(price))::INT FROM {sql.TRADES}"
    )
    counts = Counter(collect_rows(levels))
    assert_same_rows(
        result, [(*key, n) for key, n in counts.items() if n * 500 >= counts.total()]
    )


@parametrize_query(estimates.fit_return_autoregression)
def test_autoregression_matches_least_squares(market, result):
    expected = []
    for product, rows in group_by_product(
        collect_rows(market.sql(RETURNS_SQL))
    ).items():
        returns_by_start = dict(rows)
        lagged = [
            [returns_by_start.get(start - 60 * lag) for lag in range(3)]
            for start in returns_by_start
        ]
        samples = np.array([row for row in lagged if None not in row]).reshape(-1, 3)
        design = np.column_stack([np.ones(len(samples)), samples[:, 1:]])
        if len(samples) >= 30 and np.linalg.matrix_rank(design) == 3:
            weights, residual, *_ = np.linalg.lstsq(design, samples[:, 0])
            expected.append(
                (product, len(samples), *weights, math.sqrt(residual[0] / len(samples)))
            )
    assert expected
    assert_same_rows(result, expected, tolerance=1e-7)


@parametrize_query(estimates.fit_volatility_model)
def test_garch_fits_are_consistent_and_no_worse_than_grid_search(market, result):
    grouped = group_by_product(collect_rows(market.sql(RETURNS_SQL)))
    returns = {
        product: np.array([value for _, value in rows])
        for product, rows in grouped.items()
    }
    eligible = [
        product
        for product, values in returns.items()
        if len(values) >= 50 and values.any()
    ]
    assert sorted(result["product_id"].to_pylist()) == sorted(eligible)
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 120), np.linspace(0, 1, 120) ** 2
    )
    for product, count, base_variance, alpha, beta, *fit_stats in collect_rows(result):
        values = returns[product]
        assert (count, base_variance) == (
            len(values),
            pytest.approx(np.mean(values**2)),
        )
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert fit_stats == pytest.approx(
            brute_force.garch(values, alpha, beta), rel=1e-9
        )
        grid_likelihoods, _ = brute_force.garch(
            values, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        assert fit_stats[0] >= grid_likelihoods.max() - 0.1


@parametrize_query(estimates.return_factors)
def test_factors_are_the_leading_principal_components(market, result):
    returns = market.sql(
        f"{RETURNS_SQL} QUALIFY count(*) OVER (PARTITION BY product_id) >= 30"
    ).to_pandas()
    matrix = returns.pivot(
        index="start", columns="product_id", values="log_return"
    ).fillna(0)
    variances, vectors = np.linalg.eigh(np.cov(matrix.T))
    vectors *= np.sign(vectors.sum(axis=0))
    expected = [
        (product, factor, vectors[index, -factor], variances[-factor] / variances.sum())
        for index, product in enumerate(matrix.columns)
        for factor in (1, 2, 3)
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


@parametrize_query(estimates.cluster_market_regimes)
def test_regimes_have_low_inertia_and_are_numbered_by_activity(market, result):
    features_sql = f"""
        SELECT product_id, window_start_ts, ln(tick_count),
            ln(1 + 10000 * (max_price / min_price - 1))
        FROM serving_bars WHERE resolution = '5m' AND min_price <= max_price
            AND {sql.positive("tick_count", "min_price", "max_price")}"""
    assert_same_rows(result.drop_columns("regime"), market.sql(features_sql))
    actual = result.to_pandas()
    assert list(actual.groupby("regime")["activity"].mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    points = actual[["activity", "swing"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    inertia = brute_force.scatter(points, actual["regime"].to_numpy())
    assert inertia <= 1.02 * brute_force.min_kmeans_inertia(points, 4)


@parametrize_query(estimates.predict_bar_direction)
def test_direction_model_beats_base_rate_on_holdout(market, result):
    examples = market.sql(f"""
        SELECT product_id, window_start_ts, price >= lag(price) OVER series AS price_up
        FROM {sql.minute_prices(sql.FINAL_VERSIONS)}
        WINDOW series AS (PARTITION BY product_id ORDER BY start)
        QUALIFY start - lag(start, 3) OVER series = 180""").to_pandas()
    is_training = examples["window_start_ts"] < "2026-01-01T11:00:00"
    assert_same_rows(
        result.drop_columns("prob_up"), examples[~is_training].itertuples(index=False)
    )
    labels, probability = (
        result[name].to_numpy().astype(float) for name in ("price_up", "prob_up")
    )
    assert ((0 <= probability) & (probability <= 1)).all()
    base_rate = examples["price_up"][is_training].mean()
    assert np.mean((probability - labels) ** 2) <= 0.98 * np.mean(
        (base_rate - labels) ** 2
    )


@parametrize_query(estimates.forecast_tick_load)
def test_load_model_beats_naive_forecast(market, result):
    holdout = market.sql(f"""
        SELECT product_id, window_start_ts, tick_count,
            abs(tick_count - lag(tick_count) OVER series) AS miss
        FROM {sql.FINAL_VERSIONS} WHERE resolution = '1m'
        WINDOW series AS (PARTITION BY product_id ORDER BY window_start_ts)
        QUALIFY {sql.BAR_START} - lag({sql.BAR_START}) OVER series = 60
            AND window_start_ts >= '2026-01-01T11:00:00'""")
    assert_same_rows(
        result.drop_columns("forecast_ticks"), holdout.drop_columns("miss")
    )
    forecast = result["forecast_ticks"].to_numpy()
    assert (np.isfinite(forecast) & (forecast >= 0)).all()
    mae = np.abs(forecast - result["tick_count"].to_numpy()).mean()
    assert mae <= 0.95 * holdout["miss"].to_numpy().mean()


@parametrize_query(estimates.score_tick_anomalies)
def test_every_valid_trade_has_finite_anomaly_score(market, result):
    valid_trades_sql = f"(SELECT * FROM {sql.TRADES} WHERE {sql.positive('bid', 'ask')} AND bid <= ask)"
    expected = market.sql(
        f"SELECT tick_id FROM {sql.deduplicate_trades(valid_trades_sql, 'tick_id')}"
    )
    assert_same_rows(result.select(["tick_id"]), expected)
    assert np.isfinite(result["anomaly_score"].to_numpy()).all()
    assert result["is_anomaly"].to_numpy().mean() < 0.1
