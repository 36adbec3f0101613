"""Row-by-row reference implementations of sequential algorithms, used to verify Spark results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


def group_by_product(rows: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Group (product, *values) rows into a sorted list of value tuples per product."""
    series = defaultdict(list)
    for product, *values in rows:
        series[product].append(tuple(values))
    return {product: sorted(values) for product, values in series.items()}


def range_bars(trades: list[tuple]) -> Iterator[tuple]:
    """Yield range bars from (time, tick id, price) rows."""
    bar_number, times, prices = 0, [], []
    for row_number, (time, _, price) in enumerate(trades, 1):
        times.append(time)
        prices.append(price)
        is_closed = max(prices) >= min(prices) * 1.005
        if is_closed or row_number == len(trades):
            bar_number += 1
            ohlc = prices[0], max(prices), min(prices), price
            yield bar_number, times[0], time, *ohlc, len(prices), is_closed
            times, prices = [], []


def jump_alerts(trades: list[tuple]) -> Iterator[tuple]:
    """Yield price jump alerts from (time, price) rows, with a 60-second cooldown."""
    last_alert_time = None
    for (prev_time, prev_price), (time, price) in zip(trades, trades[1:]):
        change_pct = (price / prev_price - 1) * 100
        is_jump = (time - prev_time).total_seconds() <= 300 and abs(change_pct) > 2
        if is_jump and (
            last_alert_time is None or (time - last_alert_time).total_seconds() >= 60
        ):
            last_alert_time = time
            yield time, price, prev_price, change_pct


def trend_indicators(bars: list[tuple]) -> Iterator[tuple]:
    """Yield the fast EMA, slow EMA and RSI for each (window start, price) row."""
    fast_ema = slow_ema = prev_price = bars[0][1]
    avg_gain = avg_loss = 0.0
    for ts, price in bars:
        fast_ema += 2 / 13 * (price - fast_ema)
        slow_ema += 2 / 27 * (price - slow_ema)
        avg_gain = (13 * avg_gain + max(price - prev_price, 0)) / 14
        avg_loss = (13 * avg_loss + max(prev_price - price, 0)) / 14
        prev_price = price
        yield ts, price, fast_ema, slow_ema, (
            100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else None
        )


def breakout_trades(bars: list[tuple]) -> Iterator[tuple]:
    """Yield 20-bar breakout trades with a 1% trailing stop from (window start, price) rows."""
    entry_ts = entry_price = peak_price = None
    for i, (ts, price) in enumerate(bars):
        if entry_ts is None:
            if i >= 20 and all(
                price > prev_price for _, prev_price in bars[i - 20 : i]
            ):
                entry_ts = ts
                entry_price = price
                peak_price = price
        elif price <= 0.99 * (peak_price := max(peak_price, price)):
            yield entry_ts, ts, entry_price, price, price / entry_price
            entry_ts = None
    if entry_ts is not None:
        yield entry_ts, None, entry_price, None, None


def min_segment_count(prices: list[float]) -> int:
    """Return the minimum number of constant segments that approximate all prices within 0.5%."""
    count, segment = 1, []
    for price in prices:
        segment.append(price)
        if max(segment) * 0.995 > min(segment) * 1.005:
            count, segment = count + 1, [price]
    return count


def conversion_rates(prices: dict[str, float]) -> list[tuple]:
    """Compute each asset's conversion rate to ORV by breadth-first search over pair prices."""
    rates = {}
    for pair in sorted(prices, reverse=True):
        base, quote = pair.split("-")
        rates[base, quote], rates[quote, base] = prices[pair], 1 / prices[pair]
    routes = {"ORV": (0, None, 1.0)}
    for hops in range(len(rates)):
        for asset, via in sorted(rates):
            if asset not in routes and via in routes and routes[via][0] == hops:
                routes[asset] = (hops + 1, via, rates[asset, via] * routes[via][2])
    return [
        (asset, *routes.get(asset, (None,) * 3))
        for asset in {asset for asset, _ in rates}
    ]


def shortest_path_costs(
    edges: dict[tuple[str, str], float], origin: str
) -> dict[str, float]:
    """Compute shortest path costs from ``origin`` using Bellman-Ford edge relaxation."""
    costs = {origin: 0.0}
    for _ in edges:
        for (source, target), cost in edges.items():
            if source in costs:
                costs[target] = min(costs.get(target, math.inf), costs[source] + cost)
    return costs


def garch(returns: np.ndarray, alpha, beta) -> tuple:
    """Return GARCH(1,1) log-likelihood and next-step volatility for scalar or array parameters."""
    long_run_variance = np.mean(returns**2)
    variance = long_run_variance + 0 * alpha
    log_likelihood = 0
    for value in returns:
        log_likelihood = log_likelihood - (np.log(variance) + value**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares (inertia)."""
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def min_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest inertia across 40 randomly initialized k-means runs."""
    rng = np.random.default_rng(5)
    min_inertia = math.inf
    for _ in range(40):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        min_inertia = min(min_inertia, scatter(points, labels))
    return min_inertia
