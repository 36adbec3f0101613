"""Market regimes: k-means clusters of bars by activity and price range.

With only two features, Spark can aggregate the bars into a 2D histogram of bounded size, on which
many k-means restarts are cheap. This only initializes the centroids. Spark then refines them over
all bars until the inertia (within-cluster sum of squares, stored as ``scatter``) converges.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    floor,
    lit,
    stddev_pop,
    struct,
    var_pop,
)

from tickwright.config import FIVE_MINUTES
from tickwright.functions.numbers import is_finite_positive
from tickwright.operators.bars import filter_resolution
from tickwright.session import cut_lineage

_FEATURES = ["activity", "swing"]
_SCALED = [f"{name}_scaled" for name in _FEATURES]
_CELL = [f"{name}_cell" for name in _FEATURES]

# The initial grid has this many cells along the wider feature. It is refined, up to a bounded
# number of occupied cells, until the within-cell sum of squares is a small fraction of the inertia.
_FIRST_GRID = 128
_REFINEMENT = 4
_MAX_CELLS = 250_000
_MAX_HIDDEN_SHARE = 0.02
_FINEST_GRID = 2**60

_RESTARTS = 24
# Centroids have converged when an iteration reduces the inertia by less than this fraction.
_TOLERANCE = 1e-5


class _Clustering(NamedTuple):
    scatter: float
    centres: np.ndarray


def cluster_market_regimes(
    bars: DataFrame, count: int = 4, resolution: str = FIVE_MINUTES.label
) -> DataFrame:
    """Return the ``activity``, ``swing`` and ``regime`` of each valid bar.

    Regimes are numbered by ascending mean activity. Both features are standardized before
    distances are computed.
    """
    points = (
        filter_resolution(bars, resolution)
        .where(is_finite_positive("tick_count", "min_price", "max_price"))
        .where("min_price <= max_price")
        .selectExpr(
            "product_id",
            "window_start_ts",
            "ln(tick_count) AS activity",
            "ln(1 + 10000 * (max_price / min_price - 1)) AS swing",
        )
    )
    if points.isEmpty():
        return points.withColumn("regime", lit(1))

    scaled, extent = _standardise(points)
    weighted_points = cut_lineage(
        scaled.groupBy(*_SCALED).agg(F.count("*").alias("bars"))
    )
    centroids, means = _refine_centroids(
        weighted_points, _initial_centroids(scaled, extent, count)
    )
    regimes = lit((np.argsort(np.lexsort(means.T[::-1])) + 1).tolist())
    return scaled.select(
        *points.columns,
        regimes[_nearest_centroid(centroids)["cluster"]].alias("regime"),
    )


def _initial_centroids(scaled: DataFrame, extent: float, count: int) -> np.ndarray:
    grid_size = _FIRST_GRID
    while True:
        cells = _histogram(_with_grid_cells(scaled, extent / grid_size))
        best = _k_means(cells[_SCALED].to_numpy(), cells["bars"].to_numpy(float), count)
        is_fine_enough = cells["scatter"].sum() <= _MAX_HIDDEN_SHARE * best.scatter
        can_refine = (
            len(cells) * _REFINEMENT**2 <= _MAX_CELLS and grid_size < _FINEST_GRID
        )
        if is_fine_enough or not can_refine:
            return np.resize(best.centres, (count, len(_SCALED)))
        grid_size *= _REFINEMENT


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared ``distance`` to a point's nearest centroid and its ``cluster`` index."""

    def build_candidate(cluster: int, centroid: list[float]) -> Column:
        distance = sum(
            (col(name) - coord) * (col(name) - coord)
            for name, coord in zip(_SCALED, centroid)
        )
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    return array_min(
        array(*(build_candidate(*pair) for pair in enumerate(centroids.tolist())))
    )


def _refine_centroids(
    weighted_points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points; return the centroids and means of non-empty clusters.

    An empty cluster is reseeded at the point farthest from its nearest centroid, unless all
    distances are zero. Every iteration reduces the inertia, which guarantees termination.
    """
    previous_inertia, weight = np.inf, col("bars")
    while True:
        by_cluster = weighted_points.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).groupBy("nearest.cluster")
        summary = by_cluster.agg(
            array(*(F.sum(weight * col(name)) / F.sum(weight) for name in _SCALED)),
            F.sum(weight * col("nearest.distance")),
            F.max(array("nearest.distance", *_SCALED)),
        )
        nonempty_ids, means, inertias, farthest = map(
            list, zip(*sorted(summary.collect()))
        )
        max_distance, *point = max(farthest)
        if len(nonempty_ids) < len(centroids) and max_distance > 0:
            centroids[np.setdiff1d(np.arange(len(centroids)), nonempty_ids)[0]] = point
        elif sum(inertias) >= previous_inertia * (1 - _TOLERANCE) or max_distance == 0:
            return centroids[nonempty_ids], np.array(means)
        else:
            centroids[nonempty_ids], previous_inertia = means, sum(inertias)


def _standardise(points: DataFrame) -> tuple[DataFrame, float]:
    """Add each feature scaled to standard deviations above its minimum.

    Also return the largest scaled value, with a floor of 1.
    """
    statistics = (
        array(F.min(name), F.max(name), stddev_pop(name)) for name in _FEATURES
    )
    columns, extent = {}, 1.0
    for name, (low, high, stddev) in zip(_FEATURES, points.agg(*statistics).first()):
        scale = stddev if high > low else 1.0
        columns[f"{name}_scaled"] = (col(name) - low) / scale
        extent = max(extent, (high - low) / scale)
    return points.withColumns(columns), extent


def _with_grid_cells(scaled: DataFrame, size: float) -> DataFrame:
    indexes = (floor(col(name) / size) for name in _SCALED)
    return scaled.withColumns(dict(zip(_CELL, indexes)))


def _histogram(binned: DataFrame) -> pd.DataFrame:
    """Collect the bar count, mean and sum of squared deviations of each occupied cell."""
    cells = binned.groupBy(*_CELL).agg(
        F.count("*").alias("bars"),
        *(avg(name).alias(name) for name in _SCALED),
        (F.count("*") * sum(map(var_pop, _SCALED))).alias("scatter"),
    )
    return cells.toArrow().to_pandas().sort_values(_CELL, ignore_index=True)


def _k_means(points: np.ndarray, weights: np.ndarray, count: int) -> _Clustering:
    """Return the best of several weighted k-means runs with k-means++ initialization."""
    rng, runs = np.random.default_rng(0), []
    for _ in range(_RESTARTS):
        seed_indexes, sampling_weights = [], weights
        while len(seed_indexes) < min(count, len(points)):
            seed_indexes.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * _squared_distances(
                points, points[seed_indexes]
            ).min(axis=1)
        runs.append(_run_lloyd_iterations(points, weights, points[seed_indexes]))
    return min(runs, key=lambda run: run.scatter)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> _Clustering:
    """Update centroids to their clusters' weighted means until the inertia stops decreasing."""
    best = _Clustering(np.inf, centroids)
    while True:
        distances = _squared_distances(points, centroids)
        inertia = weights @ distances.min(axis=1)
        labels = distances.argmin(axis=1)
        if inertia >= best.scatter:
            return best
        best = _Clustering(inertia, centroids)
        member_weights = np.eye(len(centroids))[labels].T * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points, sizes, out=centroids.copy(), where=sizes > 0
        )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, axis, None] - centroids[:, axis]) ** 2
        for axis in range(points.shape[1])
    )
