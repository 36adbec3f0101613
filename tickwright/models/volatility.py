"""GARCH(1,1) with variance targeting, fitted per product by maximum likelihood.

With returns scaled to a mean square of 1, the conditional variance of return ``t`` is
``1 + alpha * sum(beta ** (t - 1 - j) * (r[j] ** 2 - 1) for j < t)``. The likelihood can have
several local maxima, so a coarse grid search covers the whole parameter space first, and the best
points are then refined on successively finer grids.

A series that fits in one block is searched in a single task. Longer series are split into blocks
that each evaluate the same candidates, and Spark sums their log-likelihoods at every refinement.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by

from tickwright.analytics.selection import (
    MINUTE_SERIES,
    minute_prices,
    minute_returns,
    slice_minutes,
)
from tickwright.scaling.groups import last_by, lookup
from tickwright.scaling.series import with_row_number
from tickwright.schemas import DOUBLE, LONG, STRING, build_schema
from tickwright.session import BLOCK_ROWS, cut_lineage, get_shuffle_partitions

MAX_PERSISTENCE = 0.999

# Weights below this vanish in double precision, which bounds the lookback a variance needs.
_NEGLIGIBLE_WEIGHT = 1e-17
_WARMUP_ROWS = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(MAX_PERSISTENCE))

_GRID_STEPS = 32
_REFINEMENT_LEVELS = 7
_BEAM_WIDTH = 6
_LOGIT_RANGE = 8.0

# A trial is a point in the unit square with its parameters, log-likelihood and variance forecast.
_TRIAL_SCHEMA = build_schema(
    product_id=STRING,
    **dict.fromkeys(("x", "y", "alpha", "beta", "fit", "next_variance"), DOUBLE),
)


def fit_volatility_model(bars: DataFrame, min_returns: int = 50) -> DataFrame:
    """Return each product's ``alpha``, ``beta``, log-likelihood and next-minute volatility."""
    spark = bars.sparkSession
    block_rows = BLOCK_ROWS.get(spark)
    returns = minute_returns(minute_prices(bars))
    squared_return = F.pow("log_return", 2).alias("square")
    squared_returns = cut_lineage(
        returns.select("product_id", "minute", squared_return)
    )
    product_stats = cut_lineage(
        squared_returns.groupBy("product_id")
        .agg(count("*").alias("return_count"), avg("square").alias("base_variance"))
        .filter(f"return_count >= {min_returns} AND base_variance > 0")
    )
    scaled = lookup(squared_returns, product_stats, ["product_id"]).withColumn(
        "square", col("square") / col("base_variance")
    )

    is_multi_block = col("return_count") > block_rows
    best_trials = (
        scaled.filter(~is_multi_block)
        .repartition(get_shuffle_partitions(spark), "product_id")
        .groupBy("product_id")
        .applyInArrow(_search_series, _TRIAL_SCHEMA)
    )
    if not product_stats.filter(is_multi_block).isEmpty():
        best_trials = best_trials.unionByName(
            _search_blocks(scaled.filter(is_multi_block), block_rows)
        )
    return product_stats.join(best_trials, "product_id").selectExpr(
        *product_stats.columns,
        "alpha",
        "beta",
        "fit - return_count * ln(base_variance) / 2 AS log_likelihood",
        "sqrt(next_variance * base_variance) AS next_volatility",
    )


def _search_series(series: pa.Table) -> pa.Table:
    """Run the grid search on one complete series and return the best trial."""
    sorted_series = series.sort_by("minute")
    trials = _evaluate_points(sorted_series, 0, _initial_grid())
    for level in range(1, _REFINEMENT_LEVELS + 1):
        trials = _evaluate_points(sorted_series, 0, _refine_grid(trials, level))
    return trials.sort_by([("fit", "descending")]).slice(0, 1)


def _search_blocks(series: DataFrame, block_rows: int) -> DataFrame:
    """Run a distributed grid search and return the best trial for each multi-block series.

    Each block also receives the preceding returns needed to warm up its variance.
    """
    target_blocks = f"sequence(home, (least(serial + {_WARMUP_ROWS}, return_count) - 1) DIV {block_rows})"
    blocks = cut_lineage(
        with_row_number(slice_minutes(series), MINUTE_SERIES, "serial")
        .selectExpr("*", f"(serial - 1) DIV {block_rows} AS home")
        .selectExpr(
            "product_id",
            "minute",
            "square",
            "home",
            f"explode({target_blocks}) AS block",
        )
    )
    block_key = ["product_id", "block"]
    all_blocks = cut_lineage(blocks.select(*block_key).distinct())

    def evaluate_block(rows: pa.Table, grid: pa.Table) -> pa.Table:
        serialized = grid["points"][0].as_py()
        points = (
            _initial_grid()
            if serialized is None
            else np.frombuffer(serialized).reshape(-1, 2)
        )
        warmup_rows = int(np.sum(rows["home"].to_numpy() != rows["block"].to_numpy()))
        trials = _evaluate_points(rows.sort_by("minute"), warmup_rows, points)
        return trials.append_column(
            "block", pa.repeat(rows["block"][0], trials.num_rows)
        )

    def evaluate_grids(grids: DataFrame) -> DataFrame:
        aliased_grids = grids.selectExpr(
            "product_id AS to_product", "block AS to_block", "points"
        )
        return (
            blocks.groupBy(*block_key)
            .cogroup(aliased_grids.groupBy("to_product", "to_block"))
            .applyInArrow(evaluate_block, build_schema(_TRIAL_SCHEMA, block=LONG))
            .groupBy("product_id", "x", "y", "alpha", "beta")
            .agg(
                F.sum("fit").alias("fit"),
                max_by("next_variance", "block").alias("next_variance"),
            )
        )

    def refine_trials(trials: DataFrame, level: int) -> DataFrame:
        def build_grid(product_trials: pa.Table) -> pa.Table:
            points = _refine_grid(product_trials, level).tobytes()
            return pa.table(
                {"product_id": product_trials["product_id"][:1], "points": [points]}
            )

        grids = trials.groupBy("product_id").applyInArrow(
            build_grid, "product_id string, points binary"
        )
        return evaluate_grids(lookup(all_blocks, grids, ["product_id"]))

    trials = evaluate_grids(all_blocks.withColumn("points", lit(None).cast("binary")))
    for level in range(1, _REFINEMENT_LEVELS + 1):
        trials = refine_trials(trials, level)
    return last_by(trials, ["product_id"], ["fit"])


def _initial_grid() -> np.ndarray:
    axis = np.linspace(0, 1, _GRID_STEPS + 1)
    return np.array(list(itertools.product(axis, axis)))


def _refine_grid(trials: pa.Table, level: int) -> np.ndarray:
    """Return the best points and their neighbors, at a grid spacing that halves with each level."""
    ranked = trials.sort_by(
        [("fit", "descending"), ("x", "ascending"), ("y", "ascending")]
    )
    top_points = np.column_stack(
        [ranked[axis].to_numpy()[:_BEAM_WIDTH] for axis in ("x", "y")]
    )
    offsets = np.array(list(itertools.product(range(-2, 3), repeat=2))) / (
        _GRID_STEPS * 2**level
    )
    return np.unique(
        np.clip(top_points[:, None] + offsets, 0, 1).reshape(-1, 2), axis=0
    )


def _points_to_parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square onto all valid parameters, most densely where the likelihood is steep."""
    beta = np.minimum(1 - (1 - MAX_PERSISTENCE) ** points[:, 0], MAX_PERSISTENCE)
    alpha_fraction = (
        1 + np.tanh(_LOGIT_RANGE * (points[:, 1] - 0.5)) / np.tanh(_LOGIT_RANGE / 2)
    ) / 2
    return np.clip(alpha_fraction, 0, 1 - 1e-12) * (MAX_PERSISTENCE - beta), beta


def _evaluate_points(
    sorted_series: pa.Table, warmup_rows: int, points: np.ndarray
) -> pa.Table:
    """Evaluate grid points on scaled squared returns.

    The first ``warmup_rows`` only initialize the variance and are excluded from the likelihood.
    """
    squared_returns = sorted_series["square"].to_numpy()
    alpha, beta = _points_to_parameters(points)
    log_likelihood, next_variance = np.empty((2, len(points)))
    for decay in np.unique(beta):
        mask = beta == decay
        variance = (
            1
            + alpha[mask, None] * _decayed_excess(squared_returns, decay)[warmup_rows:]
        )
        fitted_variance = variance[:, :-1]
        log_likelihood[mask] = (
            -(
                np.log(fitted_variance)
                + squared_returns[warmup_rows:] / fitted_variance
            ).sum(axis=1)
            / 2
        )
        next_variance[mask] = variance[:, -1]
    product_ids = pa.repeat(sorted_series["product_id"][0], len(points))
    return pa.table(
        [product_ids, *points.T, alpha, beta, log_likelihood, next_variance],
        names=_TRIAL_SCHEMA.names,
    )


def _decayed_excess(squared_returns: np.ndarray, decay: float) -> np.ndarray:
    """Return the decayed sum of ``squared_returns - 1`` before each return and after the last.

    The sums are computed by a prefix scan whose stride doubles at each step.
    """
    sums = np.concatenate([[0.0], squared_returns - 1])
    stride = 1
    while stride < len(sums) and decay > _NEGLIGIBLE_WEIGHT:
        sums[stride:] += decay * sums[:-stride]
        stride, decay = 2 * stride, decay * decay
    return sums
