"""Principal component analysis of the market's one-minute returns.

The return matrix has a column per product and a row per minute, with zeros for missing returns.
Its covariance matrix is never materialized. Instead, restarted block Lanczos multiplies blocks of
vectors by the sparse matrix using joins, solves the eigenproblem in the subspace they span, and
uses the residuals as the next block. This converges quickly even when eigenvalues are close.
Only small matrices, sized by the subspace dimension, are collected to the driver.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    transform,
    zip_with,
)

from tickwright.analytics.selection import minute_prices, minute_returns
from tickwright.scaling.groups import lookup
from tickwright.schemas import DOUBLE, INT, STRING, build_schema
from tickwright.session import materialize_as_table, cut_lineage

LOADING_SCHEMA = build_schema(
    product_id=STRING, factor=INT, loading=DOUBLE, variance_share=DOUBLE
)

# Extra vectors per block, beyond the number of factors requested.
_OVERSAMPLING_VECTORS = 21
# Directions below this relative magnitude are treated as rounding noise.
_RANK_TOLERANCE = 1e-9
# Digits beyond this precision depend on floating-point summation order.
_DECIMALS = 13


def return_factors(
    bars: DataFrame,
    num_factors: int = 3,
    min_returns: int = 30,
    tolerance: float = 1e-6,
    max_passes: int = 300,
) -> DataFrame:
    """Compute each product's ``loading`` on the leading factors and each factor's variance share.

    Each factor's loadings have unit norm, with the sign chosen so that their sum is positive.
    Iteration stops once every factor's residual norm is within ``tolerance`` times the largest
    share. Raise ``ArithmeticError`` if that takes more than ``max_passes`` over the returns.
    """
    returns = cut_lineage(minute_returns(minute_prices(bars)))
    return_counts = returns.groupBy("product_id").count()
    products = return_counts.filter(col("count") >= min_returns).select("product_id")
    returns = cut_lineage(lookup(returns, products, ["product_id"]))
    num_minutes = returns.select("minute").distinct().count()
    if not num_minutes:
        return bars.sparkSession.createDataFrame([], LOADING_SCHEMA)
    sum_squares = (
        F.sum(F.pow("log_return", 2)) - F.pow(F.sum("log_return"), 2) / num_minutes
    )
    product_stats = returns.groupBy("product_id").agg(
        greatest(sum_squares, lit(0.0)).alias("scatter")
    )
    num_products, total_sum_squares = product_stats.agg(
        count("*"), F.sum("scatter")
    ).first()
    scaled = returns.withColumn(
        "log_return", col("log_return") / (total_sum_squares or 1.0) ** 0.5
    )

    # Each row holds one product's entries of the retained Ritz vectors (``kept``), their images
    # under the covariance matrix, and the next block.
    width, empty_array = min(
        num_factors + _OVERSAMPLING_VECTORS, num_products
    ), array().cast("array<double>")
    initial_block = array(*(F.hash("product_id", lit(i)) / 2**31 for i in range(width)))
    vectors = products.withColumns(
        {"kept": empty_array, "kept_image": empty_array, "block": initial_block}
    )
    for _ in range(max_passes):
        images = _multiply_by_covariance(
            scaled, vectors.select("product_id", "block"), width, num_minutes
        )
        subspace_exprs = (
            "concat(kept, block) AS basis",
            "concat(kept_image, image) AS image",
        )
        subspace = cut_lineage(
            vectors.join(images, "product_id").selectExpr("product_id", *subspace_exprs)
        )
        eigenvalues, eigenvectors = _solve_subspace_eigenpairs(subspace)
        residual_transform = np.vstack([-eigenvectors * eigenvalues, eigenvectors])[
            :, :width
        ]
        residuals = _multiply_by_matrix(concat("basis", "image"), residual_transform)
        residual_norms = np.sqrt(
            _sum_arrays(subspace, transform(residuals, lambda x: x * x))
        )
        if (residual_norms[:num_factors] <= tolerance * eigenvalues[0]).all():
            return _compute_loadings(
                subspace, eigenvalues[:num_factors], eigenvectors[:, :num_factors]
            )

        restart_transform, width = eigenvectors[:, : 2 * width], len(residual_norms)
        block_transform = residual_transform / np.maximum(
            residual_norms, _RANK_TOLERANCE * residual_norms.max()
        )
        vectors = materialize_as_table(
            subspace.select(
                "product_id",
                _multiply_by_matrix(col("basis"), restart_transform).alias("kept"),
                _multiply_by_matrix(col("image"), restart_transform).alias(
                    "kept_image"
                ),
                _multiply_by_matrix(concat("basis", "image"), block_transform).alias(
                    "block"
                ),
            )
        )
    raise ArithmeticError(f"the factors were still moving after {max_passes} passes")


def _compute_loadings(
    subspace: DataFrame, eigenvalues: np.ndarray, eigenvectors: np.ndarray
) -> DataFrame:
    loadings = posexplode(_multiply_by_matrix(col("basis"), eigenvectors))
    return subspace.select("product_id", loadings.alias("place", "loading")).select(
        "product_id",
        (col("place") + 1).alias("factor"),
        F.round("loading", _DECIMALS).alias("loading"),
        get(lit(eigenvalues.round(_DECIMALS).tolist()), "place").alias(
            "variance_share"
        ),
    )


def _multiply_by_covariance(
    returns: DataFrame, block: DataFrame, width: int, num_minutes: int
) -> DataFrame:
    """Multiply each vector by the covariance matrix, returning the result as ``image``.

    Centering the scores is equivalent to centering the return matrix.
    """

    def compute_weighted_sums(vector_col: str) -> Column:
        return array(
            *(expr(f"sum(log_return * {vector_col}[{i}])") for i in range(width))
        )

    by_minute = lookup(returns, block, ["product_id"]).groupBy("minute")
    scores = cut_lineage(by_minute.agg(compute_weighted_sums("block").alias("scores")))
    means = _array_literal(_sum_arrays(scores, col("scores")) / num_minutes)
    centered = scores.withColumn(
        "scores", zip_with("scores", means, lambda x, mean: x - mean)
    )
    by_product = returns.join(centered, "minute").groupBy("product_id")
    return by_product.agg(compute_weighted_sums("scores").alias("image"))


def _solve_subspace_eigenpairs(subspace: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Solve the eigenproblem projected onto the subspace (Rayleigh-Ritz).

    Return the eigenvalues (variance shares) in descending order, and the corresponding
    eigenvectors as coefficients of the subspace basis.
    """
    augmented_row = concat("basis", "image", lit([1.0]))
    outer_product = transform(
        "basis", lambda x: transform(augmented_row, lambda y: x * y)
    )
    totals = _sum_arrays(subspace, flatten(outer_product))
    width = math.isqrt(len(totals) // 2)
    gram, projected, basis_sums = np.hsplit(
        totals.reshape(width, -1), [width, 2 * width]
    )
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram)
    rank_mask = gram_eigenvalues > _RANK_TOLERANCE * gram_eigenvalues[-1]
    whitening = gram_eigenvectors[:, rank_mask] / np.sqrt(gram_eigenvalues[rank_mask])
    eigenvalues, whitened_eigenvectors = np.linalg.eigh(
        whitening.T @ (projected + projected.T) @ whitening / 2
    )
    eigenvectors = whitening @ whitened_eigenvectors[:, ::-1]
    return np.clip(eigenvalues[::-1], 0, 1), eigenvectors * np.where(
        basis_sums.T @ eigenvectors < 0, -1, 1
    )


def _sum_arrays(df: DataFrame, array_col: Column) -> np.ndarray:
    """Return the element-wise sum of an array column over all rows."""
    return df.select(Summarizer.sum(array_to_vector(array_col))).first()[0].toArray()


def _multiply_by_matrix(row: Column, matrix: np.ndarray) -> Column:
    """Multiply an array column, as a row vector, by a small matrix."""

    def dot(weights: Column) -> Column:
        terms = zip_with(row, weights, lambda x, weight: x * weight)
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    return transform(_array_literal(matrix.T), dot)


def _array_literal(values: np.ndarray) -> Column:
    """Build an array column from a single JSON literal, avoiding one JVM call per element."""
    array_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), array_type)
