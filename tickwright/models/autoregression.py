"""A second-order autoregression, AR(2), of one-minute returns, fitted per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop

from tickwright.analytics.selection import minute_prices, with_lagged_prices

# The lags are numerically collinear if the determinant is below this fraction of its scale.
_SINGULARITY_TOLERANCE = 1e-12


def fit_return_autoregression(bars: DataFrame, min_samples: int = 30) -> DataFrame:
    """Regress each return on the previous two using ordinary least squares.

    The fit is solved in closed form from means and covariances, which can be aggregated across
    tasks. Products without a unique solution are excluded.
    """
    samples = with_lagged_prices(minute_prices(bars), 3).selectExpr(
        "product_id",
        "ln(price / price_1) AS y",
        "ln(price_1 / price_2) AS a",
        "ln(price_2 / price_3) AS b",
    )
    moments = samples.groupBy("product_id").agg(
        count("*").alias("sample_count"),
        *(avg(name).alias(f"mean_{name}") for name in ("a", "b", "y")),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("aa", "ab", "bb", "ay", "yb", "yy")
        ),
    )
    scale = "(aa + mean_a * mean_a) * (bb + mean_b * mean_b)"
    return (
        moments.selectExpr("*", "aa * bb - ab * ab AS determinant")
        .filter(
            f"sample_count >= {min_samples} AND determinant > {_SINGULARITY_TOLERANCE}D * {scale}"
        )
        .selectExpr(
            "*",
            "(ay * bb - yb * ab) / determinant AS lag1_weight",
            "(yb * aa - ay * ab) / determinant AS lag2_weight",
        )
        .selectExpr(
            "product_id",
            "sample_count",
            "mean_y - lag1_weight * mean_a - lag2_weight * mean_b AS intercept",
            "lag1_weight",
            "lag2_weight",
            "sqrt(greatest(yy - lag1_weight * ay - lag2_weight * yb, 0)) AS rmse",
        )
    )
