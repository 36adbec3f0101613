"""One-minute forecasts of price direction and tick load.

Each forecast uses one model for all products, trained on the minutes before a cutoff and applied
to the rest. To avoid look-ahead bias, features use only bars that start before the target bar.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit

from tickwright.analytics.selection import (
    minute_bars,
    minute_prices,
    with_trailing_window_columns,
    with_lagged_prices,
)
from tickwright.functions.times import as_utc, minute_to_timestamp, minute_to_label
from tickwright.session import cut_lineage

# Light regularization keeps the fit well defined when features are few, constant or collinear.
_REGULARIZATION_PENALTY = 1e-3


def _split(
    examples: DataFrame, features: Sequence[str], cut: datetime
) -> tuple[DataFrame, DataFrame]:
    """Assemble the ``features`` vector and split into train (before ``cut``) and test sets."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(cut_lineage(examples))
    is_train = minute_to_timestamp("minute") < as_utc(cut)
    return assembled.filter(is_train), assembled.filter(~is_train)


def predict_bar_direction(
    bars: DataFrame, cut: datetime, typical_return: float = 0.002
) -> DataFrame:
    """Predict the probability that each bar from ``cut`` on is up, alongside the actual outcome.

    Fit a logistic regression on the last two returns. They are squashed with tanh, so that a bad
    print weighs no more than a large move, and also normalized by their combined magnitude, so
    that low-volatility products contribute too. With no training data, the probability is 0.5.
    """
    returns = with_lagged_prices(minute_prices(bars), 3).selectExpr(
        "product_id",
        "minute",
        "double(price >= price_1) AS label",
        "ln(price_1) - ln(price_2) AS last",
        "ln(price_2) - ln(price_3) AS prior",
    )
    features = {
        "last_move": f"tanh(last / {typical_return}D)",
        "prior_move": f"tanh(prior / {typical_return}D)",
        "last_share": "coalesce(try_divide(last, abs(last) + abs(prior)), 0)",
        "prior_share": "coalesce(try_divide(prior, abs(last) + abs(prior)), 0)",
        "was_flat": "double(last = 0)",
    }
    examples = returns.withColumns(
        {name: F.expr(expr) for name, expr in features.items()}
    )
    train_df, test_df = _split(examples, list(features), cut)
    if train_df.isEmpty():
        scored = test_df.withColumn("prob_up", lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", regParam=_REGULARIZATION_PENALTY, tol=1e-4
        ).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "prob_up", 1 - vector_to_array("probability")[0]
        )
    return scored.select(
        "product_id",
        minute_to_label("minute").alias("window_start_ts"),
        F.expr("label = 1 AS price_up"),
        "prob_up",
    )


def forecast_tick_load(
    bars: DataFrame,
    cut: datetime,
    horizons: Sequence[int] = (1, 3, 10, 30),
    usual_error: float = 1.5,
    fits: int = 4,
) -> DataFrame:
    """Forecast the tick count for each minute from ``cut`` on whose previous minute has a bar.

    Fit a linear regression on trailing means, with window lengths in minutes set by ``horizons``.
    A square-root transform stabilizes the variance of counts across busy and quiet products.
    Training minimizes Cauchy loss on all examples with ``fits`` rounds of iteratively reweighted
    least squares. Residuals far above ``usual_error`` are downweighted, so that one outlier
    cannot dominate the fit. With no training data, the trailing means are weighted equally.
    """
    counts = minute_bars(bars).selectExpr(
        "product_id", "minute", "tick_count", "sqrt(greatest(tick_count, 0)) AS label"
    )
    features = {f"level_{minutes}": minutes for minutes in horizons}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        means = {
            name: avg("label").over(window.rangeBetween(-n, -1))
            for name, n in features.items()
        }
        return means | {"minute_before": lag("minute").over(window)}

    has_previous_bar = col("minute_before") == col("minute") - 1
    examples = with_trailing_window_columns(
        counts, build_window_columns, max(horizons)
    ).filter(has_previous_bar)
    train_df, test_df = _split(examples, list(features), cut)
    prediction = sum(map(col, features)) / len(features)
    regression = LinearRegression(
        solver="normal", regParam=_REGULARIZATION_PENALTY, weightCol="weight"
    )
    for _ in range(0 if train_df.isEmpty() else fits):
        weight = 1 / (1 + F.pow((col("label") - prediction) / usual_error, 2))
        model = regression.fit(train_df.withColumn("weight", weight))
        terms = (
            col(name) * float(coef) for name, coef in zip(features, model.coefficients)
        )
        prediction = sum(terms, lit(model.intercept))
    scored = test_df.withColumn("prediction", prediction)
    return scored.select(
        "product_id",
        minute_to_label("minute").alias("window_start_ts"),
        "tick_count",
        F.expr("pow(greatest(prediction, 0), 2) AS forecast_ticks"),
    )
