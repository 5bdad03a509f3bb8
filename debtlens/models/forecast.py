"""One-year-ahead forecasts for each series.

The model predicts the year-over-year log change from past values relative to the latest one.
Smooth series, such as stocks, tend to follow their trend, while volatile ones, such as flows,
revert to their mean. Series are therefore bucketed into volatility bands, each with its own linear
model, fitted to minimise absolute error by iteratively reweighted least squares (IRLS). Spark
aggregates the normal equations into one small system per band.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import REPORTING_YEAR
from debtlens.functions.sql_text import literal
from debtlens.operators.history import amounts
from debtlens.schemas import SERIES_KEY, VALUE
from debtlens.sources.storage import materialize

# Band boundaries for the mean absolute yearly log change. Band 0 holds series with no consecutive years.
VOLATILITY_BOUNDS = (0.1, 0.25, 0.5, 0.9)
# Per-year weight decay factors for the short-term and long-term features.
DECAYS = {"recent": 0.5, "overall": 1.0}
FEATURES = [
    "intercept",
    *(f"{horizon}_{metric}" for horizon in DECAYS for metric in ("level", "age")),
]

# Lower bound on absolute residuals, which keeps the IRLS weights finite.
_ERROR_FLOOR = 0.02


def forecast(
    facts: DataFrame,
    year: int = REPORTING_YEAR,
    decay: float = 0.8,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Forecast ``year`` for each series with a positive amount in the previous year, using only earlier years.

    Each earlier year-over-year change is a training sample, weighted by a factor of ``decay`` per year of
    age. Fitting stops when an iteration's relative error reduction falls below ``tolerance``. The actual
    amount is included for comparison and is null if unavailable.
    """
    history = amounts(facts.filter(F.col("year") <= year)).filter(
        (F.col(VALUE) > 0) | (F.col("year") == year)
    )
    features = materialize(
        _with_features(history.withColumn("age", year - 1 - F.col("year"))).filter(
            "age >= 0"
        )
    )
    samples = features.filter("age > 0 AND next_usd IS NOT NULL").withColumns(
        {
            "step": F.ln("next_usd") - F.ln(VALUE),
            "importance": F.pow(F.lit(decay), "age"),
        }
    )
    predicted = F.exp(
        _predicted_step(_fit_coefficients(samples.filter("importance > 0"), tolerance))
    ) * F.col(VALUE)
    return features.filter("age = 0").select(
        *SERIES_KEY,
        F.col(VALUE).alias("last_usd"),
        F.col("next_usd").alias("actual_usd"),
        F.when(predicted.between(sys.float_info.min, sys.float_info.max), predicted)
        .otherwise(F.col(VALUE).cast("double"))
        .alias("predicted_usd"),
    )


def _with_features(series: DataFrame) -> DataFrame:
    """Compute point-in-time features, the volatility ``band`` and the next year's amount per series and year.

    Level features are the weighted mean log amount to date minus the current log amount. Age features
    are the weighted mean number of years before the current row, using the same weights.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    expanding_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log, age = F.ln(VALUE), F.col("age")
    with_changes = series.withColumns(
        {
            "move": F.when(
                F.lag(age).over(series_window) == age + 1,
                F.abs(log - F.lag(log).over(series_window)),
            ),
            "next_usd": F.when(
                F.lead(age).over(series_window) == age - 1,
                F.lead(VALUE).over(series_window),
            ),
        }
    )
    features = {
        "intercept": F.lit(1.0),
        "volatility": F.avg("move").over(expanding_window),
    }
    for horizon, decay in DECAYS.items():
        weight = F.pow(F.lit(decay), age)
        for metric, value in (("level", log), ("age", age)):
            mean = F.try_divide(
                F.sum(weight * value).over(expanding_window),
                F.sum(weight).over(expanding_window),
            )
            features[f"{horizon}_{metric}"] = F.zeroifnull(mean - value)

    band = sum(
        ((F.col("volatility") >= bound).cast("int") for bound in VOLATILITY_BOUNDS),
        F.lit(1),
    )
    with_features = with_changes.withColumns(features).withColumn(
        "band", F.zeroifnull(band)
    )
    return with_features.select(
        *SERIES_KEY, "age", VALUE, "next_usd", "band", *FEATURES
    )


def _predicted_step(coefficients: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{literal(by_band)}[band] * {name}"
            for name, by_band in zip(FEATURES, coefficients.T)
        )
    )


def _fit_coefficients(samples: DataFrame, tolerance: float) -> np.ndarray:
    """Fit coefficients per band using IRLS. Bands without samples keep zero coefficients and predict no change."""
    coefficients = np.zeros((len(VOLATILITY_BOUNDS) + 2, len(FEATURES)))
    previous_error = math.inf
    products_sql = ", ".join(
        f"sum(weight * {left} * {right})"
        for left in FEATURES
        for right in [*FEATURES, "step"]
    )
    while True:
        abs_residual = F.greatest(
            F.abs(F.col("step") - _predicted_step(coefficients)), F.lit(_ERROR_FLOOR)
        )
        weighted = samples.withColumn("miss", abs_residual).withColumn(
            "weight", F.expr("importance / miss")
        )
        aggregates = (
            F.count("*"),
            F.expr("sum(importance * miss) AS error"),
            F.expr(f"array({products_sql})"),
        )
        band_stats = weighted.groupBy("band").agg(*aggregates).collect()
        error = sum(row.error for row in band_stats)
        if error >= (1 - tolerance) * previous_error:
            return coefficients
        previous_error = error
        for band, count, _, equations in band_stats:
            gram, rhs = np.hsplit(
                np.reshape(equations, (len(FEATURES), -1)), [len(FEATURES)]
            )
            # A ridge penalty equal to the mean sample weight shrinks bands with few samples towards "no change".
            penalty = gram[0, 0] / count * np.eye(len(FEATURES))
            # Round so that the model doesn't depend on floating-point summation order across tasks.
            coefficients[band] = np.linalg.solve(gram + penalty, rhs).ravel().round(6)
