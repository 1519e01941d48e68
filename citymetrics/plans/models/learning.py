"""Shared feature engineering and training helpers for the supervised models.

The models are linear in features that Spark computes, so training aggregates a small, fixed-size
summary of each partition. A fitted model is a plain column expression, so scoring is a projection.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit


def _cast_features(features: Sequence[str]) -> list[str]:
    return [f"coalesce(double({feature}), 0D)" for feature in features]


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a feature vector, replacing nulls with 0."""
    return array_to_vector(expr(f"array({', '.join(_cast_features(features))})"))


def solar_days(timestamp: str, longitude: str) -> str:
    """Return SQL for days since the epoch in local solar time, or in UTC if longitude is null."""
    return (
        f"(unix_seconds({timestamp}) / 86400 + coalesce(double({longitude}), 0) / 360)"
    )


def daily_fourier_terms(days: str, harmonics: int) -> list[str]:
    """Return SQL for the sine and cosine terms that model daily seasonality."""
    return [
        f"{trig_func}(2 * pi() * {harmonic} * pmod({days}, 1))"
        for harmonic in range(1, harmonics + 1)
        for trig_func in ("sin", "cos")
    ]


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> Column:
    """Fit a model and return its linear predictor as a column, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    examples = train_df.select(feature_vector(features), expr(f"double({label})"))
    model = estimator.fit(examples.toDF("features", "label"))
    terms = zip(
        [model.intercept, *model.coefficients], ["1", *_cast_features(features)]
    )
    return expr(" + ".join(f"double('{weight}') * {value}" for weight, value in terms))


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression and return a column that predicts ``label`` from the features."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-3), train_df, features, label
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return a column with the probability that ``label`` is true."""
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    return 1 / (1 + exp(-_fit_linear_predictor(estimator, train_df, features, label)))
