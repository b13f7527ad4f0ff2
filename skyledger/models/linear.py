"""Linear models that are fitted by MLlib and applied as plain column expressions.

Fitting scans the training data several times, so callers should materialize it first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    first,
    greatest,
    least,
    lit,
    when,
)

from skyledger.functions.columns import sum_of


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        return (
            sum_of(col(name) * weight for name, weight in self.weights.items())
            + self.intercept
        )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a feature to [low, high] so that outliers can't dominate a fit. Nulls are preserved."""
    return when(
        value.isNotNull(), least(greatest(value, lit(float(low))), lit(float(high)))
    )


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def lag_hours(column: str, hours: int) -> Column:
    """Return `column` lagged by `hours`, or null if that hour is missing. Expects one row per `city` and `hour`."""
    return first(column).over(
        Window.partitionBy("city").orderBy("hour").rangeBetween(-hours, -hours)
    )


def _to_training_data(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select("label", array_to_vector(array(*features)).alias("features"))


def _to_linear_model(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> LinearModel:
    return LinearModel(
        float(model.intercept), dict(zip(features, map(float, model.coefficients)))
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a linear regression with a small ridge penalty. With too few rows, the model predicts their mean or 0."""
    df = df.select(target.alias("label"), *features)
    count, mean = df.agg(F.count("*"), avg("label")).first()
    if count <= len(features):
        return LinearModel(mean or 0.0, {})
    return _to_linear_model(
        LinearRegression(solver="normal", regParam=1e-4).fit(
            _to_training_data(df, features)
        ),
        features,
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a logistic regression. If only one class is present, the model predicts the smoothed base rate."""
    df = df.select(target.cast("double").alias("label"), *features)
    count, positives = df.agg(F.count("*"), count_if(col("label") == 1)).first()
    if positives in (0, count):
        return LinearModel(math.log((positives + 1) / (count - positives + 1)), {})
    return _to_linear_model(
        LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            _to_training_data(df, features)
        ),
        features,
    )
