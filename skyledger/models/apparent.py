"""Imputation of missing apparent (feels-like) temperatures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, when

from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import timestamp_literal, parse_time
from skyledger.models.linear import clamp, fit_least_squares
from skyledger.operators.quality import is_implausible
from skyledger.runtime import materialize

# A larger difference between apparent and air temperature indicates a faulty sensor.
_MAX_DIFFERENCE_C = 40


def impute_apparent(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Estimate the apparent temperature for each reading with a plausible temperature, humidity and wind speed.

    `row_role` is `fill` where the actual value is missing, `train` for training rows and `test` otherwise. The
    model predicts the difference from the air temperature, using the terms of Steadman's formula as features.
    """
    temperature = col("temperature_c")
    actual = measured("apparent_temperature_c")
    saturation_hpa = 6.105 * exp(17.27 * temperature / (237.7 + temperature))
    features = {
        "temperature_c": temperature,
        "vapour_hpa": clamp(col("humidity_pct"), 0, 100) / 100 * saturation_hpa,
        "wind": clamp(col("wind_speed_kmh"), 0, 400),
    }
    role = (
        when(actual.isNull(), "fill")
        .when(parse_time() < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    is_valid = (
        ~is_implausible()
        & measured("humidity_pct").isNotNull()
        & measured("wind_speed_kmh").isNotNull()
    )
    features_df = materialize(
        readings.filter(is_valid).select(
            "seq", *alias_columns(row_role=role, actual_c=actual, **features)
        )
    )
    difference = clamp(
        col("actual_c") - temperature, -_MAX_DIFFERENCE_C, _MAX_DIFFERENCE_C
    )
    model = fit_least_squares(
        features_df.filter("row_role = 'train'"), list(features), difference
    )
    return features_df.select(
        "seq",
        "row_role",
        "actual_c",
        (temperature + model.score()).alias("estimated_c"),
    )
