"""Forecast each city's hourly temperature one hour ahead."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, expr, last, sin, when

from skyledger.functions.columns import alias_columns
from skyledger.functions.times import DAY, HOUR, timestamp_literal, period_start
from skyledger.models.linear import clamp, fit_least_squares, lag_hours
from skyledger.operators.ordered import Span
from skyledger.operators.trends import compute_hourly_medians
from skyledger.runtime import materialize

# Hourly changes and temperatures beyond these magnitudes are sensor faults that the model shouldn't learn.
_MAX_CHANGE_C = 4
_MAX_TEMPERATURE_C = 100


def forecast_temperature(readings: DataFrame, test_day: datetime) -> DataFrame:
    """Train on the hours before `test_day`, then forecast each hour of that day whose previous hour has data.

    The model predicts the hour-over-hour change from the latest change, yesterday's change at the same
    time and the sun's position. All features come from earlier hours. Cities with no previous-day data or
    no longitude get separate weights for their available features.
    """
    cleaned = readings.withColumn(
        "longitude", expr("IF(longitude BETWEEN -180 AND 180, longitude, NULL)")
    )
    lag_columns = {f"y{lag}": lag_hours("y", lag) for lag in (1, 2, 23, 24, 25, 26)}
    known_longitude = last("longitude", ignorenulls=True).over(
        Span.BEFORE.window(["city"], ["hour"])
    )
    city_hours = compute_hourly_medians(cleaned, "longitude").withColumns(
        {**lag_columns, "known_longitude": known_longitude}
    )

    trend, yesterday_change, smoothed_yesterday_change, target_change = (
        clamp(expr(diff_expr), -_MAX_CHANGE_C, _MAX_CHANGE_C)
        for diff_expr in ("y1 - y2", "y24 - y25", "(y23 - y26) / 3", "y - y1")
    )
    solar_angle = (col("hour") % 24 + col("known_longitude") / 15) * (math.pi / 12)
    base_features = {
        "trend": trend,
        "sun_sin": sin(solar_angle),
        "sun_cos": cos(solar_angle),
    }
    features = {
        **base_features,
        **{
            f"first_day_{name}": when(yesterday_change.isNull(), value)
            for name, value in base_features.items()
        },
        "unplaced_trend": when(solar_angle.isNull(), trend),
        "yesterday": yesterday_change,
        "around_yesterday": smoothed_yesterday_change,
    }
    examples = materialize(
        city_hours.filter("y1 IS NOT NULL")
        .select(
            "city",
            "y",
            "y1",
            *alias_columns(hour_start=period_start(col("hour"), HOUR), **features),
        )
        .fillna(0.0, list(features))
    )
    hour_start = col("hour_start")
    model = fit_least_squares(
        examples.filter(hour_start < timestamp_literal(test_day)),
        list(features),
        target_change,
    )
    predicted = (
        clamp(col("y1"), -_MAX_TEMPERATURE_C, _MAX_TEMPERATURE_C) + model.score()
    )
    return examples.filter(
        (hour_start >= timestamp_literal(test_day))
        & (hour_start < timestamp_literal(test_day + DAY))
    ).select(
        "city",
        hour_start,
        *alias_columns(previous_c=col("y1"), actual_c=col("y"), predicted_c=predicted),
    )
