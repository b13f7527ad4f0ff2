"""Estimate the probability that a city without a warning gets one in the next hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, log, log1p

from skyledger.config import ALERT_RULES, NOTIFYING_LEVELS, AlertRules, Thresholds
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    period_index,
    period_start,
    filter_valid_event_time,
)
from skyledger.models.linear import clamp, fit_logistic_regression, lag_hours, sigmoid
from skyledger.operators.enrich import with_alert_level, filter_with_city
from skyledger.runtime import materialize

# The lags, in hours, that the features need for each hourly aggregate.
_FEATURE_LAG_HOURS = {
    "did_alert": (1,),
    "readings": (1,),
    "mean": (1, 2, 24, 25),
    "high": (1,),
    "low": (1,),
    "wind": (1, 2),
    "rain": (1, 2),
    "pressure": (1, 2),
}


def onset_risk(
    readings: DataFrame, test_day: datetime, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Train on the hours before `test_day`, then score each hour of that day that follows one without a warning."""
    lag_columns = {
        f"{name}{lag}": lag_hours(name, lag)
        for name, lags in _FEATURE_LAG_HOURS.items()
        for lag in lags
    }
    features = _build_features(rules.warning)
    examples = materialize(
        _aggregate_city_hours(with_alert_level(filter_with_city(readings), rules))
        .withColumns(lag_columns)
        .filter("NOT did_alert1")
        .select(
            "city",
            "did_alert",
            *alias_columns(hour_start=period_start(col("hour"), HOUR), **features),
        )
        .fillna(0.0, list(features))
    )
    hour_start = col("hour_start")
    model = fit_logistic_regression(
        examples.filter(hour_start < timestamp_literal(test_day)),
        list(features),
        col("did_alert"),
    )
    test_examples = examples.filter(
        (hour_start >= timestamp_literal(test_day))
        & (hour_start < timestamp_literal(test_day + DAY))
    )
    return test_examples.select(
        "city", hour_start, "did_alert", sigmoid(model.score()).alias("risk")
    )


def _aggregate_city_hours(classified: DataFrame) -> DataFrame:
    temperature = measured("temperature_c")
    by_city_hour = filter_valid_event_time(classified).groupBy(
        "city", period_index(col("event_time"), HOUR).alias("hour")
    )
    return by_city_hour.agg(
        *alias_columns(
            did_alert=bool_or(col("alert_level").isin(*NOTIFYING_LEVELS)),
            readings=count("*"),
            mean=avg(temperature),
            high=F.max(temperature),
            low=F.min(temperature),
            wind=F.max(measured("wind_speed_kmh")),
            rain=F.max(measured("precipitation_mm")),
            pressure=avg(measured("pressure_hpa")),
        )
    )


def _build_features(thresholds: Thresholds) -> dict[str, Column]:
    """Build features from the previous hour's trends and proximity to the warning thresholds."""
    temperature_trend = clamp(
        expr("coalesce((mean1 - mean2 + mean24 - mean25) / 2, mean1 - mean2, 0)"), -4, 4
    )
    return {
        "near_heat": sigmoid(col("high1") + temperature_trend - thresholds.temp_high),
        "near_cold": sigmoid(-col("low1") - temperature_trend + thresholds.temp_low),
        "near_wind": sigmoid((col("wind1") - thresholds.wind_speed) / 15),
        "near_rain": sigmoid((col("rain1") - thresholds.precipitation) / 3),
        "wetness": log1p(clamp(col("rain1"), 0, 100)),
        "wind_change": clamp(expr("wind1 - wind2"), -30, 30),
        "rain_change": clamp(expr("rain1 - rain2"), -3, 3),
        "pressure_change": clamp(expr("pressure1 - pressure2"), -4, 4),
        # A city that reports more often has more chances to cross a threshold.
        "reporting": log("readings1"),
    }
