"""Column expressions for a reading's alert level, weather description and alert message."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from skyledger.config import (
    ALERT_RULES,
    LEVELS,
    NORMAL,
    WEATHER_DESCRIPTIONS,
    AlertRules,
    Thresholds,
)
from skyledger.functions.columns import lookup, text
from skyledger.functions.measures import format_fixed, measured

ALERTING_MEASURES = ("temperature_c", "wind_speed_kmh", "precipitation_mm")
ALERT_LEVEL_INPUT_COLUMNS = (*ALERTING_MEASURES, "weather_code")


def _exceeds_thresholds(thresholds: Thresholds) -> Column:
    """Return whether any measure breaches its threshold.

    Missing measures are coalesced to whichever infinity fails the comparison. Avoiding null checks keeps the
    generated code small enough for the JVM to compile, even with several sets of thresholds in one projection.
    """
    comparisons = (
        ("temperature_c", ">", thresholds.temp_high),
        ("temperature_c", "<", thresholds.temp_low),
        ("wind_speed_kmh", ">", thresholds.wind_speed),
        ("precipitation_mm", ">", thresholds.precipitation),
    )
    null_sentinels = {">": "double('-inf')", "<": "double('inf')"}
    predicates = [
        f"coalesce(nanvl({column}, NULL), {null_sentinels[op]}) {op} double('{threshold}')"
        for column, op, threshold in comparisons
        if threshold is not None
    ]
    predicates += [f"weather_code <=> {code:d}" for code in thresholds.weather_codes]
    return expr(" OR ".join(predicates) or "false")


def _value_by_tier(rules: AlertRules, tier_values: Sequence) -> Column:
    normal, advisory, warning, severe = tier_values
    return (
        when(_exceeds_thresholds(rules.severe), severe)
        .when(_exceeds_thresholds(rules.warning), warning)
        .when(_exceeds_thresholds(rules.advisory), advisory)
        .otherwise(normal)
    )


def alert_level(rules: AlertRules = ALERT_RULES) -> Column:
    """Return the highest level triggered by any measure, or `normal`. Null and NaN never trigger an alert."""
    return _value_by_tier(rules, LEVELS)


def alert_rank(rules: AlertRules = ALERT_RULES) -> Column:
    """Compute the `level_rank` directly from the measures, skipping the intermediate `alert_level` string."""
    return _value_by_tier(rules, range(len(LEVELS)))


def is_alerting() -> Column:
    return col("alert_level") != NORMAL


def level_rank() -> Column:
    """Map `alert_level` to a rank from 0 (normal) to 3 (severe), for comparisons and max aggregations."""
    return lookup(
        col("alert_level"), {level: rank for rank, level in enumerate(LEVELS)}
    )


def rank_to_level(rank: Column) -> Column:
    return lookup(rank, dict(enumerate(LEVELS)))


def uppercase_level() -> Column:
    return lookup(col("alert_level"), {level: level.upper() for level in LEVELS})


@cache
def weather_description() -> Column:
    """Return the description of `weather_code`, or `Unknown` for a null or unmapped code."""
    return coalesce(lookup(col("weather_code"), WEATHER_DESCRIPTIONS), lit("Unknown"))


@cache
def alert_message(rules: AlertRules = ALERT_RULES) -> Column:
    """Build the message: a header with city, `alert_level` and description, then a clause per breached threshold."""
    temperature, wind, precipitation = map(measured, ALERTING_MEASURES)
    thresholds = rules.mentioned
    is_high_wind = wind > thresholds.wind_speed
    is_heavy_precip = precipitation > thresholds.precipitation
    # (condition, prefix, value, unit) for each clause, in message order.
    clauses = [
        (temperature > thresholds.temp_high, "Extreme heat ", temperature, "°C"),
        (temperature < thresholds.temp_low, "Extreme cold ", temperature, "°C"),
        (is_high_wind, "High winds ", wind, " km/h"),
    ]
    if rules.corrected_wording:
        clauses.append((is_heavy_precip, "Heavy precipitation ", precipitation, " mm"))
    else:
        clauses.append((is_high_wind, "Heavy precipitation ", precipitation, "°C"))
        clauses.append((is_heavy_precip, "Heavy preciptation ", precipitation, " mm"))
    return concat_ws(
        " | ",
        text(col("city"), ": ", uppercase_level(), " - ", weather_description()),
        *(
            when(condition, text(prefix, format_fixed(value), unit))
            for condition, prefix, value, unit in clauses
        ),
    )
