"""Distinguish faulty temperature readings from real extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    median,
    when,
)

from skyledger.config import ALERT_RULES, AlertRules
from skyledger.functions.alerts import ALERT_LEVEL_INPUT_COLUMNS, alert_level
from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import grid_cell_id
from skyledger.functions.measures import measured
from skyledger.functions.times import HOUR, period_index, with_event_time
from skyledger.models.linear import lag_hours
from skyledger.operators.enrich import with_alert_level, filter_with_city
from skyledger.operators.skew import lookup_join, repartition_by_size
from skyledger.operators.stations import Register
from skyledger.operators.trends import compute_hourly_medians
from skyledger.runtime import materialize

# The lowest and highest air temperatures ever recorded, with a margin.
_VALID_TEMPERATURE_RANGE_C = (-92, 58)
# A reading is anomalous beyond this many of its station's median deviations, subject to a minimum margin.
_MARGIN_DEVIATIONS = 6
_MIN_MARGIN_C = 5.0
# A jump is real if this many stations in a cell, and this fraction of those reporting, show it in the same hour.
_MIN_CORROBORATING_STATIONS = 3
_MIN_CORROBORATING_FRACTION = 0.3
_JUMP_KEYS = ("cell", "hour", "warmer")


def score_faults(
    readings: DataFrame, registry: Register, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Compute a temperature fault score for every reading that has a city.

    `fault_score` ranges from 0 to 1. It exceeds 0.5 when a temperature is outside the valid range, or deviates
    from `expected_c` by more than the station's margin without corroboration from neighbours. The `verdict` is
    then `fault`. Otherwise it is `extreme` for a temperature that raises an alert, `usual`, or `unscored` when
    there is insufficient data. `screened_level` is the alert level recomputed without faulty temperatures.
    """
    cell = grid_cell_id().alias("cell")
    baselines = materialize(
        registry.attach(_expectations(readings), cell, spread_by=())
    )
    anomaly_scores = materialize(
        _with_anomaly_scores(filter_with_city(readings), baselines)
    )

    temperature = measured("temperature_c")
    score = col("fault_score")
    in_range_score = (1 - 1 / (1 + F.pow("surprise", 2))) / coalesce(
        "witnesses", lit(1)
    )
    is_extreme = (temperature > rules.advisory.temp_high) | (
        temperature < rules.advisory.temp_low
    )
    verdict = (
        when(score.isNull(), "unscored")
        .when(score > 0.5, "fault")
        .when(is_extreme, "extreme")
        .otherwise("usual")
    )
    scored = (
        with_alert_level(
            lookup_join(
                anomaly_scores,
                _find_corroborated_jumps(anomaly_scores, baselines),
                _JUMP_KEYS,
                "left",
            ),
            rules,
        )
        .withColumn(
            "fault_score",
            when(~temperature.between(*_VALID_TEMPERATURE_RANGE_C), 1.0).otherwise(
                in_range_score
            ),
        )
        .withColumns({"verdict": verdict, "reported_c": col("temperature_c")})
        .withColumn("temperature_c", when(col("verdict") != "fault", temperature))
        .withColumn("screened_level", alert_level(rules))
    )
    result_columns = (
        "expected_c",
        "fault_score",
        "verdict",
        "alert_level",
        "screened_level",
    )
    return scored.selectExpr(
        "seq", "city", "reported_c AS temperature_c", *result_columns
    )


def _expectations(readings: DataFrame) -> DataFrame:
    """Compute each station's hourly and overall baseline temperatures and their anomaly margins.

    The hourly baseline is the median of the previous, current and next hourly medians, so an hour containing
    only a faulty reading can't set its own baseline. If one adjacent hour is missing, the station's overall
    median replaces it. All statistics are medians, which are robust to outliers.
    """
    station_window = Window.partitionBy("city")
    medians = compute_hourly_medians(
        readings.filter(col("temperature_c").between(*_VALID_TEMPERATURE_RANGE_C))
    )
    # The reading count is an upper bound on the number of medians.
    city_hours = repartition_by_size(medians, ["city"], readings.count()).withColumns(
        {
            "before": lag_hours("y", 1),
            "after": lag_hours("y", -1),
            "usual_c": median("y").over(station_window),
        }
    )
    rolling_median_sql = (
        "sort_array(array(y, coalesce(before, usual_c), coalesce(after, usual_c)))[1]"
    )
    return city_hours.select(
        "city",
        "hour",
        "usual_c",
        *alias_columns(
            hour_c=expr(
                f"IF(coalesce(before, after) IS NULL, NULL, {rolling_median_sql})"
            ),
            hour_margin=_MARGIN_DEVIATIONS
            * median(expr("abs(y - before)")).over(station_window),
            usual_margin=_MARGIN_DEVIATIONS
            * median(expr("abs(y - usual_c)")).over(station_window),
        ),
    )


def _with_anomaly_scores(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `expected_c`, a `warmer` flag and the anomaly score `surprise` (absolute error divided by the margin)."""
    hour = period_index(col("event_time"), HOUR).alias("hour")
    with_hour = with_event_time(readings).select(
        "seq", "city", hour, *ALERT_LEVEL_INPUT_COLUMNS
    )
    by_hour = baselines.filter("hour_c IS NOT NULL").select(
        "city", "hour", "hour_c", "hour_margin"
    )
    by_station = baselines.select("city", "cell", "usual_c", "usual_margin").distinct()
    joined = lookup_join(
        lookup_join(with_hour, by_station, ["city"], "left"),
        by_hour,
        ["city", "hour"],
        "left",
    )
    expected = coalesce("hour_c", "usual_c")
    margin = greatest(coalesce("hour_margin", "usual_margin"), lit(_MIN_MARGIN_C))
    error = measured("temperature_c") - expected
    score_columns = alias_columns(
        expected_c=expected, warmer=error > 0, surprise=F.abs(error) / margin
    )
    return joined.select(*with_hour.columns, "cell", *score_columns)


def _find_corroborated_jumps(
    anomaly_scores: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return each cell, hour and direction in which enough stations are anomalous to indicate real weather."""
    jumps = (
        anomaly_scores.filter("surprise > 1")
        .groupBy(*_JUMP_KEYS)
        .agg(count_distinct("city").alias("witnesses"))
    )
    station_counts = baselines.groupBy("cell", "hour").agg(
        count("*").alias("reporting")
    )
    is_corroborated = col("witnesses") >= greatest(
        lit(_MIN_CORROBORATING_STATIONS), _MIN_CORROBORATING_FRACTION * col("reporting")
    )
    return materialize(
        jumps.join(station_counts, ["cell", "hour"])
        .filter(is_corroborated)
        .drop("reporting")
    )
