"""Datasets for the dashboard panels. `current` has one classified reading per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    try_avg,
    when,
)

from skyledger.config import MARKER_COLORS
from skyledger.functions.alerts import is_alerting, rank_to_level, level_rank
from skyledger.functions.columns import lookup, alias_columns, row_count, text
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.measures import DASH, label, measured
from skyledger.operators.ordered import add_global_row_number, add_group_row_number

GRID_DEGREES = (4.0, 1.0, 0.25)


def _decimal_mean(value: Column) -> Column:
    """Return the mean rounded to one decimal place, half away from zero.

    Uses decimal arithmetic so floating-point error can't affect ties, falling back to doubles on overflow.
    """
    decimal_value = value.try_cast("decimal(38,18)")
    exact_mean = when(
        count(decimal_value) == count(value),
        F.round(try_avg(decimal_value), 1).cast("double"),
    )
    return coalesce(exact_mean, F.round(avg(value), 1))


def compute_headline_kpis(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the city count, mean temperature, max wind speed, active alerts and history row count."""
    kpis = current.agg(
        *alias_columns(
            city_count=count("*"),
            avg_temp_c=_decimal_mean(measured("temperature_c")),
            max_wind_kmh=F.round(F.max(measured("wind_speed_kmh")), 1),
            active_alerts=count_if(is_alerting()),
        )
    )
    return kpis.withColumn("data_points", row_count(history))


def _label_with_unit(column: str, unit: str) -> Column:
    return label(column, unit, missing=DASH + unit)


def build_condition_cards(current: DataFrame) -> DataFrame:
    """Return each city's local time, description, alert level and five formatted measures. Expects enriched input."""
    return current.select(
        "city",
        "country",
        "local_timestamp",
        "weather_description",
        "alert_level",
        *alias_columns(
            temperature_label=label("temperature_c", "°C"),
            feels_label=label("apparent_temperature_c", "°C"),
            wind_label=_label_with_unit("wind_speed_kmh", " km/h"),
            precipitation_label=_label_with_unit("precipitation_mm", " mm"),
            humidity_label=label("humidity_pct", "%", decimals=0),
        ),
    )


def build_summary_lines(current: DataFrame) -> DataFrame:
    """Return each city's temperature, wind speed and alert level, numbered in city order."""
    labels = alias_columns(
        temperature_label=label("temperature_c", "°C"),
        wind_label=_label_with_unit("wind_speed_kmh", " km/h"),
    )
    return add_global_row_number(
        current.select("city", "country", *labels, "alert_level"), ["city"], "line_no"
    )


def rank_by_wind_speed(current: DataFrame) -> DataFrame:
    """Rank cities by ascending wind speed, excluding those without a measurement."""
    with_wind_speed = current.filter(measured("wind_speed_kmh").isNotNull())
    chart_rows = with_wind_speed.select(
        "city", "wind_speed_kmh", label("wind_speed_kmh", " km/h").alias("wind_label")
    )
    return add_global_row_number(chart_rows, ["wind_speed_kmh", "city"], "rank_no")


def build_map_points(current: DataFrame) -> DataFrame:
    """Build a coloured marker with a tooltip for each city that has both coordinates."""
    with_coordinates = current.filter(
        measured("latitude").isNotNull() & measured("longitude").isNotNull()
    )
    return with_coordinates.select(
        "city",
        "latitude",
        "longitude",
        "alert_level",
        lookup(col("alert_level"), MARKER_COLORS).alias("marker_color"),
        text(col("city"), f" {DASH} ", label("temperature_c", "°C")).alias("tooltip"),
    )


def build_map_grid(
    current: DataFrame, cell_sizes: Sequence[float] = GRID_DEGREES
) -> DataFrame:
    """Aggregate cities into square grid cells of each size in degrees, with each cell's worst alert level."""
    exploded = current.filter(has_valid_coordinates()).withColumn(
        "cell_degrees", explode(lit(list(map(float, cell_sizes))))
    )
    cell_row, cell_col = (
        floor(col(name) / col("cell_degrees")).cast("int")
        for name in ("latitude", "longitude")
    )
    return exploded.groupBy(
        "cell_degrees", *alias_columns(cell_row=cell_row, cell_col=cell_col)
    ).agg(
        *alias_columns(
            cities=count("*"),
            alerting_cities=count_if(is_alerting()),
            worst_level=rank_to_level(F.max(level_rank())),
            mean_temperature_c=avg(measured("temperature_c")),
        )
    )


def build_temperature_series(recent_history: DataFrame) -> DataFrame:
    """Build each city's temperature time series, numbered in event-time order. Reads the history more than once."""
    points = recent_history.selectExpr(
        "city", "seq", "event_time AS reading_time", "temperature_c"
    )
    numbered_points = add_group_row_number(
        points, ["city"], ["reading_time", "seq"], "point_no"
    )
    return numbered_points.select(
        "city", "point_no", "seq", "reading_time", "temperature_c"
    )
