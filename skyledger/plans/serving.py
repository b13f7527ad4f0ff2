"""Serving queries for dashboard panels, CSV exports and the daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_HISTORY_HOURS, RETENTION
from skyledger.functions.times import as_utc
from skyledger.jobs import dashboard
from skyledger.jobs.dashboard import DEFAULT_FILTERS, Controls
from skyledger.jobs.reports import write_daily_summary
from skyledger.operators import history, nearest, panels, views
from skyledger.operators.enrich import enrich, filter_with_city
from skyledger.plans import sql_terms as sql
from skyledger.plans.alerting import ACTIVE_ALERTS_SQL
from skyledger.plans.inputs import (
    AS_OF,
    read_current_readings,
    build_current_table,
    create_scratch_store,
    read_observations,
    load_station_registry,
)
from skyledger.runtime import materialize, scratch_folder
from skyledger.schemas import ENRICHED_READING_SCHEMA, Schema
from skyledger.sources.csv_export import read_export
from skyledger.sources.landed import read_landed
from skyledger.sources.tables import CURRENT, HISTORY


def history_window(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours: int = DEFAULT_HISTORY_HOURS,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Return enriched history for the last `hours` hours, sorted by time and optionally filtered to `cities`."""
    # Sorting scans its input twice, so materialize the filtered readings first.
    recent_readings = materialize(
        history.filter_recent(read_observations(spark, data_dir), now, hours, cities)
    )
    return history.as_window_rows(
        enrich(recent_readings, load_station_registry(spark, data_dir))
    ).orderBy("parsed_time", "seq")


HISTORY_WINDOW_SQL = f"""
SELECT seq, city, country, latitude, longitude, event_time AS parsed_time, {sql.MEASURE_FIELDS}, {sql.ENRICHMENT_FIELDS}
FROM {sql.localized(sql.READINGS)} WHERE event_time >= {sql.NOW} - INTERVAL 6 HOUR ORDER BY event_time, seq"""


def temperature_series(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each city's temperature time series for the last six hours."""
    return panels.build_temperature_series(
        history.filter_recent(read_observations(spark, data_dir), now)
    )


TEMPERATURE_SERIES_SQL = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY event_time, seq) AS point_no, seq,
    event_time AS reading_time, temperature_c
FROM {sql.READINGS} WHERE event_time >= {sql.NOW} - INTERVAL 6 HOUR"""


def condition_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's dashboard card: local time, description, alert level and five formatted measures."""
    return panels.build_condition_cards(build_current_table(spark, data_dir))


CONDITION_CARDS_SQL = f"""
SELECT city, country, {sql.ENRICHMENT_FIELDS}, {sql.label("t", "°C")} AS temperature_label,
    {sql.label("apparent_temperature_c", "°C")} AS feels_label, {sql.label("w", " km/h", "— km/h")} AS wind_label,
    {sql.label("p", " mm", "— mm")} AS precipitation_label,
    {sql.label("humidity_pct", "%", decimals=0)} AS humidity_label
FROM {sql.localized(sql.CURRENT_READINGS)}"""


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one map marker per city, coloured by alert level, with its tooltip."""
    return panels.build_map_points(read_current_readings(spark, data_dir))


MAP_POINTS_SQL = f"""
SELECT city, latitude, longitude, alert_level,
    ['green', 'blue', 'orange', 'red'][list_position({sql.LEVEL_LIST}, alert_level)] AS marker_color,
    city || ' — ' || {sql.label("t", "°C")} AS tooltip
FROM {sql.CURRENT_READINGS} WHERE NOT isnan(latitude) AND NOT isnan(longitude)"""


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate map markers into grid cells at three zoom levels."""
    return panels.build_map_grid(read_current_readings(spark, data_dir))


MAP_GRID_SQL = f"""
SELECT cell_degrees, floor(latitude / cell_degrees)::INT AS cell_row, floor(longitude / cell_degrees)::INT AS cell_col,
    count(*) AS cities, count(*) FILTER (alert_level != 'normal') AS alerting_cities,
    {sql.WORST_LEVEL} AS worst_level, avg(t) AS mean_temperature_c
FROM (SELECT *, unnest([4, 1, 0.25]::DOUBLE[]) AS cell_degrees FROM {sql.CURRENT_READINGS} WHERE {sql.HAS_VALID_COORDINATES})
GROUP BY 1, 2, 3"""


def wind_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by current wind speed in ascending order."""
    return panels.rank_by_wind_speed(
        materialize(
            read_current_readings(spark, data_dir).select("city", "wind_speed_kmh")
        )
    )


WIND_RANKING_SQL = f"""
SELECT city, wind_speed_kmh, {sql.label("w", " km/h")} AS wind_label, row_number() OVER (ORDER BY w, city) AS rank_no
FROM {sql.CURRENT_READINGS} WHERE w IS NOT NULL"""


def nearest_fresh_city(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """For each stale city, find the nearest city within 100 km with fresh data to show as a fallback."""
    return nearest.find_nearest_fresh(read_current_readings(spark, data_dir), now)


NEAREST_FRESH_SQL = f"""
WITH placed AS (
    SELECT city, latitude, longitude, t, event_time < {sql.NOW} - INTERVAL 10 MINUTE AS stale
    FROM {sql.CURRENT_READINGS} WHERE event_time IS NOT NULL AND {sql.HAS_VALID_COORDINATES}
)
SELECT city, fresh_city, distance_km, fresh_temperature_c FROM placed here LEFT JOIN LATERAL (
    SELECT there.city AS fresh_city, there.t AS fresh_temperature_c, {sql.distance_km("here", "there")} AS distance_km
    FROM placed there WHERE NOT there.stale AND distance_km <= 100
    ORDER BY round(distance_km, 9), fresh_city LIMIT 1) ON true
WHERE stale"""

_VIEWS_SQL = r"""(
    SELECT view_id, city_a, city_b, coalesce(window_hours, 6) AS window_hours, list_distinct([
        regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR entry IN string_split(coalesce(cities_text, ''), ',') IF regexp_matches(entry, '[^\s\pZ]')]) AS entries
    FROM dashboard_views)"""
_VIEW_FILTER_SQL = f"event_time >= {sql.NOW} - to_hours(window_hours) AND (len(entries) = 0 OR list_contains(entries, city))"


def view_history_filter(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize the history matching each dashboard session's time window and free-text city filter."""
    return views.compute_selection_stats(
        read_landed(spark, data_dir, "dashboard_views"),
        read_observations(spark, data_dir),
        now,
    )


VIEW_SELECTIONS_SQL = f"""
SELECT view_id, window_hours, len(entries) AS filter_entries, count(seq) AS readings,
    count(DISTINCT city) AS cities, min(event_time) AS first_time, max(event_time) AS last_time
FROM {_VIEWS_SQL} LEFT JOIN {sql.READINGS} ON {_VIEW_FILTER_SQL} GROUP BY ALL"""


def city_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current conditions of each session's two selected cities."""
    return views.compare_cities(
        read_landed(spark, data_dir, "dashboard_views"),
        read_current_readings(spark, data_dir),
    )


CITY_PAIRS_SQL = f"""
WITH cities AS {sql.CURRENT_READINGS}
SELECT view_id, a.city AS city_a, b.city AS city_b, a.t AS temperature_a, b.t AS temperature_b,
    coalesce(a.w, 0) AS wind_a, coalesce(b.w, 0) AS wind_b, a.alert_level AS level_a, b.alert_level AS level_b,
    a.weather_description AS description_a, b.weather_description AS description_b
FROM dashboard_views
JOIN cities a ON a.city = coalesce(city_a, (SELECT city FROM cities ORDER BY city LIMIT 1))
JOIN cities b ON b.city = coalesce(city_b, (SELECT city FROM cities ORDER BY city LIMIT 1 OFFSET 1))
WHERE a.city != b.city"""


def city_pair_history(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return temperature series for each session's two selected cities, applying its time window and city filter."""
    sessions = read_landed(spark, data_dir, "dashboard_views")
    return views.compare_history(
        sessions,
        read_current_readings(spark, data_dir),
        read_observations(spark, data_dir),
        now,
    )


CITY_PAIR_HISTORY_SQL = f"""
SELECT view_id, side, seq, city, event_time AS reading_time, temperature_c
FROM (SELECT view_id, unnest(['a', 'b']) AS side, unnest([city_a, city_b]) AS city FROM ({CITY_PAIRS_SQL}))
JOIN {_VIEWS_SQL} USING (view_id) JOIN {sql.READINGS} USING (city) WHERE {_VIEW_FILTER_SQL}"""


def headline_figures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute only the dashboard's five headline KPIs, for status checks that don't need panel data."""
    retained = history.drop_expired(
        filter_with_city(read_observations(spark, data_dir)), now - RETENTION
    )
    return panels.compute_headline_kpis(
        read_current_readings(spark, data_dir), retained
    )


HEADLINE_SQL = f"""
SELECT count(*) AS city_count, round(avg(t::DECIMAL(28, 12)), 1) AS avg_temp_c,
    round(max(w)::DECIMAL(28, 12), 1)::DOUBLE AS max_wind_kmh,
    count(*) FILTER (alert_level != 'normal') AS active_alerts,
    (SELECT count(*) FROM {sql.READINGS} WHERE {sql.UNEXPIRED}) AS data_points
FROM {sql.CURRENT_READINGS}"""


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    controls: Controls = DEFAULT_FILTERS,
) -> DataFrame:
    """Write the data for every panel and return the headline KPIs with each panel's row count."""
    readings = filter_with_city(read_observations(spark, data_dir))
    alerts = read_landed(spark, data_dir, "stored_alerts")
    current = build_current_table(spark, data_dir)
    retained = history.drop_expired(readings, now - RETENTION)
    return dashboard.write_panels(
        create_scratch_store(spark), current, retained, readings, alerts, now, controls
    )


REFRESHED_DASHBOARD_SQL = f"""
SELECT *, (SELECT count(*) FROM ({ACTIVE_ALERTS_SQL})) AS alert_panel_rows,
    (SELECT count(*) FROM ({TEMPERATURE_SERIES_SQL})) AS series_points,
    (SELECT count(*) FROM ({WIND_RANKING_SQL})) AS wind_bars,
    (SELECT count(*) FROM ({MAP_POINTS_SQL})) AS map_markers
FROM ({HEADLINE_SQL})"""


def daily_summary_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write and return a dated snapshot of every city's temperature, wind and alert level."""
    store = create_scratch_store(spark)
    store.load({CURRENT: read_current_readings(spark, data_dir)})
    return write_daily_summary(store, as_utc(now).date()).drop("subject")


DAILY_SUMMARY_SQL = f"""
SELECT city, country, {sql.label("t", "°C")} AS temperature_label, {sql.label("w", " km/h", "— km/h")} AS wind_label,
    alert_level, row_number() OVER (ORDER BY city) AS line_no, CAST({sql.NOW} AS DATE) AS summary_date
FROM {sql.CURRENT_READINGS}"""


def _csv_round_trip_sql(schema: Schema) -> str:
    nullify_templates = {
        "string": "nullif({0}, '') AS {0}",
        "double": sql.number("{0}") + " AS {0}",
    }
    return ", ".join(
        nullify_templates.get(data_type, "{0}").format(name)
        for name, data_type in schema.items()
    )


def export_current_csv(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Export the current conditions as CSV and read the export back into a DataFrame."""
    store = create_scratch_store(spark)
    store.load({CURRENT: build_current_table(spark, data_dir)})
    return read_export(
        spark,
        dashboard.export_current(store, scratch_folder(spark, "export"), now),
        ENRICHED_READING_SCHEMA,
    )


EXPORTED_CURRENT_SQL = f"SELECT {_csv_round_trip_sql(ENRICHED_READING_SCHEMA)} FROM {sql.localized(sql.CURRENT_READINGS)}"


def export_history_csv(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    controls: Controls = DEFAULT_FILTERS,
) -> DataFrame:
    """Export the selected history window as CSV and read the export back into a DataFrame."""
    store = create_scratch_store(spark)
    recent_readings = history.filter_recent(
        read_observations(spark, data_dir), now, controls.hours
    )
    store.load(
        {HISTORY: enrich(recent_readings, load_station_registry(spark, data_dir))}
    )
    path = dashboard.export_history(
        store, scratch_folder(spark, "export"), now, controls
    )
    return read_export(spark, path, history.WINDOW_ROW_SCHEMA)


EXPORTED_HISTORY_SQL = f"SELECT {_csv_round_trip_sql(history.WINDOW_ROW_SCHEMA)} FROM ({HISTORY_WINDOW_SQL})"
