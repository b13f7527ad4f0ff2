"""Queries that enrich readings with alert levels, descriptions, messages and local timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.enrich import (
    with_descriptions,
    enrich,
    with_local_time,
    filter_with_city,
)
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import (
    read_classified_observations,
    read_observations,
    load_station_registry,
)
from skyledger.schemas import ENRICHED_READING_SCHEMA


def classify_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's highest alert level across temperature, wind, precipitation and weather code."""
    return read_classified_observations(spark, data_dir).select("seq", "alert_level")


ALERT_LEVELS_SQL = f"SELECT seq, alert_level FROM {sql.with_assessment()}"


def describe_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading's weather code to its description."""
    return with_descriptions(read_classified_observations(spark, data_dir)).select(
        "seq", "weather_code", "weather_description"
    )


WEATHER_DESCRIPTIONS_SQL = (
    f"SELECT seq, weather_code, weather_description FROM {sql.with_assessment()}"
)


def build_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert message for each reading with a city, including those at the `normal` level."""
    return with_descriptions(
        filter_with_city(read_classified_observations(spark, data_dir))
    ).select("seq", "alert_message")


ALERT_MESSAGES_SQL = f"SELECT seq, alert_message FROM {sql.READINGS}"


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's timestamp to its city's time zone, with the abbreviation in effect at that time."""
    localized = with_local_time(
        read_observations(spark, data_dir, spread=True),
        load_station_registry(spark, data_dir),
    )
    return localized.select("seq", "zone_name", "local_timestamp")


LOCAL_TIMESTAMPS_SQL = f"SELECT seq, zone_name, local_timestamp FROM {sql.localized(sql.with_assessment())}"


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a city, enriched with local time, description, alert level and alert message."""
    enriched = enrich(
        filter_with_city(read_observations(spark, data_dir, spread=True)),
        load_station_registry(spark, data_dir),
    )
    return enriched.select("seq", *ENRICHED_READING_SCHEMA)


ENRICHED_READINGS_SQL = f"""
SELECT seq, {sql.FIELDS}, {sql.ENRICHMENT_FIELDS}, alert_message FROM {sql.localized(sql.READINGS)}"""
