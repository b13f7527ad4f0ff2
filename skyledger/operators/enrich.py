"""Row-level validation and enrichment of readings. All transformations are stateless, so they also run on streams."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    when,
)

from skyledger.config import ALERT_RULES, REQUIRED_FIELDS, AlertRules
from skyledger.functions.alerts import alert_level, alert_message, weather_description
from skyledger.functions.times import to_utc_ntz, with_event_time
from skyledger.functions.zones import abbreviations
from skyledger.operators.stations import Register
from skyledger.schemas import JSON_FIELD_NAMES

DEFAULT_ZONE = "UTC"


def filter_with_city(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null city. An empty string is a valid city name."""
    return readings.filter("city IS NOT NULL")


def reject_missing_city(readings: DataFrame) -> DataFrame:
    """Return the readings with a null city, marked as rejected in `missing_field`."""
    return readings.filter("city IS NULL").withColumn("missing_field", lit("city"))


def first_missing_field() -> Column:
    """Return the JSON name of the first required field that is null, or null if all are present."""
    return coalesce(
        *(when(isnull(name), JSON_FIELD_NAMES[name]) for name in REQUIRED_FIELDS)
    )


def with_alert_level(readings: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """Add `alert_level`."""
    return readings.withColumn("alert_level", alert_level(rules))


def with_descriptions(
    classified: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Add `weather_description` and `alert_message` to classified readings."""
    return classified.withColumns(
        {
            "weather_description": weather_description(),
            "alert_message": alert_message(rules),
        }
    )


def with_local_time(
    readings: DataFrame, registry: Register, spread_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add `event_time`, `zone_name` and `local_timestamp` (formatted as `YYYY-MM-DD HH:MM:SS ABBR`).

    Cities that are unregistered or have no time zone default to UTC. If the time can't be parsed or the
    zone is invalid, `local_timestamp` falls back to the raw `time_text`.
    """
    with_zone = registry.attach(
        readings,
        "zone_name",
        registry.clock_zone().alias("_clock"),
        spread_by=spread_by,
    )
    localized = with_event_time(with_zone).withColumns(
        {
            "zone_name": expr(f"coalesce(zone_name, '{DEFAULT_ZONE}')"),
            "_local": expr(
                "IF(zone_name IS NULL, event_time, from_utc_timestamp(event_time, _clock))"
            ),
        }
    )
    abbreviation_lookup = _build_abbreviation_table(registry)
    join_condition = expr(
        "zone_name = named_zone AND unix_seconds(_local) - unix_seconds(event_time) = utc_offset"
        " AND unix_seconds(event_time) >= used_from AND unix_seconds(event_time) < used_until"
    )
    formatted_time = concat_ws(
        " ", to_utc_ntz(col("_local")).cast("string"), "abbreviation"
    )
    return (
        localized.join(broadcast(abbreviation_lookup), join_condition, "left")
        .withColumn(
            "local_timestamp",
            when(isnull("_local"), col("time_text")).otherwise(formatted_time),
        )
        .drop("_clock", "_local", *abbreviation_lookup.columns)
    )


def _build_abbreviation_table(registry: Register) -> DataFrame:
    """Build the abbreviation lookup for the time zones in use (under 3,000 rows even for the full IANA database)."""
    rows = [
        {"named_zone": zone, **entry._asdict()}
        for zone in sorted({DEFAULT_ZONE, *registry.zones})
        for entry in abbreviations(zone)
    ]
    return registry.stations.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def enrich(
    readings: DataFrame,
    registry: Register,
    rules: AlertRules = ALERT_RULES,
    spread_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add event time, local time, description, alert level and alert message to every reading."""
    return with_descriptions(
        with_alert_level(
            with_local_time(readings, registry, spread_by).drop("zone_name"), rules
        ),
        rules,
    )


def enrich_current(
    current: DataFrame, registry: Register, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Apply `enrich` to a table with one reading per city, which needs no skew handling."""
    return enrich(current, registry, rules, spread_by=())
