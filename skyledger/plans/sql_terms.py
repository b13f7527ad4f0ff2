"""Pieces of DuckDB SQL that the statements beside the queries share."""

from __future__ import annotations

from skyledger.config import WEATHER_DESCRIPTIONS
from skyledger.plans.inputs import AS_OF
from skyledger.schemas import MEASURES_SCHEMA, JSON_FIELD_NAMES, READING_SCHEMA

NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
FIELDS = ", ".join(READING_SCHEMA)
MEASURE_FIELDS = ", ".join(MEASURES_SCHEMA)
ENRICHMENT_FIELDS = "local_timestamp, weather_description, alert_level"
LEVEL_LIST = "['normal', 'advisory', 'warning', 'severe']"
WORST_LEVEL = f"{LEVEL_LIST}[max(list_position({LEVEL_LIST}, alert_level))]"
UNEXPIRED = f"(event_time IS NULL OR event_time >= {NOW} - INTERVAL 24 HOUR)"
HAS_VALID_COORDINATES = (
    "NOT isnan(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)

EVENT_TIME = r"""
    CASE WHEN regexp_full_match(time_text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
        THEN make_timestamp(epoch_us(TRY_CAST(
            time_text || IF(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)))
    END"""


def number(column: str) -> str:
    return f"IF(isnan({column}), NULL, {column})"


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def label(value: str, unit: str, missing: str = "—", decimals: int = 1) -> str:
    return (
        f"coalesce(printf('%.{decimals}f', {number(value)}) || '{unit}', '{missing}')"
    )


def distance_km(a: str, b: str) -> str:
    """The great-circle distance between the `latitude` and `longitude` of two rows."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({b}.latitude - {a}.latitude) / 2) ** 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2)))"""


def json_field(document: str, path: str, kind: str) -> str:
    """A member of a JSON document; null if it is absent, or not a number where one is wanted."""
    value = f"json_extract_string({document}, '$.{path}')"
    found = f"json_type({document}, '$.{path}')"
    if kind == "string":
        return value
    allowed = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if kind == "double" else "")
    return f"IF({found} IN ({allowed}), TRY_CAST({value} AS {kind}), NULL)"


def with_assessment(source: str = "observations") -> str:
    """Readings with time, level, description and message, and `t`, `w` and `p`: measures without NaN."""
    descriptions = " ".join(
        f"WHEN {code} THEN '{words}'" for code, words in WEATHER_DESCRIPTIONS.items()
    )
    return f"""(
    SELECT *, {EVENT_TIME} AS event_time,
        {number("temperature_c")} AS t, {number("wind_speed_kmh")} AS w, {number("precipitation_mm")} AS p,
        CASE WHEN t > 45 OR t < -30 OR w > 100 OR weather_code IN (96, 99) THEN 'severe'
             WHEN t > 40 OR t < -20 OR w > 70 OR p > 10 OR weather_code = 95 THEN 'warning'
             WHEN t > 35 OR t < -10 OR w > 50 OR p > 5 OR weather_code IN (65, 67, 75, 82, 86) THEN 'advisory'
             ELSE 'normal' END AS alert_level,
        CASE weather_code {descriptions} ELSE 'Unknown' END AS weather_description,
        concat_ws(' | ', city || ': ' || upper(alert_level) || ' - ' || weather_description,
            IF(t > 35, printf('Extreme heat %.1f°C', t), NULL),
            IF(t < -10, printf('Extreme cold %.1f°C', t), NULL),
            IF(w > 50, printf('High winds %.1f km/h', w), NULL),
            IF(w > 50, printf('Heavy precipitation %.1f°C', p), NULL),
            IF(p > 5, printf('Heavy preciptation %.1f mm', p), NULL)) AS alert_message
    FROM {source})"""


# The abbreviations, by UTC offset in minutes, of the zones that this SQL can print. DuckDB has none itself.
_ZONE_ABBREVIATIONS = """(VALUES
    ('Africa/Abidjan', 0, 'GMT'), ('Africa/Cairo', 120, 'EET'), ('Africa/Cairo', 180, 'EEST'),
    ('Africa/Johannesburg', 120, 'SAST'), ('Africa/Lagos', 60, 'WAT'), ('Africa/Maputo', 120, 'CAT'),
    ('Africa/Nairobi', 180, 'EAT'), ('Africa/Tunis', 60, 'CET'), ('America/Winnipeg', -360, 'CST'),
    ('America/Winnipeg', -300, 'CDT'), ('Asia/Kolkata', 330, 'IST'), ('Australia/Adelaide', 570, 'ACST'),
    ('Australia/Adelaide', 630, 'ACDT'), ('Europe/Helsinki', 120, 'EET'), ('Europe/Helsinki', 180, 'EEST'),
    ('Pacific/Auckland', 720, 'NZST'), ('Pacific/Auckland', 780, 'NZDT'), ('UTC', 0, 'UTC')
    ) abbreviations (named_zone, minutes, abbreviation)"""


def localized(source: str) -> str:
    """Timed rows with `zone_name`, `local_time` and `local_timestamp`."""
    return f"""(
    SELECT zoned.*,
        coalesce(strftime(local_time, '%Y-%m-%d %H:%M:%S ') || abbreviation, time_text) AS local_timestamp
    FROM (SELECT timed.*, coalesce(stations.zone_name, 'UTC') AS zone_name,
              timezone(zones.name, timezone('UTC', event_time)) AS local_time
          FROM {source} timed LEFT JOIN stations ON stations.city = timed.city
          LEFT JOIN pg_timezone_names() zones ON zones.name = coalesce(stations.zone_name, 'UTC')) zoned
    LEFT JOIN {_ZONE_ABBREVIATIONS}
        ON named_zone = zone_name AND minutes = date_diff('minute', event_time, local_time))"""


def latest_per_city(source: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY city ORDER BY seq DESC NULLS LAST) = 1)"


def apply_cooldown(source: str, order: str) -> str:
    """The rows that pass the cooldown, found by stepping through each city's and level's candidates in order."""
    return f"""(
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY city, alert_level ORDER BY {order}) AS place
        FROM {source} WHERE alert_level != 'normal' AND event_time IS NOT NULL
    ), walk AS (
        SELECT city, alert_level, place, seq, event_time AS last_time, true AS is_logged FROM queue WHERE place = 1
        UNION ALL
        SELECT q.city, q.alert_level, q.place, q.seq,
            IF(q.event_time > last_time + INTERVAL 1 HOUR, q.event_time, last_time),
            q.event_time > last_time + INTERVAL 1 HOUR
        FROM walk JOIN queue q ON q.city = walk.city AND q.alert_level = walk.alert_level AND q.place = walk.place + 1
    )
    SELECT * FROM queue WHERE seq IN (SELECT seq FROM walk WHERE is_logged))"""


def apply_notification_latch(source: str, per: str = "city") -> str:
    """The first warning and the first severe row after each normal one."""
    return f"""(
    SELECT * FROM (
        SELECT *, count(*) FILTER (alert_level = 'normal') OVER (PARTITION BY {per} ORDER BY seq) AS normals
        FROM {source})
    WHERE alert_level IN ('warning', 'severe')
    QUALIFY row_number() OVER (PARTITION BY {per}, normals, alert_level ORDER BY seq) = 1)"""


def correlated_count(source: str, key: str, condition: str = "true") -> str:
    """The number of rows of `source` with the key of the row `outer_row`."""
    return f"(SELECT count(*) FROM {source} counted WHERE counted.{key} = outer_row.{key} AND {condition})"


READINGS = f"(SELECT * FROM {with_assessment()} WHERE city IS NOT NULL)"
TIMED_READINGS = f"(SELECT * FROM {READINGS} WHERE event_time IS NOT NULL)"
CURRENT_READINGS = latest_per_city(READINGS)
STORED_ALERTS = f"(SELECT *, {EVENT_TIME} AS event_time FROM stored_alerts)"

_JSON_FIELDS = ", ".join(
    f"{json_field('document', JSON_FIELD_NAMES[name], kind)} AS {name}"
    for name, kind in READING_SCHEMA.items()
)
DOCUMENTS = """(
    SELECT *, decode(msg_value, 'replace') AS value_text,
        IF(encode(value_text) = msg_value AND try(json_type(value_text)) = 'OBJECT', value_text, NULL) AS document
    FROM topic_messages)"""
DECODED = (
    f"(SELECT seq, arrived_at, msg_value, document, {_JSON_FIELDS} FROM {DOCUMENTS})"
)
ACCEPTED = f"(SELECT * FROM {with_assessment(DECODED)} WHERE city IS NOT NULL)"
