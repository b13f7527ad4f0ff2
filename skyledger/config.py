"""Weather network configuration: alert thresholds, data quality rules and time windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

NORMAL, ADVISORY, WARNING, SEVERE = LEVELS = ("normal", "advisory", "warning", "severe")
NOTIFYING_LEVELS = (WARNING, SEVERE)

RETENTION = timedelta(hours=24)
MAX_LAG = timedelta(minutes=10)
OUTAGE_GAP = timedelta(minutes=30)
ALERT_PANEL_WINDOW = timedelta(hours=6)
DEFAULT_HISTORY_HOURS = 6
MAX_HISTORY_HOURS = 24

# Fields required to publish a reading, in validation order.
REQUIRED_FIELDS = (
    "city",
    "time_text",
    "temperature_c",
    "wind_speed_kmh",
    "weather_code",
)

# Display text for WMO present-weather codes.
WEATHER_DESCRIPTIONS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Foggy",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm w/ hail",
    99: "Thunderstorm w/ heavy hail",
}

# Map marker colour for each alert level.
MARKER_COLORS = {NORMAL: "green", ADVISORY: "blue", WARNING: "orange", SEVERE: "red"}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that a reading breaches when any measure is strictly beyond its limit. None disables a limit."""

    temp_high: float | None = None
    temp_low: float | None = None
    wind_speed: float | None = None
    precipitation: float | None = None
    weather_codes: tuple[int, ...] = ()


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds, message wording and the cooldown between logged alerts.

    `mentioned` holds the thresholds beyond which a measure gets its own clause in the alert message. The
    legacy wording has two bugs that downstream consumers may already match on: the typo "preciptation", and a
    precipitation clause in °C triggered by high winds. `corrected_wording` fixes both.
    """

    severe: Thresholds = Thresholds(45, -30, 100, None, (96, 99))
    warning: Thresholds = Thresholds(40, -20, 70, 10, (95,))
    advisory: Thresholds = Thresholds(35, -10, 50, 5, (65, 67, 75, 82, 86))
    mentioned: Thresholds = Thresholds(35, -10, 50, 5)
    cooldown: timedelta = timedelta(hours=1)
    corrected_wording: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules: the fields every reading should have and the valid temperature range."""

    critical_fields: tuple[str, ...] = (
        "temperature_c",
        "wind_speed_kmh",
        "weather_code",
        "humidity_pct",
        "apparent_temperature_c",
    )
    temp_min: float = -10
    temp_max: float = 55


ALERT_RULES = AlertRules()
QUALITY_RULES = QualityRules()
