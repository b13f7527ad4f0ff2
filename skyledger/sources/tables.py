"""Definitions of the tables that jobs maintain in a store."""

from __future__ import annotations

from skyledger.operators.incidents import (
    INCIDENT_SCHEMA,
    INCIDENT_KEY_SCHEMA,
    INCIDENT_LINE_SCHEMA,
)
from skyledger.schemas import (
    ENRICHED_READING_SCHEMA,
    HISTORY_READING_SCHEMA,
    MESSAGE_SCHEMA,
    OBSERVATION_SCHEMA,
    READING_SCHEMA,
)
from skyledger.sources.store import Table

# `seq` is unique and ordered only within a `feed`. `delivery` is the version of the commit that ingested the row.
_ARRIVAL_SCHEMA = {"seq": "bigint", "delivery": "bigint"}

CURRENT = Table(
    "current_weather",
    {**_ARRIVAL_SCHEMA, "feed": "string", **ENRICHED_READING_SCHEMA},
    key=("city",),
    is_snapshot=True,
)

# `versions` is null until compaction has deduplicated the reading.
HISTORY = Table(
    "weather_history",
    {
        **_ARRIVAL_SCHEMA,
        "batch_id": "bigint",
        **HISTORY_READING_SCHEMA,
        "event_time": "timestamp",
        "versions": "bigint",
    },
    key=("seq",),
    partitioned_by="event_time",
)

# An alert has its reading's `seq`, or an `alert_id` if it was imported from another log.
ALERTS = Table(
    "weather_alerts",
    {
        **_ARRIVAL_SCHEMA,
        "alert_id": "bigint",
        "city": "string",
        "time_text": "string",
        "local_timestamp": "string",
        "alert_level": "string",
        "alert_message": "string",
        "event_time": "timestamp",
    },
    key=("seq",),
    partitioned_by="event_time",
)

WEATHER_TABLES = (CURRENT, HISTORY, ALERTS)

# Latch and cooldown state, stored separately from the alert log so that expiring alerts doesn't reset it.
LATCHES = Table(
    "notification_latches",
    {"city": "string", "alert_level": "string"},
    is_snapshot=True,
)
COOLDOWNS = Table(
    "alert_cooldowns", {**LATCHES.schema, "event_time": "timestamp"}, is_snapshot=True
)

ALERT_OUTBOX = Table(
    "alert_outbox",
    {
        "seq": "bigint",
        "subject": "string",
        "city": "string",
        "country": "string",
        "alert_level": "string",
        "alert_message": "string",
        "temperature_label": "string",
        "wind_label": "string",
    },
    key=("seq",),
)

SUMMARY_OUTBOX = Table(
    "summary_outbox",
    {
        "subject": "string",
        "city": "string",
        "country": "string",
        "temperature_label": "string",
        "wind_label": "string",
        "alert_level": "string",
        "line_no": "bigint",
        "summary_date": "date",
    },
    key=("summary_date", "city"),
    partitioned_by="summary_date",
)

INCIDENTS = Table("incidents", INCIDENT_SCHEMA, key=tuple(INCIDENT_KEY_SCHEMA))
INCIDENT_LINES = Table(
    "incident_lines", INCIDENT_LINE_SCHEMA, key=tuple(INCIDENT_KEY_SCHEMA)
)

QUALITY_ISSUES = Table(
    "quality_issues",
    {
        "batch_id": "bigint",
        "issue_no": "bigint",
        "check_name": "string",
        "severity": "string",
        "seq": "bigint",
        "message": "string",
    },
    partitioned_by="batch_id",
)
# Readings from all backlogs processed so far, limited to the columns that the quality checks need.
APPLIED_READINGS = Table(
    "applied_readings", OBSERVATION_SCHEMA, key=("seq",), partitioned_by="batch_id"
)

QUARANTINE = Table(
    "quarantined_messages", {**MESSAGE_SCHEMA, "status": "string"}, key=("seq",)
)
VALID_READINGS = Table("valid_readings", OBSERVATION_SCHEMA, key=("seq",))
REJECTED_READINGS = Table(
    "rejected_readings", {**OBSERVATION_SCHEMA, "missing_field": "string"}, key=("seq",)
)

_POLL_SCHEMA = {
    "response_id": "bigint",
    "list_id": "bigint",
    "fetched_at": "timestamp",
    "status": "string",
}
POLLS = Table(
    "polls",
    {**_POLL_SCHEMA, "published": "bigint", "total": "bigint"},
    key=("response_id",),
)
FAILED_POLLS = Table(
    "failed_polls",
    {**_POLL_SCHEMA, "http_status": "int", "body": "string"},
    key=("response_id",),
)
SKIPPED_RECORDS = Table(
    "skipped_records",
    {
        "response_id": "bigint",
        "station_idx": "bigint",
        **READING_SCHEMA,
        "missing_field": "string",
    },
    key=("response_id", "station_idx"),
)
