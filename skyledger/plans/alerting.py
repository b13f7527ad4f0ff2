"""Queries for alert logging, notifications and historical analysis of both."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.alerts import ALERT_LEVEL_INPUT_COLUMNS
from skyledger.operators import alert_log, alert_review, cooldown, latch, systems
from skyledger.operators.enrich import with_descriptions, with_local_time
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import (
    AS_OF,
    read_classified_observations,
    read_current_readings,
    create_scratch_store,
    load_station_registry,
)
from skyledger.sources.landed import read_landed
from skyledger.sources.tables import ALERT_OUTBOX, ALERTS

_CANDIDATE_COLUMNS = ("seq", "city", "time_text", "alert_level")
_LOGGED_ALERTS_SQL = sql.apply_cooldown(sql.READINGS, "event_time, seq")


def alert_cooldown_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert log, with at most one alert per city and level in any hour."""
    logged_alerts = cooldown.log_by_time(
        read_classified_observations(spark, data_dir).select(
            *_CANDIDATE_COLUMNS, *ALERT_LEVEL_INPUT_COLUMNS
        )
    )
    store = create_scratch_store(spark)
    store.load(
        {
            ALERTS: with_descriptions(
                with_local_time(
                    logged_alerts, load_station_registry(spark, data_dir), spread_by=()
                )
            )
        }
    )
    return store.read(ALERTS).select(
        "seq", "city", "time_text", "local_timestamp", "alert_level", "alert_message"
    )


ALERT_LOG_SQL = f"""
SELECT seq, city, time_text, local_timestamp, alert_level, alert_message FROM {sql.localized(_LOGGED_ALERTS_SQL)}"""


def suppress_recent_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return alert candidates with no stored alert for the same city and level in the last hour."""
    stored_alerts = read_landed(spark, data_dir, "stored_alerts")
    return alert_log.without_recent_alert(
        read_classified_observations(spark, data_dir), stored_alerts, now
    ).select(*_CANDIDATE_COLUMNS)


UNSUPPRESSED_CANDIDATES_SQL = f"""
SELECT seq, city, time_text, alert_level FROM {sql.READINGS}
ANTI JOIN (FROM {sql.STORED_ALERTS} WHERE event_time >= {sql.NOW} - INTERVAL 1 HOUR) USING (city, alert_level)
WHERE alert_level != 'normal'"""


def notification_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that trigger a notification. Warning and severe each fire once per city until it returns to normal."""
    return latch.notifications(
        read_classified_observations(spark, data_dir).select(
            "seq", "city", "alert_level"
        )
    )


NOTIFICATIONS_SQL = (
    f"SELECT seq, city, alert_level FROM {sql.apply_notification_latch(sql.READINGS)}"
)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one ready-to-send message for every notification."""
    readings = read_classified_observations(spark, data_dir).select(
        "seq", "city", "country", "alert_level", *ALERT_LEVEL_INPUT_COLUMNS
    )
    store = create_scratch_store(spark)
    with store.transaction() as transaction:
        transaction.append_new(
            ALERT_OUTBOX, latch.outbox_messages(latch.notifications(readings))
        )
    return store.read(ALERT_OUTBOX)


ALERT_OUTBOX_SQL = f"""
SELECT seq,
    IF(alert_level = 'severe', '🚨', '⚠️') || ' [' || upper(alert_level) || '] Weather Alert — ' || city AS subject,
    city, country, alert_level, alert_message,
    {sql.label("t", "°C")} AS temperature_label, {sql.label("w", " km/h")} AS wind_label
FROM {sql.apply_notification_latch(sql.READINGS)}"""


def active_alert_panel(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest stored alert per city from the last six hours."""
    active_alerts = alert_log.active_alerts(
        read_landed(spark, data_dir, "stored_alerts"), now
    )
    return active_alerts.select(
        "city", "alert_id", "time_text", "alert_level", "alert_message"
    )


ACTIVE_ALERTS_SQL = f"""
SELECT city, alert_id, time_text, alert_level, alert_message FROM {sql.STORED_ALERTS}
WHERE event_time >= {sql.NOW} - INTERVAL 6 HOUR AND alert_level != 'normal'
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_time DESC, alert_id DESC) = 1"""


def active_alert_reconciliation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile the active alert count KPI with the alert panel per city, giving the reason for any mismatch."""
    logged_alerts = cooldown.log_by_time(
        read_classified_observations(spark, data_dir).select(*_CANDIDATE_COLUMNS)
    )
    return alert_log.reconcile(
        read_current_readings(spark, data_dir),
        alert_log.active_alerts(logged_alerts, now),
    )


ALERT_RECONCILIATION_SQL = f"""
SELECT city, alert_level AS current_level, logged_level,
    CASE WHEN alert_level = logged_level THEN 'agree' WHEN alert_level = 'normal' THEN 'cleared'
         WHEN logged_level IS NULL THEN 'unlogged' ELSE 'changed' END AS status
FROM {sql.CURRENT_READINGS} LEFT JOIN (
    SELECT city, last(alert_level ORDER BY event_time, seq) AS logged_level FROM {_LOGGED_ALERTS_SQL}
    WHERE event_time >= {sql.NOW} - INTERVAL 6 HOUR GROUP BY city) USING (city)
WHERE alert_level != 'normal' OR logged_level IS NOT NULL"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's runs of consecutive non-normal readings, with their time range and peak level."""
    return alert_review.find_alert_episodes(
        read_classified_observations(spark, data_dir)
    )


ALERT_EPISODES_SQL = f"""
SELECT city, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings, {sql.WORST_LEVEL} AS peak_level,
    min(event_time) AS started_at, max(event_time) AS ended_at, max(seq) = max(final_seq) AS is_open
FROM (SELECT *, count(*) FILTER (alert_level = 'normal') OVER (PARTITION BY city ORDER BY seq) AS normals,
          max(seq) OVER (PARTITION BY city) AS final_seq FROM {sql.READINGS})
WHERE alert_level != 'normal' GROUP BY city, normals"""


def time_in_alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of minutes each city spent at each alert level."""
    return alert_review.time_in_level(read_classified_observations(spark, data_dir))


TIME_IN_LEVEL_SQL = f"""
SELECT city, alert_level, count(*) AS readings, sum(least(coalesce(held, 6e8), 6e8)) / 6e7 AS minutes
FROM (SELECT *, epoch_us(lead(event_time) OVER (PARTITION BY city ORDER BY event_time, seq))
          - epoch_us(event_time) AS held FROM {sql.TIMED_READINGS})
GROUP BY ALL"""


def alert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert candidates, logged alerts and notifications per country and level."""
    return alert_review.funnel(read_classified_observations(spark, data_dir))


ALERT_FUNNEL_SQL = f"""
SELECT country, alert_level, count(*) AS candidates, count(DISTINCT city) AS cities,
    count(*) FILTER (seq IN (SELECT seq FROM {_LOGGED_ALERTS_SQL})) AS logged,
    count(*) FILTER (seq IN (SELECT seq FROM ({NOTIFICATIONS_SQL}))) AS notified
FROM {sql.READINGS} WHERE alert_level != 'normal' GROUP BY country, alert_level"""


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and notifications that each proposed threshold set would have triggered."""
    rule_sets = alert_review.read_rule_sets(
        read_landed(spark, data_dir, "threshold_sets")
    )
    return alert_review.backtest(
        read_classified_observations(spark, data_dir), rule_sets
    )


THRESHOLD_BACKTEST_SQL = f"""
WITH replayed AS (
    SELECT set_id, seq, city, list_position({sql.LEVEL_LIST}, reading.alert_level) AS usual_rank,
        coalesce(max(list_position({sql.LEVEL_LIST}, tier.alert_level)) FILTER (
            t > {sql.number("temp_high")} OR t < {sql.number("temp_low")} OR w > {sql.number("wind_speed")}
            OR p > {sql.number("precipitation")} OR list_contains(weather_codes, weather_code)), 1) AS new_rank
    FROM (SELECT *, unnest((SELECT list(DISTINCT set_id) FROM threshold_sets)) AS set_id FROM {sql.READINGS}) reading
    JOIN threshold_sets tier USING (set_id) GROUP BY ALL
), levelled AS (SELECT *, {sql.LEVEL_LIST}[new_rank] AS alert_level FROM replayed)
SELECT set_id, alert_level, count(*) AS readings, count(DISTINCT city) AS cities,
    count(*) FILTER (new_rank > usual_rank) AS raised, count(*) FILTER (new_rank < usual_rank) AS lowered,
    count(normals) AS notifications
FROM levelled
LEFT JOIN (SELECT set_id, seq, normals FROM {sql.apply_notification_latch("levelled", "set_id, city")}) USING (set_id, seq)
GROUP BY ALL"""


def alert_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings that are adjacent in space and time, so each storm is reported as a single event."""
    return systems.find_weather_systems(read_classified_observations(spark, data_dir))
