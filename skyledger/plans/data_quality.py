"""Data quality checks, feed health monitoring and incident reporting queries."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import QUALITY_RULES
from skyledger.jobs.incident_log import raise_incidents, read_incidents
from skyledger.jobs.reports import monitor_freshness
from skyledger.operators import batches, feeds, incidents, quality
from skyledger.operators.current import latest_per_city, find_stale_cities
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import (
    AS_OF,
    read_current_readings,
    create_scratch_store,
    read_observations,
    load_station_registry,
)
from skyledger.runtime import run_concurrently, materialize
from skyledger.sources.landed import read_landed
from skyledger.sources.tables import CURRENT, QUALITY_ISSUES

_CITY_SQL = "coalesce(city, 'None')"
_CRITICAL_FIELDS = list(QUALITY_RULES.critical_fields)
NULL_COUNT_SQL = " + ".join(
    f"count(seq) FILTER ({name} IS NULL)" for name in _CRITICAL_FIELDS
)


def _load_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_checks(
        read_observations(spark, data_dir),
        read_landed(spark, data_dir, "stations").count(),
    )


def quality_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches whose record count is below the number of stations."""
    return quality.check_record_count(
        read_observations(spark, data_dir),
        read_landed(spark, data_dir, "stations").count(),
    )


SHORT_BATCHES_SQL = """
SELECT *, 'critical' AS severity,
    printf('Batch %d: Only %d/%d cities received', batch_id, received, expected) AS message
FROM (SELECT batch_id, count(*) AS received, (SELECT count(*) FROM stations) AS expected
      FROM observations GROUP BY batch_id)
WHERE received < expected"""


def quality_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per null critical field in each reading."""
    return quality.check_null_fields(read_observations(spark, data_dir))


NULL_FIELDS_SQL = " UNION ALL ".join(f"""
SELECT seq, '{name}' AS field_name, batch_id, city, 'warning' AS severity,
    'NULL {name} for ' || {_CITY_SQL} || ' in batch ' || batch_id AS message
FROM observations WHERE {name} IS NULL""" for name in _CRITICAL_FIELDS)


def quality_duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per duplicate city record within a batch."""
    return quality.check_duplicate_cities(read_observations(spark, data_dir))


DUPLICATE_CITIES_SQL = f"""
SELECT seq, batch_id, city, 'warning' AS severity,
    'Duplicate city ' || {_CITY_SQL} || ' in batch ' || batch_id AS message
FROM observations QUALIFY row_number() OVER (PARTITION BY batch_id, city ORDER BY seq) > 1"""


def quality_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per temperature outside the plausible range."""
    return quality.check_temperature_range(read_observations(spark, data_dir))


IMPLAUSIBLE_TEMPERATURES_SQL = f"""
SELECT seq, batch_id, city, temperature_c, 'warning' AS severity,
    {_CITY_SQL} || ' has anomalous temperature: ' || temperature_c || '°C (expected -10–55°C)' AS message
FROM observations WHERE {sql.number("temperature_c")} NOT BETWEEN -10 AND 55"""


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four checks on every batch, then store and return the issues in reporting order."""
    store = create_scratch_store(spark)
    store.load({QUALITY_ISSUES: _load_quality_issues(spark, data_dir)})
    return store.read(QUALITY_ISSUES)


QUALITY_ISSUES_SQL = f"""
SELECT batch_id, row_number() OVER (
        PARTITION BY batch_id ORDER BY check_no, seq, list_position({_CRITICAL_FIELDS}, field_name)) AS issue_no,
    check_name, severity, seq, message
FROM (SELECT 1 AS check_no, 'Record Count' AS check_name, * FROM ({SHORT_BATCHES_SQL})
    UNION ALL BY NAME SELECT 2 AS check_no, 'Null Fields' AS check_name, * FROM ({NULL_FIELDS_SQL})
    UNION ALL BY NAME SELECT 3 AS check_no, 'Duplicates' AS check_name, * FROM ({DUPLICATE_CITIES_SQL})
    UNION ALL BY NAME
    SELECT 4 AS check_no, 'Temperature Anomaly' AS check_name, * FROM ({IMPLAUSIBLE_TEMPERATURES_SQL}))"""


def quality_issue_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issues into one digest per batch and severity, with a `passed` row for each clean batch."""
    return incidents.build_issue_digests(
        _load_quality_issues(spark, data_dir), read_observations(spark, data_dir)
    )


ISSUE_DIGESTS_SQL = f"""
SELECT batch_id, coalesce(issue.severity, 'passed') AS severity, count(issue_no) AS issue_count,
    'Batch ' || batch_id || IF(issue.severity = 'critical', ' critical issues:', ' warnings:') || chr(10) || chr(10)
    || string_agg('[' || upper(issue.severity) || '] ' || check_name || ': ' || message, chr(10) ORDER BY issue_no)
    AS digest
FROM (SELECT DISTINCT batch_id FROM observations) LEFT JOIN ({QUALITY_ISSUES_SQL}) issue USING (batch_id)
GROUP BY batch_id, issue.severity"""


def freshness_monitor_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return cities whose current reading is over ten minutes old and write one incident listing them."""
    store = create_scratch_store(spark)
    store.load({CURRENT: read_current_readings(spark, data_dir)})
    return monitor_freshness(store, now)


STALE_CITIES_SQL = f"""
SELECT city, event_time AS reading_time, (epoch_us({sql.NOW}) - epoch_us(event_time)) / 6e7 AS lag_minutes,
    city || printf(' (%.0fm ago)', lag_minutes) AS label, row_number() OVER (ORDER BY event_time, city) AS line_no
FROM {sql.CURRENT_READINGS} WHERE event_time < {sql.NOW} - INTERVAL 10 MINUTE"""


def incident_outbox(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write quality, stale-data and job failure incidents, and return each with its full body."""

    def build_freshness_incident() -> DataFrame:
        current = materialize(
            latest_per_city(
                read_observations(spark, data_dir).select("city", "seq", "time_text")
            )
        )
        return incidents.build_stale_incident(find_stale_cities(current, now))

    incident_groups = run_concurrently(
        spark,
        build_freshness_incident,
        lambda: incidents.build_quality_incidents(
            _load_quality_issues(spark, data_dir)
        ),
        lambda: incidents.build_failure_incidents(
            read_landed(spark, data_dir, "job_failures")
        ),
    )
    store = create_scratch_store(spark)
    with store.transaction() as transaction:
        raise_incidents(transaction, reduce(incidents.Incidents.union, incident_groups))
    return read_incidents(store).whole().drop("line_count")


INCIDENTS_SQL = f"""
SELECT severity AS kind, batch_id AS source_id, 'Batch ' || batch_id AS batch_label, digest AS body
FROM ({ISSUE_DIGESTS_SQL}) WHERE severity != 'passed'
UNION ALL
SELECT 'failure', failure_id, coalesce('Batch ' || batch_id, 'Unknown batch'), error_text FROM job_failures
UNION ALL
SELECT 'stale', 0, 'Unknown batch', 'Stale data detected:' || chr(10) || string_agg(label, chr(10) ORDER BY line_no)
FROM ({STALE_CITIES_SQL}) HAVING count(*) > 0"""


def missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations missing from each batch, which duplicates can hide from the record count check."""
    return batches.find_missing_stations(
        read_observations(spark, data_dir), load_station_registry(spark, data_dir)
    )


MISSING_STATIONS_SQL = """
WITH sizes AS (SELECT batch_id, count(*) >= (SELECT count(*) FROM stations) AS hidden FROM observations GROUP BY 1)
SELECT batch_id, city, country, hidden
FROM (SELECT city, country, unnest((SELECT list(batch_id) FROM sizes)) AS batch_id FROM stations)
JOIN sizes USING (batch_id) ANTI JOIN observations USING (batch_id, city)"""


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and issue counts per city, including unregistered cities and those with no readings."""
    return quality.build_scorecard(
        read_observations(spark, data_dir), read_landed(spark, data_dir, "stations")
    )


SCORECARD_SQL = f"""
SELECT city, count(listed) > 0 AS is_listed, count(seq) AS readings, count(DISTINCT batch_id) AS batches_seen,
    batches_seen / nullif((SELECT count(DISTINCT batch_id) FROM observations), 0) AS coverage,
    readings - batches_seen AS duplicate_issues, {NULL_COUNT_SQL} AS null_issues,
    count(seq) FILTER (t NOT BETWEEN -10 AND 55) AS range_issues,
    count(seq) FILTER (event_time IS NULL) AS unreadable_times
FROM {sql.READINGS} FULL JOIN (SELECT city, true AS listed FROM stations) USING (city) GROUP BY city"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's past outages: gaps of over 30 minutes between consecutive readings."""
    return feeds.find_outages(read_observations(spark, data_dir))


REPORTING_GAPS_SQL = f"""
SELECT city, lag(event_time) OVER (PARTITION BY city ORDER BY event_time) AS gap_start, event_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM {sql.TIMED_READINGS} QUALIFY gap_minutes > 30"""


def late_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order overwrites per city and check whether its current row has the latest event time."""
    return feeds.out_of_order_stats(read_observations(spark, data_dir))


LATE_OVERWRITES_SQL = f"""
SELECT city, count(*) FILTER (step > 0) AS steps_back, max(step) FILTER (step > 0) / 1e6 AS worst_step_seconds,
    max(seq) AS current_seq, last(seq ORDER BY event_time, seq) FILTER (event_time IS NOT NULL) AS newest_seq,
    current_seq IS NOT DISTINCT FROM newest_seq AS current_is_newest
FROM (SELECT *, epoch_us(lag(event_time) OVER (PARTITION BY city, event_time IS NULL ORDER BY seq))
          - epoch_us(event_time) AS step FROM {sql.READINGS})
GROUP BY city"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, which look fresh but report the same temperature for two hours or more."""
    return feeds.find_stuck_runs(read_observations(spark, data_dir))


STUCK_RUNS_SQL = f"""
SELECT city, first(seq ORDER BY event_time, seq) AS first_seq, min(event_time) AS started_at,
    max(event_time) AS ended_at, t AS temperature_c, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY event_time, seq)
          - row_number() OVER (PARTITION BY city, t ORDER BY event_time, seq) AS run
      FROM {sql.TIMED_READINGS} WHERE t IS NOT NULL)
GROUP BY city, t, run HAVING count(DISTINCT event_time) >= 6 AND ended_at >= started_at + INTERVAL 2 HOUR"""


def displaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations reporting over 1 km from their registered location, so the registry can be corrected."""
    return feeds.find_displaced_stations(
        read_observations(spark, data_dir), load_station_registry(spark, data_dir)
    )


DISPLACED_STATIONS_SQL = f"""
SELECT city, count(*) FILTER (km > 1) AS displaced_readings, min(seq) FILTER (km > 1) AS first_seq,
    max(km) AS farthest_km, last(km > 1 ORDER BY seq) AS still_displaced
FROM (SELECT city, seq, {sql.distance_km("seen", "listed")} AS km
      FROM (FROM observations WHERE {sql.HAS_VALID_COORDINATES}) seen
      JOIN (FROM stations WHERE {sql.HAS_VALID_COORDINATES}) listed USING (city))
GROUP BY city HAVING displaced_readings > 0"""
