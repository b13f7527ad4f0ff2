"""Trends, estimates and models over the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import MAX_HISTORY_HOURS
from skyledger.functions.times import DAY
from skyledger.models import apparent, bias, clusters, faults, forecast, onset
from skyledger.operators import batches, estimates, history, messages, trends
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import (
    AS_OF,
    read_classified_observations,
    read_observations,
    load_station_registry,
    read_topic_messages,
)
from skyledger.sources.landed import read_landed

_LAST_DAY_SQL = (
    f"(SELECT * FROM {sql.READINGS} WHERE event_time >= {sql.NOW} - INTERVAL 24 HOUR)"
)


def temperature_series_downsampled(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Downsample each city's 24-hour temperature series to the first, last, min and max per 30-minute bucket."""
    return trends.downsample(
        history.filter_recent(
            read_observations(spark, data_dir), now, MAX_HISTORY_HOURS
        )
    )


DOWNSAMPLED_SERIES_SQL = f"""
SELECT city, time_bucket(INTERVAL 30 MINUTE, event_time) AS bucket_start, count(*) AS points,
    first(t ORDER BY event_time, seq) AS first_c, last(t ORDER BY event_time, seq) AS last_c,
    min(t) AS min_c, max(t) AS max_c
FROM {_LAST_DAY_SQL} WHERE t IS NOT NULL GROUP BY ALL"""


def kpi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the dashboard KPIs after each batch."""
    return batches.kpi_timeline(read_classified_observations(spark, data_dir))


KPI_TIMELINE_SQL = f"""
WITH spans AS (
    SELECT city, t, w, alert_level, batch_id AS since,
        coalesce(lead(batch_id) OVER (PARTITION BY city ORDER BY batch_id, seq), 9223372036854775807) AS replaced
    FROM {sql.READINGS}
)
SELECT batch_id, count(city) AS city_count, avg(t) AS avg_temp_c, max(w) AS max_wind_kmh,
    count(*) FILTER (alert_level != 'normal') AS active_alerts
FROM (SELECT DISTINCT batch_id FROM observations) LEFT JOIN spans ON since <= batch_id AND batch_id < replaced
GROUP BY batch_id"""


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather per city and local calendar day, to preserve daily metrics beyond the 24-hour retention."""
    return trends.aggregate_by_local_day(
        read_classified_observations(spark, data_dir, spread=True),
        load_station_registry(spark, data_dir),
    )


LOCAL_DAYS_SQL = f"""
SELECT city, CAST(coalesce(local_time, event_time) AS DATE) AS local_date, count(*) AS readings,
    min(t) AS min_temperature_c, max(t) AS max_temperature_c, avg(t) AS mean_temperature_c,
    max(w) AS max_wind_kmh, {sql.WORST_LEVEL} AS worst_level
FROM (FROM {sql.localized(sql.TIMED_READINGS)} QUALIFY seq = max(seq) OVER (PARTITION BY city, event_time))
GROUP BY 1, 2"""


def extreme_cities_by_country(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each country's five hottest, windiest and wettest cities over the last 24 hours."""
    recent_history = history.filter_recent(
        read_observations(spark, data_dir), now, MAX_HISTORY_HOURS
    )
    return trends.rank_extreme_cities(
        recent_history, read_landed(spark, data_dir, "stations")
    )


EXTREME_CITIES_SQL = f"""
SELECT country, measure,
    row_number() OVER (PARTITION BY country, measure ORDER BY peak_value DESC, city)::INT AS rank_no,
    city, peak_value, peak_time
FROM (SELECT city, measure, max(amount) AS peak_value, first(event_time ORDER BY amount DESC, event_time) AS peak_time
      FROM (SELECT city, event_time, unnest([t, w, p]) AS amount,
                unnest(['temperature_c', 'wind_speed_kmh', 'precipitation_mm']) AS measure FROM {_LAST_DAY_SQL})
      WHERE amount IS NOT NULL GROUP BY ALL)
JOIN stations USING (city) QUALIFY rank_no <= 5"""


def rolling_hour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its city's mean temperature and peak wind over the trailing hour."""
    return trends.add_rolling_stats(read_observations(spark, data_dir, spread=True))


TRAILING_HOUR_SQL = f"""
SELECT seq, city, event_time AS reading_time, count(*) OVER last_hour AS window_readings,
    avg(t) OVER last_hour AS mean_temperature_c, max(w) OVER last_hour AS max_wind_kmh
FROM {sql.TIMED_READINGS}
WINDOW last_hour AS (PARTITION BY city ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING)"""


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each alerting measure per country, to assess whether the thresholds suit it."""
    return estimates.measure_percentiles(read_observations(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly percentiles of the latency between fetching a reading and its arrival on the topic."""
    return estimates.delivery_delays(
        messages.accepted(messages.decode(read_topic_messages(spark, data_dir)))
    )


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting and alerting cities per hour and per day."""
    return estimates.count_reporting_cities(
        read_classified_observations(spark, data_dir)
    )


def sensor_bias_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature bias relative to its neighbours."""
    return bias.estimate_bias(
        read_observations(spark, data_dir), load_station_registry(spark, data_dir)
    )


def sensor_fault_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each temperature as a sensor fault or a real extreme, and recompute the alert level excluding faults."""
    return faults.score_faults(
        read_observations(spark, data_dir, spread=True),
        load_station_registry(spark, data_dir),
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into six clusters by mean temperature, humidity and wind."""
    return clusters.cluster_cities_by_climate(read_observations(spark, data_dir))


def temperature_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Forecast temperature one hour ahead for the last day, using a model trained only on earlier days."""
    return forecast.forecast_temperature(read_observations(spark, data_dir), now - DAY)


def alert_onset_risk(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Predict the probability of a new warning in each hour of the last day, using a model trained on earlier days."""
    return onset.onset_risk(read_observations(spark, data_dir), now - DAY)


def impute_apparent_temperature(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Impute apparent temperature from temperature, humidity and wind, holding out the last day from training."""
    return apparent.impute_apparent(
        read_observations(spark, data_dir, spread=True), now - DAY
    )
