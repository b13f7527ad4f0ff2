"""Streams that incrementally maintain summary tables.

Late rows must not be dropped, so these streams cannot use watermarks and Spark would never evict their state.
The state store therefore only holds state with one row per city. State that grows over time lives in the output
table, where each micro-batch reads and rewrites only the affected hours or delivery batches.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.config import (
    ALERT_RULES,
    OUTAGE_GAP,
    QUALITY_RULES,
    AlertRules,
    QualityRules,
)
from skyledger.functions.alerts import is_alerting
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    EPOCH,
    HOUR,
    floor_time,
    timestamp_literal,
    filter_valid_event_time,
)
from skyledger.operators import feeds, quality
from skyledger.operators.enrich import with_alert_level, filter_with_city
from skyledger.operators.messages import accepted, decode
from skyledger.runtime import cached, task_count
from skyledger.sources.store import Store, Table, Transaction, hours_since
from skyledger.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream

COUNTRY_KPIS = Table(
    "country_kpis",
    {
        "country": "string",
        "city_count": "bigint",
        "avg_temp_c": "double",
        "max_wind_kmh": "double",
        "active_alerts": "bigint",
    },
    is_snapshot=True,
)
HOURLY_ROLLUP = Table(
    "hourly_rollup",
    {
        "city": "string",
        "hour_start": "timestamp",
        "readings": "bigint",
        "mean_temperature_c": "double",
        "min_temperature_c": "double",
        "max_temperature_c": "double",
        "max_wind_kmh": "double",
        "alert_readings": "bigint",
        "temperature_sum": "double",
        "temperatures": "bigint",
    },
    partitioned_by="hour_start",
)
QUALITY_COUNTS = Table(
    "quality_counts",
    {
        "batch_id": "bigint",
        "received": "bigint",
        "is_short": "boolean",
        "null_issues": "bigint",
        "duplicate_issues": "bigint",
        "range_issues": "bigint",
        "passed": "boolean",
    },
    is_snapshot=True,
)
BATCH_CITIES = Table(
    "batch_cities", {"batch_id": "bigint", "city": "string"}, partitioned_by="batch_id"
)
SESSIONS = Table(
    "reporting_sessions",
    {
        "city": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "messages": "bigint",
    },
    partitioned_by="session_end",
)


def start_country_kpis(
    readings: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    rules: AlertRules = ALERT_RULES,
) -> StreamingQuery:
    """Keep each city's latest reading as state and publish per-country KPIs after each micro-batch."""
    metrics = alias_columns(
        temperature=measured("temperature_c"),
        wind=measured("wind_speed_kmh"),
        alerting=is_alerting(),
    )
    latest_reading = max_by(struct("country", *metrics), "seq").alias("last")
    latest_by_city = (
        with_alert_level(filter_with_city(readings), rules)
        .groupBy("city")
        .agg(latest_reading)
        .select("last.*")
    )

    def apply_batch(
        transaction: Transaction, cities: DataFrame, _batch_id: int
    ) -> None:
        kpis = cities.groupBy("country").agg(
            *alias_columns(
                city_count=count("*"),
                avg_temp_c=avg("temperature"),
                max_wind_kmh=F.max("wind"),
                active_alerts=count_if("alerting"),
            )
        )
        transaction.replace(COUNTRY_KPIS, kpis)

    return start_stream(
        latest_by_city,
        store,
        COUNTRY_KPIS.name,
        apply_batch,
        trigger,
        output_mode="complete",
    )


def start_hourly_rollup(
    messages: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    rules: AlertRules = ALERT_RULES,
) -> StreamingQuery:
    """Maintain aggregates per city and UTC hour. A late message updates its hour no matter how late it arrives."""
    temperature = measured("temperature_c")
    # Maps each metric to its per-reading expression and the aggregate function that merges its values.
    metrics = {
        "readings": (lit(1), F.sum),
        "min_temperature_c": (temperature, F.min),
        "max_temperature_c": (temperature, F.max),
        "max_wind_kmh": (measured("wind_speed_kmh"), F.max),
        "alert_readings": (is_alerting().cast("int"), F.sum),
        "temperature_sum": (temperature, F.sum),
        "temperatures": (temperature.isNotNull().cast("int"), F.sum),
    }
    reading_metrics = with_alert_level(
        filter_valid_event_time(accepted(decode(messages))), rules
    ).select(
        "city",
        floor_time(col("event_time"), HOUR).alias("hour_start"),
        *(value.alias(name) for name, (value, _) in metrics.items()),
    )

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            hour_partitions = store.partitions_holding(HOURLY_ROLLUP, batch)
            merged = (
                batch.unionByName(
                    store.read(HOURLY_ROLLUP, hour_partitions).select(*batch.columns)
                )
                .groupBy("city", "hour_start")
                .agg(
                    *(
                        agg_func(name).alias(name)
                        for name, (_, agg_func) in metrics.items()
                    )
                )
                .withColumn(
                    "mean_temperature_c", try_divide("temperature_sum", "temperatures")
                )
            )
            transaction.replace(HOURLY_ROLLUP, merged, hour_partitions)

    return start_stream(
        reading_metrics, store, HOURLY_ROLLUP.name, apply_batch, trigger
    )


def start_quality_counts(
    readings: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    *,
    expected: int,
    rules: QualityRules = QUALITY_RULES,
) -> StreamingQuery:
    """Maintain counts for the four data quality checks per delivery batch, which may span micro-batches."""
    count_columns = ("received", "null_issues", "duplicate_issues", "range_issues")

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        with cached(batch), cached(
            _find_new_batch_cities(store, batch)
        ) as new_batch_cities:
            transaction.append(BATCH_CITIES, new_batch_cities, arranged=True)
            incoming_counts = batch.groupBy("batch_id").agg(
                count("*").alias("received"), *quality.issue_count_aggs(rules)
            )
            # Count every row as a duplicate, then subtract one for each city's first occurrence in its batch.
            first_occurrences = new_batch_cities.withColumn("duplicate_issues", lit(-1))
            counts = (
                incoming_counts.withColumn("duplicate_issues", col("received"))
                .unionByName(first_occurrences, allowMissingColumns=True)
                .unionByName(store.read(QUALITY_COUNTS), allowMissingColumns=True)
                .groupBy("batch_id")
                .agg(*(F.sum(name).alias(name) for name in count_columns))
                .withColumn("is_short", col("received") < expected)
                .withColumn(
                    "passed",
                    expr(
                        "NOT is_short AND null_issues + duplicate_issues + range_issues = 0"
                    ),
                )
            )
            transaction.replace(QUALITY_COUNTS, counts)

    quality_inputs = readings.select(quality.checked_columns(rules))
    return start_stream(
        quality_inputs, store, QUALITY_COUNTS.name, apply_batch, trigger
    )


def _find_new_batch_cities(store: Store, readings: DataFrame) -> DataFrame:
    """Return the (batch_id, city) pairs not seen in earlier micro-batches, in range partitions of bounded size."""
    keys = list(BATCH_CITIES.schema)
    existing = store.read(
        BATCH_CITIES, store.partitions_holding(BATCH_CITIES, readings)
    )
    flagged = readings.selectExpr(*keys, "true AS is_new").union(
        existing.selectExpr(*keys, "false")
    )
    partitioned = flagged.repartitionByRange(
        task_count(store.spark, flagged.count()), *keys
    )
    return (
        partitioned.groupBy(*keys)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .select(*keys)
    )


def start_sessions(
    messages: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    gap: timedelta = OUTAGE_GAP,
) -> StreamingQuery:
    """Sessionize each city's messages that arrive at most `gap` apart, extending and merging stored sessions.

    Sessions are partitioned by end hour, so a micro-batch skips those that closed before it.
    """

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            min_arrival_micros = batch.agg(unix_micros(F.min("arrived_at"))).first()[0]
            if min_arrival_micros is not None:
                hour_partitions = hours_since(
                    EPOCH + timedelta(microseconds=min_arrival_micros) - gap
                )
                spans = feeds.activity_spans(batch, "arrived_at", gap).unionByName(
                    store.read(SESSIONS, hour_partitions)
                )
                transaction.replace(
                    SESSIONS, feeds.merge_spans(spans, gap), hour_partitions
                )

    arrivals = accepted(decode(messages)).select("city", "arrived_at")
    return start_stream(arrivals, store, SESSIONS.name, apply_batch, trigger)


def read_sessions(
    store: Store, now: datetime, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Return the stored sessions, with `is_open` true for those that a message arriving at `now` would extend."""
    return store.read(SESSIONS).withColumn(
        "is_open", col("session_end") >= timestamp_literal(now - gap)
    )
