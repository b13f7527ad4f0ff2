"""Feed health checks per city: outages, out-of-order readings, stuck sensors and displaced stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from skyledger.config import OUTAGE_GAP
from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import great_circle_km, has_valid_coordinates
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    with_event_time,
    filter_valid_event_time,
)
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.ordered import Nearest, OrderedGroups, Span
from skyledger.operators.skew import KeySizeStats
from skyledger.operators.stations import Register


def activity_spans(
    df: DataFrame, time_col: str, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Return the first and last timestamp and the message count per city and time bucket of length `gap`.

    No gap within a bucket can exceed `gap`, so pre-aggregating loses no session boundaries. Each city has
    at most one span per bucket regardless of volume, so a window over the spans is safe from skew.
    """
    buckets = df.groupBy("city", period_index(col(time_col), gap).alias("period"))
    return buckets.agg(
        *alias_columns(
            session_start=F.min(time_col),
            session_end=F.max(time_col),
            messages=count("*"),
        )
    ).drop("period")


def _with_gaps(spans: DataFrame) -> DataFrame:
    """Add `paused_at`, the latest end of the city's preceding spans, and `pause`, the gap since in microseconds."""
    preceding_window = Span.BEFORE.window(["city"], ["session_start"])
    with_previous_end = spans.withColumn(
        "paused_at", F.max("session_end").over(preceding_window)
    )
    return with_previous_end.withColumn(
        "pause", micros_between(col("paused_at"), col("session_start"))
    )


def merge_spans(spans: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Sessionize each city's spans by merging those that overlap or are at most `gap` apart."""
    session_no = count_if(col("pause") > to_micros(gap)).over(
        Window.partitionBy("city").orderBy("session_start")
    )
    return (
        _with_gaps(spans)
        .withColumn("session_no", session_no)
        .groupBy("city", "session_no")
        .agg(
            *alias_columns(
                session_start=F.min("session_start"),
                session_end=F.max("session_end"),
                messages=F.sum("messages"),
            )
        )
        .drop("session_no")
    )


def find_outages(readings: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Return every interval longer than `gap` between a city's consecutive event times."""
    spans = activity_spans(
        filter_valid_event_time(filter_with_city(readings)), "event_time", gap
    )
    return (
        _with_gaps(spans)
        .filter(col("pause") > to_micros(gap))
        .withColumn("gap_minutes", col("pause") / to_micros(MINUTE))
        .selectExpr(
            "city", "paused_at AS gap_start", "session_start AS gap_end", "gap_minutes"
        )
    )


def out_of_order_stats(readings: DataFrame) -> DataFrame:
    """Return how often and how far each city's event time moves backwards in `seq` order.

    Also reports whether the current reading (highest `seq`) has the latest event time.
    """
    readings = filter_with_city(readings)
    event_time = col("event_time")
    events = with_event_time(readings).select("city", "seq", event_time)
    with_previous = OrderedGroups.plan(readings, ["city"], ["seq"]).running(
        events, previous=Nearest(event_time, Span.BEFORE)
    )
    step_back_micros = when(
        event_time < col("previous"), micros_between(event_time, col("previous"))
    )
    return (
        with_previous.groupBy("city")
        .agg(
            *alias_columns(
                steps_back=count(step_back_micros),
                worst_step_seconds=F.max(step_back_micros) / to_micros(SECOND),
                current_seq=F.max("seq"),
                newest_seq=max_by(
                    "seq", when(event_time.isNotNull(), struct(event_time, "seq"))
                ),
            )
        )
        .withColumn("current_is_newest", expr("current_seq <=> newest_seq"))
    )


def find_temperature_runs(readings: DataFrame) -> DataFrame:
    """Return each city's runs of equal temperatures in event-time order. Invalid readings don't break a run."""
    valid_readings = filter_with_city(readings).filter(
        measured("temperature_c").isNotNull()
    )
    event_time = col("event_time")
    temperature = col("temperature_c")
    events = filter_valid_event_time(valid_readings).select(
        "city", "seq", event_time, temperature
    )
    groups = OrderedGroups.plan(
        events,
        ["city"],
        ["event_time", "seq"],
        KeySizeStats.measure(valid_readings, ["city"]),
    )
    with_previous = groups.running(
        groups.sliced(events),
        last_time=Nearest(event_time, Span.BEFORE),
        last_value=Nearest(temperature, Span.BEFORE),
    )
    is_run_start = ~temperature.eqNullSafe(col("last_value"))
    runs = groups.running(
        with_previous, first_seq=Nearest(when(is_run_start, col("seq")), Span.UP_TO)
    )
    return runs.groupBy("city", "first_seq").agg(
        *alias_columns(
            started_at=F.min(event_time),
            ended_at=F.max(event_time),
            temperature_c=F.max(when(is_run_start, temperature)),
            readings=count("*"),
            times=count_if(is_run_start | (event_time != col("last_time"))),
        )
    )


def find_stuck_runs(
    readings: DataFrame,
    min_duration: timedelta = timedelta(hours=2),
    min_timestamps: int = 6,
) -> DataFrame:
    """Return constant-temperature runs with enough duration and distinct timestamps to indicate a stuck sensor."""
    duration_micros = micros_between(col("started_at"), col("ended_at"))
    is_stuck = (col("times") >= min_timestamps) & (
        duration_micros >= to_micros(min_duration)
    )
    return find_temperature_runs(readings).filter(is_stuck).drop("times")


def find_displaced_stations(
    readings: DataFrame, registry: Register, tolerance_km: float = 1.0
) -> DataFrame:
    """Return stations with readings more than `tolerance_km` from their registered location."""
    registered_coords = alias_columns(
        **{
            f"listed_{name}": when(has_valid_coordinates(), col(name))
            for name in ("latitude", "longitude")
        }
    )
    distance = great_circle_km(
        *map(col, ("latitude", "longitude", "listed_latitude", "listed_longitude"))
    )
    is_displaced = col("distance_km") > tolerance_km
    return (
        registry.attach(
            readings.filter(has_valid_coordinates()), *registered_coords, how="inner"
        )
        .withColumn("distance_km", distance)
        .groupBy("city")
        .agg(
            *alias_columns(
                displaced_readings=count_if(is_displaced),
                first_seq=F.min(when(is_displaced, col("seq"))),
                farthest_km=F.max("distance_km"),
                still_displaced=max_by(is_displaced, "seq"),
            )
        )
        .filter("displaced_readings > 0")
    )
