"""Per-city weather aggregations over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    from_utc_timestamp,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.functions.alerts import ALERTING_MEASURES, rank_to_level, level_rank
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    period_index,
    utc_date,
    filter_valid_event_time,
)
from skyledger.operators.enrich import DEFAULT_ZONE, filter_with_city
from skyledger.operators.ordered import Max, OrderedGroups, Span, Sum
from skyledger.operators.skew import KeySizeStats
from skyledger.operators.stations import Register


def downsample(
    recent_history: DataFrame, bucket: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the first, last, minimum and maximum temperature per city and time bucket."""
    points = recent_history.filter(measured("temperature_c").isNotNull())
    sort_key = struct("event_time", "seq")
    return points.groupBy(
        "city", floor_time(col("event_time"), bucket).alias("bucket_start")
    ).agg(
        *alias_columns(
            points=count("*"),
            first_c=min_by("temperature_c", sort_key),
            last_c=max_by("temperature_c", sort_key),
            min_c=F.min("temperature_c"),
            max_c=F.max("temperature_c"),
        )
    )


def aggregate_by_local_day(classified: DataFrame, registry: Register) -> DataFrame:
    """Aggregate weather per city and local calendar day, deduplicating readings to their latest version."""
    measures = {
        "temperature": measured("temperature_c"),
        "wind": measured("wind_speed_kmh"),
        "rank": level_rank(),
    }
    with_zone = registry.attach(
        filter_with_city(classified), registry.clock_zone().alias("zone")
    )
    local_time = from_utc_timestamp("event_time", coalesce("zone", lit(DEFAULT_ZONE)))
    return (
        filter_valid_event_time(with_zone)
        .groupBy("city", utc_date(local_time).alias("local_date"), "event_time")
        .agg(*(max_by(value, "seq").alias(name) for name, value in measures.items()))
        .groupBy("city", "local_date")
        .agg(
            *alias_columns(
                readings=count("*"),
                min_temperature_c=F.min("temperature"),
                max_temperature_c=F.max("temperature"),
                mean_temperature_c=avg("temperature"),
                max_wind_kmh=F.max("wind"),
                worst_level=rank_to_level(F.max("rank")),
            )
        )
    )


def rank_extreme_cities(
    recent_history: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each country's `top_n` stations by peak temperature, wind and precipitation, with each peak's earliest time."""
    negated_time = -unix_micros("event_time")
    peaks = recent_history.groupBy("city").agg(
        *(
            F.max(
                struct(*alias_columns(value=measured(name), earliness=negated_time))
            ).alias(name)
            for name in ALERTING_MEASURES
        )
    )
    by_measure = (
        peaks.join(stations.select("city", "country"), "city")
        .unpivot(["country", "city"], list(ALERTING_MEASURES), "measure", "peak")
        .filter("peak.value IS NOT NULL")
    )
    # Spark applies the top-N limit within each task before the shuffle, so large countries don't cause skew.
    rank = row_number().over(
        Window.partitionBy("country", "measure").orderBy(desc("peak.value"), "city")
    )
    return (
        by_measure.withColumn("rank_no", rank)
        .filter(col("rank_no") <= top_n)
        .withColumn("peak_time", timestamp_micros(-col("peak.earliness")))
        .selectExpr(
            "country",
            "measure",
            "rank_no",
            "city",
            "peak.value AS peak_value",
            "peak_time",
        )
    )


def add_rolling_stats(readings: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """For each reading, compute its city's reading count, mean temperature and peak wind over the trailing `duration`.

    A sliding window frame is rescanned for every row, which is too expensive for high-volume cities. Instead, time
    is split into blocks of length `duration`, so a trailing window is the end of one block plus the start of the next.
    Each reading is emitted in its own block and carried over to the next at the same offset. A probe row
    at that offset aggregates the current-block entries before it and the carried-over entries after it.
    """
    readings = filter_with_city(readings)
    event_time = col("event_time")
    entries = (
        filter_valid_event_time(readings)
        .select(
            "city",
            "seq",
            *alias_columns(
                own_block=period_index(event_time, duration),
                offset=pmod(unix_micros(event_time), to_micros(duration)),
                t=measured("temperature_c"),
                w=measured("wind_speed_kmh"),
            ),
        )
        .selectExpr(
            "city",
            "seq",
            "offset",
            "stack(3, own_block, 0, t, w, own_block + 1, 1, t, w, own_block, 2, NULL, NULL)"
            " AS (block, role, temperature, wind)",
        )
    )
    is_current_block, is_carried_over, is_probe = (
        col("role") == role for role in range(3)
    )
    aggregates = {}
    for part, condition, frame in (
        ("start", is_current_block, Span.BEFORE),
        ("end", is_carried_over, Span.AFTER),
    ):
        temperature = when(condition, col("temperature"))
        aggregates[f"{part}_rows"] = Sum(condition.cast("int"), frame)
        aggregates[f"{part}_sum"] = Sum(temperature, frame)
        aggregates[f"{part}_count"] = Sum(temperature.isNotNull().cast("int"), frame)
        aggregates[f"{part}_wind"] = Max(when(condition, col("wind")), frame)
    key_stats = KeySizeStats.measure(readings, ["city"])
    groups = OrderedGroups.plan(
        entries, ["city", "block"], ["offset", "role", "seq"], key_stats
    )
    return (
        groups.running(entries, **aggregates)
        .filter(is_probe)
        .selectExpr(
            "seq",
            "city",
            f"timestamp_micros(block * {to_micros(duration)}L + offset) AS reading_time",
            "start_rows + end_rows AS window_readings",
            "try_divide(start_sum + end_sum, start_count + end_count) AS mean_temperature_c",
            "greatest(start_wind, end_wind) AS max_wind_kmh",
        )
    )


def compute_hourly_medians(readings: DataFrame, *avg_columns: str) -> DataFrame:
    """Return the exact median temperature `y` per city and UTC `hour` (hours since the Unix epoch).

    The median is selected by rank to avoid holding an hour's readings in memory. `avg_columns` are averaged
    over the one or two middle readings.
    """
    valid_readings = filter_with_city(readings).filter(
        measured("temperature_c").isNotNull()
    )
    hour = period_index(col("event_time"), HOUR).alias("hour")
    values = filter_valid_event_time(valid_readings).select(
        "city", hour, col("temperature_c").alias("y"), "seq", *avg_columns
    )
    groups = OrderedGroups.plan(
        values,
        ["city", "hour"],
        ["y", "seq"],
        KeySizeStats.measure(valid_readings, ["city"]),
    )
    ranked = groups.running(
        values, rank=Sum(lit(1), Span.UP_TO), size=Sum(lit(1), Span.WHOLE)
    )
    median_rows = ranked.filter("abs(2 * rank - size - 1) <= 1")
    return median_rows.groupBy("city", "hour").agg(
        *(avg(name).alias(name) for name in ("y", *avg_columns))
    )
