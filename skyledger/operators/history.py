"""Filtering, retention and deduplication for the reading history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from skyledger.config import DEFAULT_HISTORY_HOURS, MAX_HISTORY_HOURS
from skyledger.functions.times import (
    timestamp_literal,
    with_event_time,
    filter_valid_event_time,
)
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.skew import key_hash
from skyledger.runtime import TASK_ROWS, task_count
from skyledger.schemas import ASSESSMENT_SCHEMA, MEASURES_SCHEMA, LOCATION_SCHEMA

# History schema for dashboard display and export, with the parsed timestamp in place of the raw string.
WINDOW_ROW_SCHEMA = {
    "seq": "bigint",
    **LOCATION_SCHEMA,
    "parsed_time": "timestamp",
    **MEASURES_SCHEMA,
    **ASSESSMENT_SCHEMA,
}

_DEDUP_KEYS = ("event_time", "city", "_alone")
_PROBES_PER_TASK = 64


def window_start(now: datetime, hours: int) -> datetime:
    if not 1 <= hours <= MAX_HISTORY_HOURS:
        raise ValueError(f"hours must be from 1 to {MAX_HISTORY_HOURS}, not {hours}")
    return now - timedelta(hours=hours)


def filter_recent(
    history: DataFrame,
    now: datetime,
    hours: int = DEFAULT_HISTORY_HOURS,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Return readings from the last `hours` hours or the future, for the given cities (all by default)."""
    city_history = (
        history.filter(col("city").isin(list(cities)))
        if cities
        else filter_with_city(history)
    )
    return filter_valid_event_time(city_history, since=window_start(now, hours))


def as_window_rows(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("event_time", "parsed_time").select(
        *WINDOW_ROW_SCHEMA
    )


def is_expired(cutoff: datetime) -> Column:
    """Return whether `event_time` is before the cutoff. Rows with an unparseable timestamp never expire."""
    return isnotnull("event_time") & (col("event_time") < timestamp_literal(cutoff))


def drop_expired(df: DataFrame, cutoff: datetime) -> DataFrame:
    return with_event_time(df).filter(~is_expired(cutoff))


def _with_dedup_keys(readings: DataFrame) -> DataFrame:
    """Add the deduplication keys. Rows with an unparseable timestamp are never treated as duplicates."""
    return with_event_time(readings).withColumn(
        "_alone", when(isnull("event_time"), col("seq"))
    )


def _deduplicate_readings(
    keyed_readings: DataFrame, agg_name: str, *extra_aggs: Column
) -> DataFrame:
    value_cols = [
        name
        for name in keyed_readings.columns
        if name not in (*_DEDUP_KEYS, "versions")
    ]
    arrival_order = (
        struct("delivery", "seq") if "delivery" in value_cols else col("seq")
    )
    selected_row = call_function(agg_name, struct(*value_cols), arrival_order).alias(
        "_copy"
    )
    return (
        keyed_readings.groupBy(*_DEDUP_KEYS)
        .agg(selected_row, *extra_aggs)
        .select("*", "_copy.*")
        .drop("_copy")
    )


def deduplicate_keep_first(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first row to arrive for each."""
    return _deduplicate_readings(_with_dedup_keys(readings), "min_by").drop("_alone")


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the last row to arrive for each reading, with `versions` counting the rows it represents.

    Rows are shuffled once into time-range partitions of bounded size, so they can be written by hour directly.
    Only hot keys whose duplicates would fill a task (e.g. from a stuck clock) are pre-aggregated before the shuffle.
    """
    version_count = (
        coalesce("versions", lit(1)) if "versions" in history.columns else lit(1)
    )
    keyed_readings = _with_dedup_keys(history).withColumn("versions", version_count)
    total_versions = F.sum("versions").alias("versions")
    if hot_hashes := _find_hot_reading_hashes(keyed_readings):
        is_hot = key_hash(_DEDUP_KEYS).isin(hot_hashes)
        keyed_readings = keyed_readings.filter(~is_hot).unionByName(
            _deduplicate_readings(
                keyed_readings.filter(is_hot), "max_by", total_versions
            )
        )
    partitioned = keyed_readings.repartitionByRange(
        task_count(history.sparkSession, history.count()), *_DEDUP_KEYS
    )
    return _deduplicate_readings(partitioned, "max_by", total_versions).drop("_alone")


def _find_hot_reading_hashes(keyed_readings: DataFrame) -> list[int]:
    """Return hashes of keys estimated to fill over half a task. Sampling error affects only load balancing."""
    rows_per_task = TASK_ROWS.get(keyed_readings.sparkSession)
    sample_interval = max(rows_per_task // _PROBES_PER_TASK, 1)
    sample_by_key = keyed_readings.filter(
        pmod(xxhash64("seq"), sample_interval) == 0
    ).groupBy(key_hash(_DEDUP_KEYS).alias("_key"))
    return (
        sample_by_key.count()
        .filter(col("count") * sample_interval > rows_per_task // 2)
        .agg(collect_list("_key"))
        .first()[0]
    )
