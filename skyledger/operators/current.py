"""Current conditions: each city's latest reading by arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from skyledger.config import MAX_LAG
from skyledger.functions.columns import text
from skyledger.functions.measures import format_fixed
from skyledger.functions.times import (
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    with_event_time,
)
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.ordered import add_global_row_number
from skyledger.operators.skew import fits_broadcast, lookup_join
from skyledger.runtime import materialize

# Sentinel `seq` that sorts rows persisted by earlier runs before every new reading.
MIN_SEQ = -(1 << 63)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_columns), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Return each city's reading with the highest `seq`, regardless of event time.

    Finding the latest `seq` values needs only two columns. If they can be broadcast, a semi join filters a
    second scan, which avoids sorting and shuffling all the other readings. Repeated readings are deduplicated.
    """
    readings = filter_with_city(readings)
    latest_seqs = materialize(
        readings.groupBy("city").agg(F.max("seq").alias("seq")).select("seq")
    )
    if fits_broadcast(latest_seqs):
        readings = readings.join(broadcast(latest_seqs), "seq", "left_semi")
    return latest_per_key(readings, ["city"], "seq")


def latest_in_city_order(readings: DataFrame, row_number_column: str) -> DataFrame:
    """Return each city's latest reading, numbered from 1 by city name. Only the keys are sorted and materialized."""
    latest_keys = add_global_row_number(
        filter_with_city(readings).groupBy("city").agg(F.max("seq").alias("seq")),
        ["city"],
        row_number_column,
    )
    return latest_per_key(
        lookup_join(readings, latest_keys, ["city", "seq"], spread_by=()),
        ["city"],
        "seq",
    )


def upsert_current(stored: DataFrame, updates: DataFrame, feed: str) -> DataFrame:
    """Upsert by city, replacing every column. A matched row is kept only if it has a higher `seq` from the same feed.

    `seq` is not comparable across feeds, so a stored row from another feed is always treated as older.
    """
    combined = stored.unionByName(
        updates.withColumn("feed", lit(feed)), allowMissingColumns=True
    )
    effective_seq = coalesce(when(col("feed") == feed, col("seq")), lit(MIN_SEQ))
    return latest_per_key(
        combined.select(*stored.columns),
        ["city"],
        struct(effective_seq, -col("delivery")),
    )


def is_stale(now: datetime, max_lag: timedelta = MAX_LAG) -> Column:
    """Return whether `event_time` is more than `max_lag` before `now`, or null if it could not be parsed."""
    return col("event_time") < timestamp_literal(now - max_lag)


def find_stale_cities(
    current: DataFrame, now: datetime, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Return the stale cities with their lag and a label like `Kano (25m ago)`, numbered oldest first."""
    stale = with_event_time(current).filter(is_stale(now, max_lag))
    with_lag = (
        stale.selectExpr("city", "event_time AS reading_time")
        .withColumn(
            "lag_minutes",
            micros_between(col("reading_time"), timestamp_literal(now))
            / to_micros(MINUTE),
        )
        .withColumn(
            "label",
            text(col("city"), " (", format_fixed(col("lag_minutes"), 0), "m ago)"),
        )
    )
    return add_global_row_number(with_lag, ["reading_time", "city"], "line_no")


def with_row_counts(
    df: DataFrame, join_key: str = "city", **tables: DataFrame
) -> DataFrame:
    """Add a column named after each table with its row count per `join_key`, which must be unique in `df`."""
    for name, table in tables.items():
        df = df.join(
            table.groupBy(join_key).agg(count("*").alias(name)), join_key, "left"
        )
    return df.fillna(0, list(tables))
