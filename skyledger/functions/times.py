"""Timestamp parsing, formatting and bucketing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.columns import evaluate_once, text

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Group 1 is the local datetime and group 2 the offset. Spark's built-in cast would also accept "2024" and "12:00".
_ISO_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(?:\+00:00|Z|([+-](?:[01]\d|2[0-3]):[0-5]\d)|)\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _interval_since_epoch(local_time: Column) -> Column:
    """Return the interval since the epoch. `timestampdiff` would use the session zone and shift times in DST gaps."""
    return local_time.try_cast("timestamp_ntz") - _epoch_ntz()


@cache
def parse_time(column: str = "time_text") -> Column:
    """Parse an ISO-8601 string column to a timestamp, returning null for malformed values.

    The accepted format is a valid `YYYY-MM-DD`, `T` or one space, `HH:MM:SS`, an optional fraction of 1 to 6
    digits and an optional `Z` or `±HH:MM`. No offset means UTC. The common `+00:00` offset uses a fast path.
    """
    raw = col(column)
    local_time, offset = (
        regexp_extract(raw, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    fast_path = _interval_since_epoch(replace(raw, lit("+00:00")))
    general_path = _interval_since_epoch(local_time) - when(
        offset == "", "00:00"
    ).otherwise(offset).cast("interval hour to minute")
    epoch_seconds = (
        when(raw.endswith("+00:00"), fast_path)
        .otherwise(general_path)
        .cast("decimal(18,6)")
    )
    return when(raw.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_seconds(epoch_seconds))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time` by parsing `time_text`, unless the column already exists."""
    return (
        df
        if "event_time" in df.columns
        else evaluate_once(df, "event_time", parse_time())
    )


def filter_valid_event_time(df: DataFrame, since: datetime | None = None) -> DataFrame:
    """Keep rows with a non-null `event_time`, at or after `since` if given. Future timestamps are kept."""
    if since is None:
        return with_event_time(df).filter("event_time IS NOT NULL")
    if "event_time" not in df.columns:
        df = with_event_time(df.filter(_date_pushdown_predicate(as_utc(since))))
    return df.filter(col("event_time") >= timestamp_literal(since))


def _date_pushdown_predicate(since: datetime) -> str:
    """Build a date predicate on `time_text` for Parquet pushdown. A UTC offset shifts the date by at most one day."""
    return (
        f"time_text >= '{(since - DAY).date()}'"
        f" AND (time_text >= '{since.date()}' OR NOT endswith(time_text, '+00:00'))"
    )


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div",
        epoch_micros - pmod(epoch_micros, to_micros(period)),
        lit(to_micros(period)),
    )


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_micros(index * to_micros(period))


def floor_time(timestamp: Column, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other period."""
    return period_start(period_index(timestamp, period), period)


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` in UTC, truncated to whole seconds."""
    return timestamp_add("SECOND", unix_seconds(timestamp), _epoch_ntz())


def format_utc_iso(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffff+00:00`, omitting the fraction when it is zero."""
    fraction = pmod(unix_micros(timestamp), to_micros(SECOND))
    return text(
        replace(to_utc_ntz(timestamp).cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(
            text(".", lpad(fraction.cast("string"), 6, "0"))
        ),
        "+00:00",
    )
