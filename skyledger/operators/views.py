"""Queries for one or many dashboard sessions. Each row of `views` holds one session's controls."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    timestamp_micros,
    transform,
    when,
)

from skyledger.config import DEFAULT_HISTORY_HOURS
from skyledger.functions.alerts import weather_description
from skyledger.functions.columns import lookup, alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    HOUR,
    timestamp_literal,
    micros_between,
    period_index,
    filter_valid_event_time,
)
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.skew import lookup_join, estimate_size_bytes
from skyledger.runtime import SLICE_ROWS, materialize

# Matches leading or trailing Unicode whitespace and the four ASCII separator control characters.
_TRIM_PATTERN = r"(?U)^[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"
_COMPARED_FIELDS = ("temperature", "wind", "level", "description")
_COMPARISON_COLUMNS = [
    f"{name}_{side}" for name in ("city", *_COMPARED_FIELDS) for side in "ab"
]
_SERIES_COLUMNS = ("side", "seq", "city", "event_time AS reading_time", "temperature_c")


def split_city_filter(filter_text: str | None) -> tuple[str, ...]:
    """Split a comma-separated filter into distinct, trimmed, non-empty entries. An empty result means all cities."""
    return tuple(
        dict.fromkeys(filter(None, map(str.strip, (filter_text or "").split(","))))
    )


def _filter_entries() -> Column:
    """Parse the `cities_text` column using the same rules as `split_city_filter`."""
    entries = split(coalesce("cities_text", lit("")), ",")
    trimmed = transform(entries, lambda entry: regexp_replace(entry, _TRIM_PATTERN, ""))
    return array_remove(array_distinct(trimmed), "")


def _parse_view_controls(views: DataFrame) -> DataFrame:
    return views.fillna({"window_hours": DEFAULT_HISTORY_HOURS}).withColumn(
        "entries", _filter_entries()
    )


def _filter_to_longest_window(
    history: DataFrame, controls: DataFrame, now: datetime
) -> DataFrame:
    """Keep readings within the longest view window and add `age`, the shortest window in hours that includes each."""
    offset_from_now = timestamp_micros(
        micros_between(timestamp_literal(now), col("event_time"))
    )
    with_age = filter_valid_event_time(filter_with_city(history)).withColumn(
        "age", -period_index(offset_from_now, HOUR)
    )
    return with_age.filter(col("age") <= controls.agg(F.max("window_hours")).scalar())


def compute_selection_stats(
    views: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Return the reading count, city count and time range selected by each view's time window and city filter.

    To avoid joining views to individual readings, history is pre-aggregated by age in hours, both per city
    and across all cities. Each view then rolls up the few aggregates that it covers.
    """
    controls = _parse_view_controls(views).withColumn(
        "filter_entries", size("entries").cast("long")
    )
    time_bounds = alias_columns(
        first_time=F.min("first_time"), last_time=F.max("last_time")
    )
    city_hours = (
        _filter_to_longest_window(history, controls, now)
        .groupBy("city", "age")
        .agg(
            *alias_columns(
                readings=count("*"),
                first_time=F.min("event_time"),
                last_time=F.max("event_time"),
            )
        )
        # Count each city once, in its latest hour, since any window containing the city includes that hour.
        .withColumn(
            "cities",
            (col("age") == F.min("age").over(Window.partitionBy("city"))).cast("long"),
        )
    )
    # Filter entries are never empty, so the empty string is a safe sentinel for all cities.
    scope = explode(array_distinct(array("city", lit(""))))
    counts = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("readings", "cities")
    ]
    hourly_stats = materialize(
        city_hours.withColumn("scope", scope)
        .groupBy("scope", "age")
        .agg(*counts, *time_bounds)
    )

    view_columns = ["view_id", "window_hours", "filter_entries"]
    scopes = controls.select(
        *view_columns, explode_outer("entries").alias("scope")
    ).fillna({"scope": ""})
    matched = lookup_join(
        scopes, hourly_stats, ["scope"], spread_by=["view_id"]
    ).filter("age <= window_hours")
    return (
        matched.unionByName(controls.select(*view_columns), allowMissingColumns=True)
        .groupBy(*view_columns)
        .agg(*counts, *time_bounds)
    )


def _select_conditions(current: DataFrame) -> DataFrame:
    return current.select(
        "city",
        *alias_columns(
            temperature=measured("temperature_c"),
            wind=coalesce(measured("wind_speed_kmh"), lit(0.0)),
            level=col("alert_level"),
            description=weather_description(),
        ),
    )


def _get_default_cities(current: DataFrame) -> list[str]:
    return [row.city for row in current.select("city").orderBy("city").take(2)]


def resolve_city_pair(
    current: DataFrame, city_a: str | None, city_b: str | None
) -> dict[str, str]:
    """Map two cities to sides "a" and "b", defaulting to the first two by name. Empty unless both have a reading."""
    cities = (
        default if selected is None else selected
        for selected, default in zip((city_a, city_b), _get_default_cities(current))
    )
    pair = dict(zip(cities, "ab"))
    is_default = city_a is None and city_b is None
    matched_cities = (
        pair
        if is_default
        else _get_default_cities(current.filter(col("city").isin(list(pair))))
    )
    return pair if len(matched_cities) == 2 else {}


def _filter_to_pair(df: DataFrame, pair: dict[str, str]) -> DataFrame:
    return df.filter(col("city").isin(list(pair))).withColumn(
        "side", lookup(col("city"), pair or {"": ""})
    )


def compare_pair(current: DataFrame, pair: dict[str, str]) -> DataFrame:
    """Return at most one row comparing the current conditions of the two cities from `resolve_city_pair`."""
    aggregates = (
        F.max(when(col("side") == side, col(name)))
        for name in ("city", *_COMPARED_FIELDS)
        for side in "ab"
    )
    return (
        _filter_to_pair(_select_conditions(current), pair)
        .agg(*aggregates)
        .toDF(*_COMPARISON_COLUMNS)
        .filter("city_a IS NOT NULL")
    )


def get_pair_history(filtered_history: DataFrame, pair: dict[str, str]) -> DataFrame:
    """Return the temperature series for the two cities from `resolve_city_pair`."""
    return _filter_to_pair(filtered_history, pair).selectExpr(*_SERIES_COLUMNS)


def _join_pair_conditions(views: DataFrame, current: DataFrame) -> DataFrame:
    """Join each view to its two cities' conditions, keeping views whose cities differ and both have a reading."""
    conditions = materialize(_select_conditions(current))
    defaults = dict(zip(("city_a", "city_b"), _get_default_cities(conditions)))
    pairs = views.fillna(defaults).filter("city_a != city_b")
    size_bytes = estimate_size_bytes(conditions)
    for side in "ab":
        side_conditions = conditions.toDF(
            *(f"{name}_{side}" for name in conditions.columns)
        )
        pairs = lookup_join(
            pairs,
            side_conditions,
            [f"city_{side}"],
            spread_by=["view_id"],
            lookup_bytes=size_bytes,
        )
    return pairs


def compare_cities(views: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each view's two cities side by side. An unset city defaults to the first or second by name."""
    return _join_pair_conditions(views, current).select("view_id", *_COMPARISON_COLUMNS)


def compare_history(
    views: DataFrame, current: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Return the temperature series for each view's two cities, within its time window and city filter.

    A city can be a hot key on both sides of the join, so its views are salted and its readings replicated per salt.
    """
    view_cities = materialize(
        _parse_view_controls(_join_pair_conditions(views, current))
        .selectExpr(
            "view_id",
            "window_hours",
            "entries",
            "stack(2, 'a', city_a, 'b', city_b) AS (side, city)",
        )
        .filter("size(entries) = 0 OR array_contains(entries, city)")
        .drop("entries")
    )
    readings = _filter_to_longest_window(history, view_cities, now).select(
        "city", "age", "seq", "event_time", "temperature_c"
    )
    salt_count = ceil(count("*") / SLICE_ROWS.get(views.sparkSession)).alias("shares")
    city_salt_counts = materialize(view_cities.groupBy("city").agg(salt_count))
    join_salt_counts = partial(
        lookup_join,
        lookup=city_salt_counts,
        keys=["city"],
        lookup_bytes=estimate_size_bytes(city_salt_counts),
    )
    salted_views = join_salt_counts(view_cities, spread_by=["view_id"]).withColumn(
        "share", expr("pmod(xxhash64(view_id), shares)")
    )
    replicated_readings = join_salt_counts(readings).withColumn(
        "share", expr("explode(sequence(0L, shares - 1))")
    )
    joined = lookup_join(
        replicated_readings.drop("shares"),
        salted_views.drop("shares"),
        ["city", "share"],
    )
    return joined.filter("age <= window_hours").selectExpr("view_id", *_SERIES_COLUMNS)
