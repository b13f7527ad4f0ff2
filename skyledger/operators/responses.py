"""Parse the weather provider's API responses into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    forall,
    isnull,
    length,
    lit,
    posexplode_outer,
    size,
    substr,
    try_divide,
    when,
)

from skyledger.functions.columns import alias_columns
from skyledger.functions.json_text import parse_objects
from skyledger.functions.times import format_utc_iso
from skyledger.operators.enrich import first_missing_field
from skyledger.operators.skew import lookup_join
from skyledger.operators.stations import Register
from skyledger.runtime import materialize
from skyledger.schemas import MEASURES_SCHEMA, READING_SCHEMA, to_ddl

STATUS_OK = "ok"

# Maps each measure to its field in the provider's `current` object.
PROVIDER_FIELD_NAMES = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "apparent_temperature_c": "apparent_temperature",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
    "wind_gusts_kmh": "wind_gusts_10m",
    "weather_code": "weather_code",
    "pressure_hpa": "surface_pressure",
}
_CURRENT_SCHEMA = {
    PROVIDER_FIELD_NAMES[name]: data_type for name, data_type in MEASURES_SCHEMA.items()
}
_ELEMENT_SCHEMA = {"current": f"struct<{to_ddl(_CURRENT_SCHEMA)}>"}
_POLL_COLUMNS = ("response_id", "list_id", "fetched_at", "status")


def _with_elements(responses: DataFrame) -> DataFrame:
    """Add `elements`, an array of each JSON object's `current` field.

    It is null unless the body is a single object or an array of objects.
    """
    body, objects = col("_body"), col("_objects")
    is_array = body.startswith("[") & body.endswith("]")
    unwrapped_body = when(is_array, substr(body, lit(2), length(body) - 2)).otherwise(
        body
    )
    trimmed = responses.withColumn("_body", btrim("body", lit(" \t\r\n")))
    is_well_formed = forall(objects, lambda obj: obj.isNotNull()) & (
        is_array | (size(objects) == 1)
    )
    elements = when(body.rlike(r"^\[[ \t\r\n]*\]\z"), array()).when(
        is_well_formed, objects["current"]
    )
    parsed = parse_objects(trimmed, "_objects", unwrapped_body, _ELEMENT_SCHEMA)
    return parsed.withColumn("elements", elements).drop("_body", "_objects")


def parse_polls(responses: DataFrame, poll_lists: DataFrame) -> DataFrame:
    """Parse responses into one row per poll with its `status`, deduplicated by `response_id`.

    The status is the first match among `request_failed`, `unknown_list`, `malformed`, `short` and `ok`.
    Elements have no city identifier, so a response missing any element can't be matched to its poll list.
    Successful polls keep their parsed `elements`; failed polls keep their raw `body`. Bodies are parsed only once.
    """
    index_bounds = poll_lists.groupBy("list_id").agg(
        *alias_columns(lowest=F.min("station_idx"), highest=F.max("station_idx"))
    )
    status = (
        when(isnull("http_status") | (col("http_status") >= 400), "request_failed")
        .when(isnull("highest"), "unknown_list")
        .when(isnull("elements"), "malformed")
        .when((col("lowest") < 0) | (col("highest") >= size("elements")), "short")
        .otherwise(STATUS_OK)
    )
    is_ok = col("status") == STATUS_OK
    with_bounds = lookup_join(
        responses, index_bounds, ["list_id"], "left", spread_by=["response_id"]
    )
    return materialize(
        _with_elements(with_bounds)
        .withColumn("status", status)
        .select(
            *_POLL_COLUMNS,
            "http_status",
            *alias_columns(
                elements=when(is_ok, col("elements")), body=when(~is_ok, col("body"))
            ),
        )
        .dropDuplicates(["response_id"])
    )


def _join_cities_by_position(
    polls: DataFrame, poll_lists: DataFrame, how: str
) -> DataFrame:
    """Join each element to the city at the same index in the poll list. A left join also keeps failed polls."""
    elements = polls.select(
        *_POLL_COLUMNS,
        format_utc_iso(col("fetched_at")).alias("time_text"),
        posexplode_outer("elements").alias("position", "current"),
    ).selectExpr(
        *_POLL_COLUMNS,
        "time_text",
        "CAST(position AS BIGINT) AS station_idx",
        *(
            f"current.{provider_field} AS {name}"
            for name, provider_field in PROVIDER_FIELD_NAMES.items()
        ),
    )
    return lookup_join(
        elements, poll_lists, ["list_id", "station_idx"], how, spread_by=["response_id"]
    )


def flatten(polls: DataFrame, poll_lists: DataFrame, registry: Register) -> DataFrame:
    """Flatten each successful poll into one reading per station, with the fetch time and registered location."""
    records = _join_cities_by_position(polls, poll_lists, "inner")
    with_location = registry.attach(
        records, "country", "latitude", "longitude", spread_by=["response_id"]
    )
    return with_location.select(
        "response_id", "station_idx", "fetched_at", *READING_SCHEMA
    )


def count_poll_records(polls: DataFrame, poll_lists: DataFrame) -> DataFrame:
    """Return each poll's status, record count (`total`) and publishable record count (`published`)."""
    records = _join_cities_by_position(polls, poll_lists, "left")
    return records.groupBy(*_POLL_COLUMNS).agg(
        *alias_columns(
            published=count_if(first_missing_field().isNull()), total=count("city")
        )
    )


def compute_list_reliability(poll_counts: DataFrame) -> DataFrame:
    """Compute each poll list's total and failed polls, share of records published and last successful poll time."""
    is_ok = col("status") == STATUS_OK
    return poll_counts.groupBy("list_id").agg(
        *alias_columns(
            polls=count("*"),
            failed_polls=count_if(~is_ok),
            published_share=try_divide(F.sum("published"), F.sum("total")),
            last_ok_at=F.max(when(is_ok, col("fetched_at"))),
        )
    )
