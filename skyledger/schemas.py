"""Schema definitions, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

MEASURES_SCHEMA = {
    "temperature_c": "double",
    "humidity_pct": "double",
    "apparent_temperature_c": "double",
    "precipitation_mm": "double",
    "wind_speed_kmh": "double",
    "wind_gusts_kmh": "double",
    "weather_code": "int",
    "pressure_hpa": "double",
}
LOCATION_SCHEMA = {
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
READING_SCHEMA = {**LOCATION_SCHEMA, "time_text": "string", **MEASURES_SCHEMA}
ASSESSMENT_SCHEMA = {
    "local_timestamp": "string",
    "weather_description": "string",
    "alert_level": "string",
}
HISTORY_READING_SCHEMA = {**READING_SCHEMA, **ASSESSMENT_SCHEMA}
ENRICHED_READING_SCHEMA = {**HISTORY_READING_SCHEMA, "alert_message": "string"}

# Maps each reading column to its JSON field name in a message.
JSON_FIELD_NAMES = {
    name: "timestamp" if name == "time_text" else name for name in READING_SCHEMA
}

OBSERVATION_SCHEMA = {"seq": "bigint", "batch_id": "bigint", **READING_SCHEMA}
MESSAGE_SCHEMA = {
    "seq": "bigint",
    "partition_no": "bigint",
    "log_offset": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

LANDED_TABLE_SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "provider_responses": {
        "response_id": "bigint",
        "list_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "stations": {**LOCATION_SCHEMA, "zone_name": "string"},
    "poll_lists": {"list_id": "bigint", "station_idx": "bigint", "city": "string"},
    "stored_current": READING_SCHEMA,
    "stored_alerts": {
        "alert_id": "bigint",
        "city": "string",
        "time_text": "string",
        "alert_level": "string",
        "alert_message": "string",
    },
    "dashboard_views": {
        "view_id": "bigint",
        "window_hours": "int",
        "cities_text": "string",
        "city_a": "string",
        "city_b": "string",
    },
    "job_failures": {
        "failure_id": "bigint",
        "failed_at": "timestamp",
        "batch_id": "bigint",
        "error_text": "string",
    },
    "threshold_sets": {
        "set_id": "bigint",
        "alert_level": "string",
        "temp_high": "double",
        "temp_low": "double",
        "wind_speed": "double",
        "precipitation": "double",
        "weather_codes": "array<int>",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and `from_json`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
