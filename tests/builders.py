"""Builders for small test inputs. All readings, messages and responses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import (
    LANDED_TABLE_SCHEMAS,
    JSON_FIELD_NAMES,
    MESSAGE_SCHEMA,
    OBSERVATION_SCHEMA,
    Schema,
)

NOW = datetime(2024, 11, 1, tzinfo=timezone.utc)
NAN = float("nan")
# A temperature that triggers each alert level.
TEMPERATURE_BY_LEVEL = {
    "normal": 20.0,
    "advisory": 36.0,
    "warning": 41.0,
    "severe": 46.0,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def minutes_from_now(minutes: float) -> datetime:
    """Return `NOW` offset by `minutes`, which may be negative."""
    return NOW + timedelta(minutes=minutes)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_landed_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every landed table to `folder`. Tables not given in `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in LANDED_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_reading(
    city: str | None = "Lagos", minute: float = 0, level: str = "normal", **overrides
) -> dict:
    """Build a complete reading at `minute` minutes after `NOW`, with a temperature that triggers `level`."""
    return {
        "city": city,
        "country": "Testland",
        "latitude": 6.5,
        "longitude": 3.4,
        "time_text": minutes_from_now(minute).isoformat(),
        "temperature_c": TEMPERATURE_BY_LEVEL[level],
        "humidity_pct": 60.0,
        "apparent_temperature_c": 21.0,
        "precipitation_mm": 0.0,
        "wind_speed_kmh": 10.0,
        "wind_gusts_kmh": 15.0,
        "weather_code": 0,
        "pressure_hpa": 1000.0,
        **overrides,
    }


def assign_seq(readings: Iterable[Mapping], first_seq: int = 1) -> list[dict]:
    """Assign `seq` in input order and a `batch_id` of 0, unless a reading already sets them."""
    return [
        {"seq": seq, "batch_id": 0, **row}
        for seq, row in enumerate(readings, first_seq)
    ]


def make_observations(
    spark: SparkSession, readings: Iterable[Mapping], first_seq: int = 1
) -> DataFrame:
    return make_df(spark, OBSERVATION_SCHEMA, assign_seq(readings, first_seq))


def make_stored_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build an external system's tables: current readings for cities A and B, and a log with two alerts."""
    alerts = [
        {**make_reading("A", -30), "alert_id": alert_id, "alert_level": "warning"}
        for alert_id in (1, 2)
    ]
    current = make_df(
        spark,
        LANDED_TABLE_SCHEMAS["stored_current"],
        [make_reading("A"), make_reading("B")],
    )
    return current, make_df(spark, LANDED_TABLE_SCHEMAS["stored_alerts"], alerts)


def to_json_bytes(row: Mapping) -> bytes:
    return json.dumps(
        {json_field: row[column] for column, json_field in JSON_FIELD_NAMES.items()}
    ).encode()


def make_messages(
    spark: SparkSession, values: Iterable[Mapping | bytes | None], first_seq: int = 1
) -> DataFrame:
    """Build topic messages from readings or raw payloads, in input order."""
    rows = [
        {
            "seq": seq,
            "partition_no": 0,
            "log_offset": seq,
            "arrived_at": NOW,
            "msg_value": to_json_bytes(value) if isinstance(value, Mapping) else value,
        }
        for seq, value in enumerate(values, first_seq)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def collect_column(df: DataFrame, column: str, order_by: str = "seq") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [
        value
        for _, value in sorted(
            df.select(order_by, column).collect(), key=lambda row: row[0]
        )
    ]
