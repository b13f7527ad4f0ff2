from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import array, col

from skyledger.config import ALERT_RULES
from skyledger.functions.measures import format_fixed, label, format_shortest
from skyledger.operators.enrich import (
    with_alert_level,
    with_descriptions,
    enrich,
    first_missing_field,
)
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.inbox import Inbox
from tests.builders import NAN, collect_column, make_observations, make_reading
from tests.compare import assert_same_rows, collect_rows

ALERT_BOUNDARY_CASES = {
    "temperature_c": {
        "normal": [35, -10, NAN, None],
        "advisory": [35.1, 40, -10.1, -20],
        "warning": [40.1, 45, -20.1, -30],
        "severe": [45.1, -30.1, float("inf"), float("-inf")],
    },
    "wind_speed_kmh": {
        "normal": [50, NAN],
        "advisory": [50.1, 70],
        "warning": [70.1, 100],
        "severe": [100.1],
    },
    "precipitation_mm": {
        "normal": [5, NAN],
        "advisory": [5.1, 10],
        "warning": [10.1, 500],
    },
    "weather_code": {
        "normal": [0, 63, 1234],
        "advisory": [65, 67, 75, 82, 86],
        "warning": [95],
        "severe": [96, 99],
    },
    "wind_gusts_kmh": {"normal": [300]},
}

# Keyed by (temperature, wind speed, precipitation, weather code).
EXPECTED_ALERT_MESSAGES = {
    (25, 10, 0, 0): "Lagos: NORMAL - Clear sky",
    (35.25, 10, 0, 2): "Lagos: ADVISORY - Partly cloudy | Extreme heat 35.2°C",
    (-21, 10, 0, 86): "Lagos: WARNING - Unknown | Extreme cold -21.0°C",
    (
        25,
        60,
        0,
        3,
    ): "Lagos: ADVISORY - Overcast | High winds 60.0 km/h | Heavy precipitation 0.0°C",
    (25, 60, NAN, None): "Lagos: ADVISORY - Unknown | High winds 60.0 km/h",
    (25, 10, 12, 65): "Lagos: WARNING - Heavy rain | Heavy preciptation 12.0 mm",
    (NAN, None, 1, 0): "Lagos: NORMAL - Clear sky",
}


def create_observations_df(spark, cases):
    columns = ("temperature_c", "wind_speed_kmh", "precipitation_mm", "weather_code")
    return make_observations(
        spark, [make_reading(**dict(zip(columns, values))) for values in cases]
    )


def test_alert_thresholds_are_exclusive(spark):
    cases = [
        ({measure: value}, level)
        for measure, values_by_level in ALERT_BOUNDARY_CASES.items()
        for level, values in values_by_level.items()
        for value in values
    ]
    readings, expected_levels = zip(*cases)
    assert collect_column(
        with_alert_level(make_observations(spark, readings)), "alert_level"
    ) == list(expected_levels)


def test_alert_messages(spark):
    assert collect_column(
        with_descriptions(
            with_alert_level(create_observations_df(spark, EXPECTED_ALERT_MESSAGES))
        ),
        "alert_message",
    ) == list(EXPECTED_ALERT_MESSAGES.values())


def test_alert_message_with_corrected_wording(spark):
    rules = replace(ALERT_RULES, corrected_wording=True)
    assert collect_column(
        with_descriptions(
            with_alert_level(create_observations_df(spark, [(25, 60, 12, 65)])), rules
        ),
        "alert_message",
    ) == [
        "Lagos: WARNING - Heavy rain | High winds 60.0 km/h | Heavy precipitation 12.0 mm"
    ]


def test_number_formatting_matches_python(spark):
    values = [hundredths / 100 for hundredths in range(-6_000, 16_000)] + [
        -0.0,
        12_345_678.25,
    ]
    temperature_col = col("temperature_c")
    formatted_df = make_observations(
        spark, [{"temperature_c": value} for value in values]
    ).withColumn(
        "texts",
        array(
            format_fixed(temperature_col),
            format_fixed(temperature_col, 0),
            format_shortest(temperature_col),
        ),
    )
    assert collect_column(formatted_df, "texts") == [
        [f"{value:.1f}", f"{value:.0f}", repr(value)] for value in values
    ]


def test_missing_measures_are_formatted_as_dash(spark):
    readings_df = make_observations(
        spark, [{"temperature_c": value} for value in (21.55, None, NAN)]
    )
    assert collect_column(
        readings_df.withColumn("label", label("temperature_c", "°C")), "label"
    ) == ["21.6°C", "—", "—"]


def test_reports_first_missing_required_field(spark):
    readings = [
        make_reading("", time_text="", temperature_c=NAN, humidity_pct=None),
        make_reading(None, time_text=None),
        make_reading(time_text=None, weather_code=None),
        make_reading(weather_code=None),
    ]
    result_df = make_observations(spark, readings).withColumn(
        "missing", first_missing_field()
    )
    assert collect_column(result_df, "missing") == [
        None,
        "city",
        "timestamp",
        "weather_code",
    ]


def test_streaming_enrichment_matches_batch(spark, register, tmp_path):
    readings_df = make_observations(
        spark,
        [
            make_reading("Cairo", level="severe"),
            make_reading("Unlisted", time_text="junk"),
        ],
    )
    inbox = Inbox(spark, str(tmp_path / "in"), OBSERVATION_SCHEMA)
    output_dir = str(tmp_path / "out")
    inbox.deliver(readings_df)
    writer = enrich(inbox.stream(), register).writeStream.trigger(availableNow=True)
    writer.start(
        output_dir, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(
        collect_rows(spark.read.parquet(output_dir)),
        collect_rows(enrich(readings_df, register)),
    )
