"""Hand-calculated boundary cases for each rule. Unlike the SQL, they cannot share a logic error with the code."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from skyledger.plans import (
    alerting,
    analytics,
    data_quality,
    enrichment,
    ingest,
    serving,
)
from tests.builders import (
    NAN,
    to_json_bytes,
    minutes_from_now,
    assign_seq,
    write_landed_tables,
    make_reading,
)
from tests.compare import assert_same_rows, collect_rows

KM_PER_DEGREE = 6371 * math.pi / 180


def naive_utc_at(minutes: float) -> datetime:
    return minutes_from_now(minutes).replace(tzinfo=None)


def build_readings_from_levels(
    *levels: str, city: str = "A", step: float = 10
) -> list[dict]:
    return [
        make_reading(city, index * step, level) for index, level in enumerate(levels)
    ]


def build_topic_messages(*arrivals: tuple[float, dict]) -> list[dict]:
    """Build topic messages from (arrival minute, reading) pairs."""
    return [
        {
            "seq": seq,
            "partition_no": 0,
            "log_offset": seq,
            "arrived_at": minutes_from_now(minute),
            "msg_value": to_json_bytes(row),
        }
        for seq, (minute, row) in enumerate(arrivals, 1)
    ]


@pytest.fixture
def check(spark, tmp_path):
    """Run a query over readings and other tables, and compare the named columns with the expected rows."""

    def assert_query_result(
        query, columns: str, expected: list[tuple], readings=(), **tables
    ) -> None:
        result_df = query(
            spark,
            write_landed_tables(tmp_path, observations=assign_seq(readings), **tables),
        )
        assert_same_rows(collect_rows(result_df.select(*columns.split())), expected)

    return assert_query_result


def test_maps_all_weather_codes_to_descriptions(check):
    descriptions = {
        0: "Clear sky",
        1: "Mainly clear",
        2: "Partly cloudy",
        3: "Overcast",
        45: "Foggy",
        48: "Icy fog",
    }
    descriptions |= {51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle"}
    descriptions |= {61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain"}
    descriptions |= {71: "Slight snow", 73: "Moderate snow", 75: "Heavy snow"}
    descriptions |= {
        80: "Slight showers",
        81: "Moderate showers",
        82: "Violent showers",
    }
    descriptions |= {
        95: "Thunderstorm",
        96: "Thunderstorm w/ hail",
        99: "Thunderstorm w/ heavy hail",
    }
    descriptions |= {67: "Unknown", None: "Unknown"}
    readings = [make_reading(weather_code=code) for code in descriptions]
    check(
        enrichment.describe_weather_codes,
        "weather_code weather_description",
        list(descriptions.items()),
        readings,
    )


def test_outbox_formats_subjects_and_labels(check):
    high_wind_reading = make_reading("B", temperature_c=-0.04, wind_speed_kmh=72.25)
    expected = [("🚨 [SEVERE] Weather Alert — A", "46.0°C", "—")]
    expected += [("⚠️ [WARNING] Weather Alert — B", "-0.0°C", "72.2 km/h")]
    readings = [
        make_reading("A", level="severe", wind_speed_kmh=NAN),
        high_wind_reading,
    ]
    check(
        alerting.alert_outbox,
        "subject temperature_label wind_label",
        expected,
        readings,
    )


def test_alert_stays_active_for_exactly_six_hours(check):
    readings = [
        make_reading("Agree", -360, "severe"),
        make_reading("Unlogged", -360.1, "severe"),
    ]
    readings += build_readings_from_levels(
        "warning", "normal", city="Cleared"
    ) + build_readings_from_levels("severe", "warning", "severe", city="Changed")
    expected = [
        (city, city.lower()) for city in ("Agree", "Unlogged", "Cleared", "Changed")
    ]
    check(
        alerting.active_alert_reconciliation,
        "city status",
        expected,
        [*readings, make_reading("Quiet")],
    )


def test_alert_episode_ends_only_on_normal_reading(check):
    readings = build_readings_from_levels(
        "advisory", "severe", "warning", "normal", "advisory", step=600
    )
    expected = [
        (1, 3, "severe", naive_utc_at(1200), False),
        (5, 5, "advisory", naive_utc_at(2400), True),
    ]
    check(
        alerting.alert_episodes,
        "first_seq last_seq peak_level ended_at is_open",
        expected,
        readings,
    )


def test_time_in_alert_level_is_capped_at_ten_minutes_per_reading(check):
    readings = [
        make_reading("A", 0, "severe"),
        make_reading("A", 0, "warning"),
        make_reading("A", 2.5),
        make_reading("A", 60),
    ]
    expected = [("severe", 1, 0.0), ("warning", 1, 2.5), ("normal", 2, 20.0)]
    check(
        alerting.time_in_alert_level, "alert_level readings minutes", expected, readings
    )


def test_funnel_logs_after_more_than_one_hour_and_notifies_after_normal_reading(check):
    readings = build_readings_from_levels(
        "severe", "normal", "severe", "severe", "advisory", "severe", step=30
    )
    expected = [("severe", 4, 1, 2, 2), ("advisory", 1, 1, 1, 0)]
    check(
        alerting.alert_funnel,
        "alert_level candidates cities logged notified",
        expected,
        readings,
    )


def test_backtest_counts_raised_and_lowered_levels(check):
    thresholds = [{"set_id": 1, "alert_level": "warning", "temp_high": 20.0}]
    columns = "alert_level readings raised lowered notifications"
    expected = [("normal", 1, 0, 0, 0), ("warning", 3, 1, 1, 2)]
    readings = build_readings_from_levels("advisory", "severe", "normal", "warning")
    check(
        alerting.threshold_backtest,
        columns,
        expected,
        readings,
        threshold_sets=thresholds,
    )


def test_misspelled_city_masks_missing_station(check):
    readings = [make_reading("A"), make_reading("b"), make_reading("B", batch_id=1)]
    stations = [{"city": "A"}, {"city": "B"}]
    expected = [(0, "B", True), (1, "A", False)]
    check(
        data_quality.missing_stations,
        "batch_id city hidden",
        expected,
        readings,
        stations=stations,
    )


def test_scorecard_reports_coverage_and_issue_counts(check):
    invalid_reading = make_reading(
        "A",
        temperature_c=55.1,
        humidity_pct=None,
        wind_speed_kmh=NAN,
        time_text="12:00",
    )
    columns = "city is_listed coverage duplicate_issues null_issues range_issues unreadable_times"
    expected = [
        ("A", True, 0.5, 1, 1, 1, 1),
        ("B", True, 0.0, 0, 0, 0, 0),
        ("C", False, 0.5, 0, 0, 0, 0),
    ]
    readings = [invalid_reading, make_reading("A"), make_reading("C", batch_id=7)]
    stations = [{"city": "A"}, {"city": "B"}]
    check(
        data_quality.station_quality_scorecard,
        columns,
        expected,
        readings,
        stations=stations,
    )


def test_reporting_gap_must_exceed_thirty_minutes(check):
    readings = [make_reading(minute=minute) for minute in (0, 60, 90.5, 30)]
    check(
        data_quality.reporting_gaps,
        "gap_start gap_end gap_minutes",
        [(naive_utc_at(60), naive_utc_at(90.5), 30.5)],
        readings,
    )


def test_lateness_is_measured_from_previous_reading(check):
    readings = [make_reading(minute=minute) for minute in (10, 8, 8, 9, 5)]
    columns = "steps_back worst_step_seconds current_seq newest_seq current_is_newest"
    check(
        data_quality.late_overwrite_audit, columns, [(2, 240.0, 5, 1, False)], readings
    )


def test_stuck_sensor_requires_six_distinct_timestamps_spanning_two_hours(check):
    minutes_by_city = {
        "Stuck": (0, 1, 2, 3, 4, 4, 120),
        "Brief": (0, 1, 2, 3, 4, 119.9),
        "Few": (0, 1, 2, 3, 3, 120),
    }
    readings = [
        make_reading(city, minute)
        for city, minutes in minutes_by_city.items()
        for minute in minutes
    ]
    expected = [("Stuck", 1, naive_utc_at(120), 7)]
    readings.append(make_reading("Stuck", 50, temperature_c=NAN))
    check(
        data_quality.stuck_sensor_runs,
        "city first_seq ended_at readings",
        expected,
        readings,
    )


def test_station_is_displaced_beyond_one_km(check):
    readings = [make_reading("A", latitude=latitude) for latitude in (6.508, 6.51, 6.5)]
    stations = [make_reading("A")]
    expected = [(1, 2, 0.01 * KM_PER_DEGREE, False)]
    columns = "displaced_readings first_seq farthest_km still_displaced"
    check(
        data_quality.displaced_stations, columns, expected, readings, stations=stations
    )


def test_poll_list_reliability_reports_failures_and_published_share(check):
    body = '[{"current": {"temperature_2m": 1, "wind_speed_10m": 1, "weather_code": 0}}, {}]'
    responses = [
        {
            "response_id": response_id,
            "list_id": 1,
            "fetched_at": minutes_from_now(response_id),
            "http_status": status,
            "body": body,
        }
        for response_id, status in enumerate((200, 503))
    ]
    poll_lists = [
        {"list_id": 1, "station_idx": index, "city": city}
        for index, city in enumerate("AB")
    ]
    columns = "polls failed_polls published_share last_ok_at"
    expected = [(2, 1, 0.5, naive_utc_at(0))]
    check(
        ingest.poll_list_reliability,
        columns,
        expected,
        provider_responses=responses,
        poll_lists=poll_lists,
    )


def test_card_labels_round_half_to_even_on_binary_value(check):
    measures = {
        "apparent_temperature_c": 0.35,
        "wind_speed_kmh": NAN,
        "precipitation_mm": None,
        "humidity_pct": 60.5,
    }
    columns = (
        "temperature_label feels_label wind_label precipitation_label humidity_label"
    )
    expected = [("35.2°C", "0.3°C", "— km/h", "— mm", "60%")]
    check(
        serving.condition_cards,
        columns,
        expected,
        [make_reading(temperature_c=35.25, **measures)],
    )


def test_map_points_require_current_coordinates(check):
    readings = [
        make_reading(level, level=level) for level in ("advisory", "warning", "severe")
    ]
    readings += [
        make_reading("Blank", temperature_c=None),
        make_reading("Lost"),
        make_reading("Lost", latitude=NAN),
    ]
    expected = [
        ("blue", "advisory — 36.0°C"),
        ("orange", "warning — 41.0°C"),
        ("red", "severe — 46.0°C"),
    ]
    check(
        serving.map_points,
        "marker_color tooltip",
        [*expected, ("green", "Blank — —")],
        readings,
    )


def test_grid_cells_floor_negative_latitudes(check):
    readings = [
        make_reading("A", latitude=-0.1, longitude=4.0),
        make_reading("B", level="severe", latitude=-1.0, longitude=4.9),
    ]
    expected = [(4.0, -1, 1, "severe", 33.0), (1.0, -1, 4, "severe", 33.0)]
    expected += [(0.25, -1, 16, "normal", 20.0), (0.25, -4, 19, "severe", 46.0)]
    check(
        serving.map_grid_cells,
        "cell_degrees cell_row cell_col worst_level mean_temperature_c",
        expected,
        readings,
    )


def test_wind_ranking_breaks_ties_by_city_in_code_point_order(check):
    readings = [
        make_reading(city, wind_speed_kmh=wind_speed)
        for city, wind_speed in zip("aZBC", (12.0, 12.0, 1000.25, NAN))
    ]
    expected = [(1, "Z", "12.0 km/h"), (2, "a", "12.0 km/h"), (3, "B", "1000.2 km/h")]
    check(serving.wind_ranking, "rank_no city wind_label", expected, readings)


def test_view_filter_includes_window_start_and_future_readings(check):
    readings = [
        make_reading("A", -360),
        make_reading("A", -360.1),
        make_reading("A", 99),
        make_reading("B", -60),
        make_reading("b"),
    ]
    views = [
        {"view_id": 1, "cities_text": " A,\tA ,,"},
        {"view_id": 2, "window_hours": 1, "cities_text": " , "},
    ]
    expected = [(1, 1, 2, 1, naive_utc_at(-360)), (2, 0, 3, 3, naive_utc_at(-60))]
    columns = "view_id filter_entries readings cities first_time"
    check(
        serving.view_history_filter, columns, expected, readings, dashboard_views=views
    )


def test_nearest_fresh_city_matches_across_antimeridian(check):
    minute_and_longitude_by_city = {
        "Stale": (-11, 179.9),
        "Across": (-10, -179.9),
        "Farther": (0, 179.5),
        "Alone": (-11, 178.5),
    }
    readings = [
        make_reading(city, minute, latitude=0.0, longitude=longitude)
        for city, (minute, longitude) in minute_and_longitude_by_city.items()
    ]
    expected = [("Stale", "Across", 0.2 * KM_PER_DEGREE), ("Alone", None, None)]
    check(serving.nearest_fresh_city, "city fresh_city distance_km", expected, readings)


def test_downsampling_bucket_start_is_inclusive(check):
    readings = [
        make_reading(minute=minute, temperature_c=temperature)
        for minute, temperature in ((-1, 2), (-30, 3), (-30, 1), (0, 9))
    ]
    columns = "bucket_start points first_c last_c min_c max_c"
    expected = [
        (naive_utc_at(-30), 3, 3.0, 2.0, 1.0, 3.0),
        (naive_utc_at(0), 1, 9.0, 9.0, 9.0, 9.0),
    ]
    check(analytics.temperature_series_downsampled, columns, expected, readings)


def test_kpi_timeline_forward_fills_city_missing_from_batch(check):
    readings = [
        make_reading("A", level="severe", wind_speed_kmh=30.0),
        make_reading("B"),
        make_reading("A", batch_id=5),
    ]
    expected = [(0, 2, 33.0, 30.0, 1), (5, 2, 20.0, 10.0, 0)]
    check(
        analytics.kpi_timeline,
        "batch_id city_count avg_temp_c max_wind_kmh active_alerts",
        expected,
        readings,
    )


def test_local_day_has_25_hours_when_dst_ends(check):
    readings = [make_reading("Cairo", 60 * hour) for hour in range(-28, -1)]
    expected = [
        (date(2024, 10, 30), 1),
        (date(2024, 10, 31), 25),
        (date(2024, 11, 1), 1),
    ]
    stations = [{"city": "Cairo", "zone_name": "Africa/Cairo"}]
    check(
        analytics.local_day_summary,
        "local_date readings",
        expected,
        readings,
        stations=stations,
    )


def test_extreme_cities_returns_top_five_with_earliest_peak_time(check):
    missing_measures = {"wind_speed_kmh": None, "precipitation_mm": NAN}
    readings = [
        make_reading(city, minute, **missing_measures)
        for city in "FEDCBA"
        for minute in (0, -1440)
    ]
    readings.append(make_reading("F", -1440.1, "severe", **missing_measures))
    expected = [
        ("temperature_c", rank, city, naive_utc_at(-1440))
        for rank, city in enumerate("ABCDE", 1)
    ]
    stations = [{"city": city} for city in "ABCDEF"]
    check(
        analytics.extreme_cities_by_country,
        "measure rank_no city peak_time",
        expected,
        readings,
        stations=stations,
    )


def test_rolling_hour_window_excludes_start_and_includes_timestamp_ties(check):
    readings = [
        make_reading(minute=minute, temperature_c=temperature)
        for minute, temperature in ((0, 1), (1, 2), (60, 3), (60, 7))
    ]
    expected = [(1, 1, 1.0), (2, 2, 1.5), (3, 3, 4.0), (4, 3, 4.0)]
    check(
        analytics.rolling_hour_trends,
        "seq window_readings mean_temperature_c",
        expected,
        readings,
    )
