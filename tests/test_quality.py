from __future__ import annotations

from skyledger.jobs.incident_log import read_incidents
from skyledger.jobs.reports import monitor_freshness
from skyledger.operators import incidents, quality
from skyledger.sources.tables import CURRENT, INCIDENTS
from tests.builders import NAN, NOW, collect_column, make_observations, make_reading
from tests.compare import assert_same_rows, collect_rows


def test_duplicates_mask_missing_stations_in_record_count_check(spark):
    issues_df = quality.run_checks(
        make_observations(spark, [make_reading("Lagos")] * 17), expected=17
    )
    assert collect_column(issues_df, "check_name") == ["Duplicates"] * 16


def test_temperature_range_bounds_are_inclusive(spark):
    readings_df = make_observations(
        spark,
        [
            make_reading(temperature_c=value)
            for value in (-10.1, -10, 55, 55.1, None, NAN)
        ],
    )
    assert collect_column(
        quality.check_temperature_range(readings_df), "temperature_c"
    ) == [-10.1, 55.1]


def test_digests_list_issues_in_reporting_order(spark, any_size):
    invalid_readings = [
        make_reading(None, temperature_c=85.0),
        make_reading(None, humidity_pct=None, temperature_c=None),
    ]
    readings_df = make_observations(
        spark, invalid_readings + [make_reading(city, batch_id=1) for city in "ABC"]
    )
    warning_body = (
        "Batch 0 warnings:\n\n"
        "[WARNING] Null Fields: NULL temperature_c for None in batch 0\n"
        "[WARNING] Null Fields: NULL humidity_pct for None in batch 0\n"
        "[WARNING] Duplicates: Duplicate city None in batch 0\n"
        "[WARNING] Temperature Anomaly: None has anomalous temperature: 85.0°C (expected -10–55°C)"
    )
    critical_body = "Batch 0 critical issues:\n\n[CRITICAL] Record Count: Batch 0: Only 2/3 cities received"
    assert_same_rows(
        collect_rows(
            incidents.build_issue_digests(
                quality.run_checks(readings_df, expected=3), readings_df
            )
        ),
        [
            (0, "critical", 1, critical_body),
            (0, "warning", 4, warning_body),
            (1, "passed", 0, None),
        ],
    )


def test_monitor_lists_all_stale_cities_in_one_incident_at_scale(spark, store):
    cities_df = spark.range(50_001).selectExpr(
        "string(id) AS city", "'2024-10-31T23:00:00' AS time_text"
    )
    store.load({CURRENT: cities_df})
    monitor_freshness(store, NOW)
    headers_df, lines_df = read_incidents(store)
    assert collect_rows(headers_df.select("body")) == [("Stale data detected:",)]
    assert collect_column(lines_df, "line", "line_no") == [
        f"{city} (60m ago)" for city in sorted(map(str, range(50_001)))
    ]


def test_freshness_monitor_is_idempotent(spark, store):
    readings = [
        make_reading("Fresh", -10),
        make_reading("Late", -10.5),
        make_reading("Old", -1500),
        make_reading("Junk", time_text="?"),
    ]
    store.load({CURRENT: make_observations(spark, readings)})
    for _ in range(2):
        assert collect_column(monitor_freshness(store, NOW), "city", "line_no") == [
            "Old",
            "Late",
        ]
    assert collect_rows(
        read_incidents(store).whole().select("kind", "batch_label", "body")
    ) == [
        (
            "stale",
            "Unknown batch",
            "Stale data detected:\nOld (1500m ago)\nLate (10m ago)",
        )
    ]


def test_fresh_data_creates_no_incidents(spark, store):
    store.load({CURRENT: make_observations(spark, [make_reading()])})
    assert monitor_freshness(store, NOW).isEmpty() and store.read(INCIDENTS).isEmpty()


def test_empty_current_table_creates_critical_incident(store):
    assert monitor_freshness(store, NOW).isEmpty()
    assert collect_column(store.read(INCIDENTS), "kind", "kind") == ["critical"]
