from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.jobs import dashboard
from skyledger.jobs.dashboard import Controls
from skyledger.jobs.reports import write_daily_summary
from skyledger.operators import history, panels
from skyledger.operators.enrich import with_alert_level, enrich
from skyledger.operators.views import split_city_filter
from skyledger.plans.serving import history_window
from skyledger.schemas import ENRICHED_READING_SCHEMA
from skyledger.sources.csv_export import read_export
from skyledger.sources.store import Store
from skyledger.sources.tables import ALERTS, CURRENT, HISTORY, SUMMARY_OUTBOX
from tests.builders import NAN, NOW, make_observations, make_reading
from tests.compare import collect_rows


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "panels"))


def test_split_city_filter():
    assert split_city_filter(" Lagos, ,\tKano ,Lagos") == ("Lagos", "Kano")
    assert split_city_filter(",") == split_city_filter(None) == ()


@pytest.mark.parametrize("hours", [0, 25])
def test_filter_recent_rejects_out_of_range_hours(spark, hours):
    with pytest.raises(ValueError, match="from 1 to 24"):
        history.filter_recent(make_observations(spark, []), NOW, hours)


def test_history_window_is_sorted_by_time(spark, odd_dir):
    history_df = history_window(spark, odd_dir, hours=24, cities=["Kano", "é"])
    rows = collect_rows(history_df.select("parsed_time", "seq", "city"))
    assert rows == sorted(rows) and {city for *_, city in rows} == {"Kano", "é"}


@pytest.mark.parametrize(
    ("temperatures", "mean"),
    [
        ([0.1, 0.6], 0.4),
        ([-1.2, -1.1, NAN], -1.2),
        ([1e17, 0.2, 1.2, -1e17], 0.4),
        ([1e300], 1e300),
    ],
)
def test_headline_kpis_round_half_away_from_zero(spark, temperatures, mean):
    current_df = with_alert_level(
        make_observations(
            spark,
            [
                make_reading(temperature_c=temperature, wind_speed_kmh=0.35)
                for temperature in temperatures
            ],
        )
    )
    kpis = panels.compute_headline_kpis(current_df, current_df).first()
    assert (kpis.avg_temp_c, kpis.max_wind_kmh) == (mean, 0.4)


def test_empty_store_produces_empty_dashboard_and_no_exports(store, output, tmp_path):
    assert collect_rows(dashboard.refresh_dashboard(store, output, NOW)) == [
        (0, None, None, 0, 0, 0, 0, 0, 0)
    ]
    export_dir = tmp_path / "exports"
    assert dashboard.export_current(store, str(export_dir), NOW) is None
    assert dashboard.export_history(store, str(export_dir), NOW) is None
    assert not export_dir.exists()


def test_filters_apply_to_charts_but_not_headline_kpis(spark, store, output, register):
    readings_df = enrich(
        make_observations(
            spark, [make_reading(city, minute) for minute in (-90, 0) for city in "ABC"]
        ),
        register,
    )
    alerts_df = enrich(
        make_observations(
            spark, [make_reading(city, level="severe") for city in "CEADB"]
        ),
        register,
    )
    store.load(
        {
            HISTORY: readings_df,
            CURRENT: readings_df.filter("seq > 3"),
            ALERTS: alerts_df,
        }
    )
    metrics = dashboard.refresh_dashboard(
        store, output, NOW, Controls(hours=1, cities_text="C, B", city_b="C")
    ).first()
    assert (metrics.city_count, metrics.data_points, metrics.series_points) == (3, 6, 2)
    assert collect_rows(
        output.read_named("city_comparison").select("city_a", "city_b")
    ) == [("A", "C")]
    assert collect_rows(
        output.read_named("comparison_history").select("side", "seq")
    ) == [("b", 6)]
    assert [row.city for row in output.read_named("alert_panel").collect()] == list(
        "ABCDE"
    )


def test_daily_summary_is_idempotent_and_sorted_by_city(spark, store):
    store.load(
        {CURRENT: make_observations(spark, [make_reading(city) for city in "CAB"])}
    )
    for day in (1, 2, 2):
        summary_df = write_daily_summary(store, date(2024, 11, day))
    assert store.read(SUMMARY_OUTBOX).count() == 6
    written_columns = pq.read_table(
        [path.removeprefix("file://") for path in sorted(summary_df.inputFiles())]
    ).to_pydict()
    assert written_columns["city"] == ["A", "B", "C"]
    assert set(written_columns["subject"]) == {
        "🌦 Daily Weather Summary — 02 November 2024"
    }


def test_csv_export_round_trips_special_characters(spark, store, register, tmp_path):
    cities = sorted(
        [
            " lead",
            "trail ",
            " ",
            "a,b",
            '"',
            '""',
            'say "hi"',
            "back\\",
            '\\"',
            "#hash",
            "null",
            "NaN",
            "\\N",
            "Ìlà 🌪",
        ]
        + [
            "two\nlines",
            "old\rmac",
            "dos\r\nline",
            "\n",
            "tab\t",
            "nul\0byte",
            "\ufeffmark",
        ]
    )
    readings = [
        make_reading(city, country="", temperature_c=NAN, latitude=0.1 + 0.2)
        for city in reversed(cities)
    ]
    store.load({CURRENT: enrich(make_observations(spark, readings), register)})
    path = dashboard.export_current(store, str(tmp_path), NOW)
    assert Path(path).name == "current_weather_20241101_000000.csv"

    records = []
    for part_path in sorted(Path(path).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert [record["city"] for record in records] == cities
    assert {(record["country"], record["temperature_c"]) for record in records} == {
        ("", "")
    }

    exported_df = read_export(spark, path, ENRICHED_READING_SCHEMA).select(
        "city", "country", "temperature_c", "latitude"
    )
    assert sorted(collect_rows(exported_df)) == [
        (city, None, None, 0.1 + 0.2) for city in cities
    ]
