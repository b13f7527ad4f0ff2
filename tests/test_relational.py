from __future__ import annotations

import time

import pytest
from skyledger.jobs.catch_up import adopt, run_backfill
from skyledger.sources.jdbc import Database, open_database
from tests.builders import NOW, minutes_from_now, collect_column


@pytest.fixture
def database(spark):
    with open_database(spark) as embedded_db:
        yield embedded_db


def read_seqs_by_table(database) -> list[list[int]]:
    return [
        collect_column(database.read(table_name), "seq")
        for table_name in ("current_weather", "weather_history", "weather_alerts")
    ]


def test_connection_settings_load_from_config_and_are_omitted_from_repr(spark):
    with pytest.raises(RuntimeError, match="spark.skyledger.jdbc.url"):
        Database.from_config(spark)
    session = spark.newSession()
    # Dummy URL and password for testing.
    for key, value in {
        "url": "jdbc:postgresql://db.example/weather",
        "password": "made-up-secret",
    }.items():
        session.conf.set(f"spark.skyledger.jdbc.{key}", value)
    database = Database.from_config(session)
    assert database.credentials == {"password": "made-up-secret"}
    assert "made-up-secret" not in repr(database) and "db.example" not in repr(database)
