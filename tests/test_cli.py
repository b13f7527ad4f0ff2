from __future__ import annotations

import json

from skyledger.cli import main
from skyledger.operators.responses import PROVIDER_FIELD_NAMES
from skyledger.schemas import LANDED_TABLE_SCHEMAS
from skyledger.sources import tables
from tests.builders import NOW, make_df


def test_daily_workflow_end_to_end(spark, tiny_dir, store, tmp_path, capsys):
    data_arg = f"--data {tiny_dir}"
    store_arg = f"--store {store.root.location}"
    topic_arg = f"--topic {tmp_path / 'topic'}"
    now_arg = "--now 2024-11-01T00:00:00"
    for command in (
        f"init {store_arg}",
        f"produce {data_arg} {topic_arg} {store_arg}",
        f"consume {data_arg} {topic_arg} {store_arg} {now_arg} --once",
        f"monitor {store_arg} {now_arg} --max-lag-minutes 0",
        f"summary {store_arg} {now_arg}",
        f"dashboard {store_arg} {now_arg} --output {tmp_path / 'panels'} --hours 2",
        f"export {store_arg} {now_arg} --output {tmp_path / 'exports'}",
        f"compact {store_arg}",
        f"query wind_ranking {data_arg} --save {tmp_path / 'ranking'}",
    ):
        main(command.split())
    assert "weather_history_20241101_000000.csv" in capsys.readouterr().out
    assert (
        store.read(tables.SUMMARY_OUTBOX).count()
        == store.read(tables.CURRENT).count()
        > 0
    )
    assert store.read(tables.INCIDENTS).filter("kind = 'stale'").count() == 1
    assert not store.read(tables.HISTORY).isEmpty()
    assert not spark.read.parquet(str(tmp_path / "ranking")).isEmpty()

    main(f"expire {store_arg} --now 2024-11-03T00:00:00Z".split())
    main(f"tidy {store_arg}".split())
    assert store.read(tables.HISTORY).isEmpty()
    assert "_retired/weather_history." in capsys.readouterr().out


def test_run_all_loads_starter_network_response_into_current_table(
    spark, store, tmp_path
):
    main(["starter-network", "--data", str(tmp_path)])
    measures = dict.fromkeys(PROVIDER_FIELD_NAMES.values(), 2)
    body = [
        {"current": {**measures, "temperature_2m": 22 + station_idx}}
        for station_idx in range(17)
    ]
    response = {
        "response_id": 1,
        "list_id": 1,
        "fetched_at": NOW,
        "http_status": 200,
        "body": json.dumps(body),
    }
    responses_df = make_df(
        spark, LANDED_TABLE_SCHEMAS["provider_responses"], [response]
    )
    responses_df.write.parquet(str(tmp_path / "provider_responses.parquet"))

    main(
        f"run-all --data {tmp_path} --topic {tmp_path}/topic --store {store.root.location} --now 2024-11-01".split()
    )
    cairo = store.read(tables.CURRENT).filter("city = 'Cairo'").first()
    assert cairo.local_timestamp == "2024-11-01 02:00:00 EET"
    assert (
        cairo.alert_message == "Cairo: ADVISORY - Partly cloudy | Extreme heat 36.0°C"
    )
    assert store.read(tables.INCIDENTS).isEmpty()
