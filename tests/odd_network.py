"""Generate a small synthetic station network whose tables contain schema-valid edge cases."""

from __future__ import annotations

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

from skyledger.operators.responses import PROVIDER_FIELD_NAMES
from tests.builders import NAN, to_json_bytes, minutes_from_now, write_landed_tables

SKEWED_CITY = "Port Busy"
_CITIES = [
    "",
    " Kano",
    "Kano",
    "Kano ",
    "kano",
    "é",
    "e\u0301",
    'A "B", C',
    "back\\slash",
    "None",
    "～",
    "🌪 Town",
]
_ZONES = [
    "Africa/Cairo",
    "Asia/Kolkata",
    "America/Winnipeg",
    "Pacific/Auckland",
    None,
    "africa/lagos",
    "+01:00",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "12:00",
    "2024",
    "2024-02-30T08:00:00+00:00",
    "2024-10-31T24:00:00Z",
    " 2024-10-31T10:00:00Z",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all landed tables, with a third of the readings skewed to one city and no correlated column ordering."""
    rng = random.Random(seed)
    seqs = rng.sample(range(-5_000, 50_000), 900)
    poll_lists = [
        {
            "list_id": list_id,
            "station_idx": station_idx,
            "city": rng.choice([SKEWED_CITY, *_CITIES]),
        }
        for list_id, station_indices in enumerate(
            [[0], [0, 1, 2], [0, 2], [0, 1, 2, 3], [-1, 0]]
        )
        for station_idx in station_indices
    ]
    responses = [_random_response(rng, response_id) for response_id in range(120)]
    return write_landed_tables(
        output_dir,
        observations=[
            {"seq": seq, "batch_id": _random_batch_id(rng), **_random_reading(rng)}
            for seq in seqs
        ]
        + _build_flatline_readings(),
        topic_messages=[_random_message(rng, seq) for seq in seqs[:400]],
        provider_responses=responses + rng.choices(responses, k=30),
        poll_lists=poll_lists,
        stations=[
            {**_random_reading(rng), "city": city, "zone_name": _ZONES[i % len(_ZONES)]}
            for i, city in enumerate([SKEWED_CITY, "Silent", *_CITIES[:9]])
        ],
        stored_current=[
            {**_random_reading(rng), "city": city} for city in ["Retired", *_CITIES[:6]]
        ],
        stored_alerts=[_random_stored_alert(rng, alert_id) for alert_id in range(40)],
        dashboard_views=[_random_view(rng, view_id) for view_id in range(40)],
        job_failures=[
            {
                "failure_id": failure_id,
                "failed_at": minutes_from_now(-failure_id),
                "batch_id": batch_id,
                "error_text": error_text,
            }
            for failure_id, (batch_id, error_text) in enumerate(
                [(0, "boom"), (None, None), (3, ""), (3, "two\nlines")]
            )
        ],
        threshold_sets=[
            {
                "set_id": 1,
                "alert_level": "warning",
                "temp_high": 30.0,
                "temp_low": NAN,
                "weather_codes": [None, 3],
            },
            {
                "set_id": 1,
                "alert_level": "severe",
                "wind_speed": 60.0,
                "weather_codes": [],
            },
            {"set_id": -2, "alert_level": "extreme", "temp_high": 0.0},
            *(
                {
                    "set_id": set_id,
                    "alert_level": "warning",
                    "precipitation": float(set_id),
                }
                for set_id in range(3, 11)
            ),
        ],
    )


def _random_city(rng: random.Random) -> str | None:
    return SKEWED_CITY if rng.random() < 1 / 3 else rng.choice([None, *_CITIES])


def _random_batch_id(rng: random.Random) -> int:
    return rng.choice([0, 10**12, rng.randrange(-20, 60)])


def _random_time_text(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_INVALID_TIMESTAMPS)
    delta_minutes = (
        rng.choice([-1440, -360, -60, -10, 600, -500_000])
        if rng.random() < 0.1
        else -10 * rng.randrange(170)
    )
    event_time = minutes_from_now(delta_minutes) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1, 250_000])
    )
    utc_offset = timedelta(minutes=rng.choice([0, 0, 0, 330, -300, -30]))
    time_text = event_time.astimezone(timezone(utc_offset)).isoformat(rng.choice("TT "))
    return time_text.replace("+00:00", rng.choice(["+00:00", "Z", ""]))


def _random_reading(rng: random.Random) -> dict:
    def sample_measure(*candidates: float) -> float | None:
        return (
            rng.choice([None, NAN])
            if rng.random() < 0.1
            else float(rng.choice(candidates))
        )

    return {
        "city": _random_city(rng),
        "country": rng.choice([None, "", "Testland", "Testland", "Elsewhere"]),
        "latitude": sample_measure(-0.25, 0, 0.1, 0.5, 0.7, 90, 91),
        "longitude": sample_measure(179.9, 180, -180, -179.7, 0),
        "time_text": _random_time_text(rng),
        "temperature_c": sample_measure(
            20, 20, 21.5, 0.35, -0.04, 35, 35.25, 41, 46, 55.1, -12.25, -99.9
        ),
        "humidity_pct": sample_measure(60.5, 61.5, 0),
        "apparent_temperature_c": sample_measure(19.95, 40),
        "precipitation_mm": sample_measure(0, 0, 0, 0, 5, 5.05, 12),
        "wind_speed_kmh": sample_measure(0, 5, 12.25, 12.25, 30, 50, 60, 1234.56),
        "wind_gusts_kmh": sample_measure(20),
        "weather_code": rng.choice([None, 0, 0, 1, 2, 3, 3, 67, 95, 99, 1234]),
        "pressure_hpa": sample_measure(1000.125),
    }


def _build_flatline_readings() -> list[dict]:
    """Build constant-temperature readings spanning exactly two hours, including one duplicate timestamp."""
    return [
        {
            "seq": seq,
            "batch_id": 5,
            "city": "Frozen",
            "time_text": minutes_from_now(-minutes_ago).isoformat(),
            "temperature_c": 7.0,
        }
        for seq, minutes_ago in enumerate([0, 20, 20, 50, 70, 100, 120], 60_000)
    ]


def _random_message(rng: random.Random, seq: int) -> dict:
    payload = to_json_bytes(_random_reading(rng))
    if rng.random() < 0.15:
        wrong_type_payload = payload.replace(
            b'"temperature_c"',
            b'"temperature_c": "21.5", "extra": [{"city": 1}], "old"',
        )
        payload = rng.choice(
            [
                None,
                b"",
                b"\xff\xfe",
                b"[]",
                b"null",
                payload[:-9],
                payload + b" x",
                wrong_type_payload,
                wrong_type_payload,
            ]
        )
    return {
        "seq": seq,
        "partition_no": rng.randrange(3),
        "log_offset": seq // 50 * 100,
        "arrived_at": minutes_from_now(-15 * rng.randrange(97 if seq > 9_000 else 130)),
        "msg_value": payload,
    }


def _random_response(rng: random.Random, response_id: int) -> dict:
    def build_station_entry() -> dict:
        current = {
            PROVIDER_FIELD_NAMES[name]: value
            for name, value in _random_reading(rng).items()
            if name in PROVIDER_FIELD_NAMES
        }
        edge_case_entries = [
            {},
            {"current": 7},
            {"current": {**current, "weather_code": 3.0, "precipitation": "NaN"}},
        ]
        return (
            rng.choice(edge_case_entries)
            if rng.random() < 0.15
            else {"current": current}
        )

    complete_body = json.dumps(
        [build_station_entry() for _ in range(rng.choice([1, 3, 4, 5]))]
    )
    edge_case_bodies = [
        None,
        "",
        " [ ] ",
        "[{}, 1]",
        "[null]",
        "{}, {}",
        complete_body[:-1],
        f" {json.dumps(build_station_entry())}\n",
    ]
    return {
        "response_id": response_id,
        "list_id": rng.randrange(6),
        "fetched_at": minutes_from_now(
            -rng.choice([5, 10, 10.5, 70, 200, 360, 400, 1440, 1470])
        ),
        "http_status": rng.choice([None, 400, 399, *[200] * 9]),
        "body": rng.choice(edge_case_bodies) if rng.random() < 0.35 else complete_body,
    }


def _random_stored_alert(rng: random.Random, alert_id: int) -> dict:
    return {
        "alert_id": alert_id,
        "city": _random_city(rng),
        "time_text": _random_time_text(rng),
        "alert_level": rng.choice(
            [None, "normal", "WARNING", "advisory", "warning", "severe"]
        ),
        "alert_message": rng.choice([None, "", "text"]),
    }


def _random_view(rng: random.Random, view_id: int) -> dict:
    return {
        "view_id": view_id,
        "window_hours": rng.choice([None, 1, 6, 24, 0, -3, 10_000]),
        "cities_text": rng.choice(
            [
                None,
                "",
                " , ,",
                "Kano,\tKano , kano",
                f"\u00a0{SKEWED_CITY}\n,é",
                "Nowhere",
            ]
        ),
        "city_a": rng.choice([None, "Nowhere", _random_city(rng), _random_city(rng)]),
        "city_b": _random_city(rng),
    }
