from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from skyledger.operators import systems
from skyledger.plans import sql_terms as sql
from skyledger.plans.alerting import alert_systems
from skyledger.plans.serving import NEAREST_FRESH_SQL, nearest_fresh_city
from tests.builders import make_df, assign_seq, write_landed_tables, make_reading
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def test_nearest_fresh_city_handles_dense_clusters_poles_and_antimeridian(
    spark, tmp_path
):
    rng = random.Random(5)
    # Per cluster: centre latitude and longitude, spread in degrees, and fraction of stale cities.
    clusters = [
        (6.5, 3.4, 1e-3, 0.3),
        (6.5, 4.0, 1e-3, 1),
        (0, 180, 1, 0.5),
        (89.7, 0, 180, 0.5),
        (40, 40, 9, 0.7),
    ]
    readings = [
        make_reading(
            f"{i} of {latitude}/{longitude}",
            minute=-60 if rng.random() < stale_fraction else 0,
            latitude=latitude + rng.uniform(-1, 1) * min(spread, 90 - latitude),
            longitude=(longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for latitude, longitude, spread, stale_fraction in clusters
        for i in range(300)
    ]
    data_dir = write_landed_tables(tmp_path, observations=assign_seq(readings))
    assert_matches_sql(nearest_fresh_city(spark, data_dir), NEAREST_FRESH_SQL, data_dir)


def test_each_long_path_forms_one_connected_component(spark):
    edges = [
        {"vertex": vertex, "other": vertex + 1} for vertex in range(299) if vertex != 99
    ]
    components_df = systems.connected_components(
        make_df(spark, {"vertex": "bigint", "other": "bigint"}, edges)
    )
    vertices_by_component = defaultdict(list)
    for vertex, component in sorted(collect_rows(components_df)):
        vertices_by_component[component].append(vertex)
    assert list(vertices_by_component.values()) == [
        list(range(100)),
        list(range(100, 300)),
    ]


def systems_by_flood_fill(data_dir: str) -> list[tuple]:
    _, alerts = run_sql(
        f"""SELECT floor(epoch(event_time) / 3600)::INT, floor(2 * latitude)::INT,
                (floor(2 * longitude)::INT + 360) % 720 - 360, city, alert_level
            FROM {sql.TIMED_READINGS} WHERE alert_level IN ('warning', 'severe') AND {sql.HAS_VALID_COORDINATES}""",
        data_dir,
    )
    alerts_by_node = defaultdict(list)
    for hour, row, col, city, level in alerts:
        alerts_by_node[hour, row, col].append((city, level))
    unvisited, system_rows = set(alerts_by_node), []
    while unvisited:
        nodes = [unvisited.pop()]
        for hour, row, col in nodes:
            offsets = product((-1, 0, 1), repeat=3)
            neighbours = unvisited & {
                (hour + dh, row + dr, (col + dc + 360) % 720 - 360)
                for dh, dr, dc in offsets
            }
            unvisited -= neighbours
            nodes += neighbours
        cities, levels = zip(
            *(alert for node in nodes for alert in alerts_by_node[node])
        )
        first_hour, last_hour = (
            datetime(1970, 1, 1) + timedelta(hours=agg_fn(nodes)[0])
            for agg_fn in (min, max)
        )
        peak_level = "severe" if "severe" in levels else "warning"
        system_rows.append(
            (
                first_hour,
                *min(nodes)[1:],
                last_hour,
                len(nodes),
                len(set(cities)),
                len(cities),
                peak_level,
            )
        )
    return system_rows


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_alert_systems_match_flood_fill_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        collect_rows(alert_systems(spark, data_dir)), systems_by_flood_fill(data_dir)
    )
