"""Validate models using closed-form solutions, held-out accuracy and injected faults."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from skyledger.functions.times import DAY, timestamp_literal, parse_time
from skyledger.models import apparent, clusters, faults, forecast, onset
from skyledger.operators.stations import Register
from skyledger.plans import analytics
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import read_observations
from skyledger.schemas import LANDED_TABLE_SCHEMAS
from tests.builders import (
    NOW,
    minutes_from_now,
    collect_column,
    make_df,
    make_observations,
    make_reading,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    max_rows_per_task,
    collect_rows,
    run_sql,
)

HOURLY_SQL = f"""(
    SELECT city, date_trunc('hour', event_time) AS hour_start, median(t) AS y,
        bool_or(alert_level IN ('warning', 'severe')) AS did_alert
    FROM {sql.TIMED_READINGS} GROUP BY ALL)"""
LAST_DAY_PAIRS_SQL = f"""
    FROM {HOURLY_SQL} here JOIN {HOURLY_SQL} earlier
        ON earlier.city = here.city AND earlier.hour_start = here.hour_start - INTERVAL 1 HOUR
    WHERE here.hour_start::DATE = DATE '2024-10-31'"""


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_sensor_biases_match_closed_form_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns, rows = run_sql(
        f"""SELECT city, (floor(latitude) * 1000 + floor(longitude))::INT AS cell, hour_start, y
            FROM {HOURLY_SQL} JOIN stations USING (city) WHERE y IS NOT NULL AND {sql.HAS_VALID_COORDINATES}""",
        data_dir,
    )
    expected = {}
    for _, cell_pdf in pd.DataFrame(rows, columns=columns).groupby("cell"):
        city_dummies = pd.get_dummies(cell_pdf.city, dtype=float)
        hour_dummies = pd.get_dummies(cell_pdf.hour_start, dtype=float)
        design_matrix = np.hstack([city_dummies, hour_dummies])
        penalty = np.diag([1.0] * city_dummies.shape[1] + [0.0] * hour_dummies.shape[1])
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty, design_matrix.T @ cell_pdf.y
        )
        for city, bias in zip(city_dummies, coefficients):
            expected[city] = [
                city_dummies[city].sum(),
                city_dummies.shape[1],
                pytest.approx(bias, abs=0.005),
            ]
    assert {
        city: stats
        for city, *stats in collect_rows(
            analytics.sensor_bias_estimation(spark, data_dir)
        )
    } == expected


def test_climate_clusters_are_compact_and_independent_of_partitioning(spark, small_dir):
    cities_pdf = (
        analytics.climate_clusters(spark, small_dir).toPandas().sort_values("city")
    )
    features = cities_pdf.filter(like="mean_")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(cities_pdf.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == cities_pdf.cluster_no).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(cities_pdf)), cities_pdf.cluster_no].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )
    reclustered_df = clusters.cluster_cities_by_climate(
        read_observations(spark, small_dir).repartition(7)
    )
    assert collect_column(reclustered_df, "cluster_no", "city") == list(
        cities_pdf.cluster_no
    )


def test_clustering_handles_few_cities_with_constant_features(spark):
    readings = [
        make_reading("A"),
        make_reading("B"),
        make_reading("C", level="severe"),
        make_reading("Partial", humidity_pct=None),
    ]
    cluster_a, cluster_b, cluster_c = collect_column(
        clusters.cluster_cities_by_climate(make_observations(spark, readings)),
        "cluster_no",
        "city",
    )
    assert cluster_a == cluster_b != cluster_c


def test_forecast_outperforms_persistence_baseline(spark, small_dir):
    forecast_pdf = analytics.temperature_forecast(spark, small_dir).toPandas()
    assert len(forecast_pdf) >= 1000
    mae = (
        forecast_pdf[["predicted_c", "previous_c"]]
        .sub(forecast_pdf.actual_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_c <= 0.5 * mae.previous_c


def test_forecast_covers_expected_hours_on_edge_case_data(spark, odd_dir, any_size):
    result_df = analytics.temperature_forecast(spark, odd_dir)
    expected_sql = f"""SELECT here.city, here.hour_start, earlier.y AS previous_c, here.y AS actual_c
        {LAST_DAY_PAIRS_SQL} AND earlier.y + here.y IS NOT NULL"""
    assert_matches_sql(result_df.drop("predicted_c"), expected_sql, odd_dir)
    assert all(map(math.isfinite, collect_column(result_df, "predicted_c", "city")))


def test_onset_risk_meets_auc_threshold(spark, small_dir):
    result_df = analytics.alert_onset_risk(spark, small_dir)
    expected_sql = f"SELECT here.city, here.hour_start, here.did_alert {LAST_DAY_PAIRS_SQL} AND NOT earlier.did_alert"
    assert_matches_sql(result_df.drop("risk"), expected_sql, small_dir)
    scored_pdf = result_df.toPandas()
    num_positives = scored_pdf.did_alert.sum()
    num_negatives = (~scored_pdf.did_alert).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.did_alert].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert scored_pdf.risk.between(0, 1).all() and roc_auc >= 0.75


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(forecast.forecast_temperature, "predicted_c"), (onset.onset_risk, "risk")],
)
def test_predictions_have_no_leakage_from_current_or_future_hours(
    spark, tiny_dir, model, prediction
):
    noon = timestamp_literal(minutes_from_now(-720))
    readings_df = read_observations(spark, tiny_dir)
    perturbed_df = readings_df.withColumns(
        {
            name: when(parse_time() >= noon, col(name) + 30).otherwise(col(name))
            for name in (
                "temperature_c",
                "wind_speed_kmh",
                "precipitation_mm",
                "pressure_hpa",
                "longitude",
            )
        }
    )
    baseline_predictions, perturbed_predictions = (
        collect_rows(
            model(df, NOW - DAY)
            .filter(col("hour_start") <= noon)
            .select("city", "hour_start", prediction)
        )
        for df in (readings_df, perturbed_df)
    )
    assert baseline_predictions
    assert_same_rows(perturbed_predictions, baseline_predictions)


def test_imputation_outperforms_air_temperature_baseline_on_held_out_rows(
    spark, small_dir
):
    result_df = analytics.impute_apparent_temperature(spark, small_dir)
    held_out_pdf = (
        result_df.join(read_observations(spark, small_dir), "seq")
        .filter("row_role = 'test'")
        .toPandas()
    )
    mae = (
        held_out_pdf[["estimated_c", "temperature_c"]]
        .sub(held_out_pdf.actual_c, axis=0)
        .abs()
        .mean()
    )
    assert len(held_out_pdf) >= 1000 and mae.estimated_c <= 0.2 * mae.temperature_c


def test_imputation_splits_edge_case_data_and_fits_on_training_rows_only(
    spark, odd_dir
):
    result_df = analytics.impute_apparent_temperature(spark, odd_dir)
    label_sql = sql.number("apparent_temperature_c")
    expected_sql = f"""SELECT seq, CASE WHEN {label_sql} IS NULL THEN 'fill' WHEN event_time < '2024-10-31' THEN 'train'
            ELSE 'test' END AS row_role, {label_sql} AS actual_c
        FROM {sql.with_assessment()} WHERE t BETWEEN -10 AND 55 AND NOT isnan(humidity_pct + w)"""
    assert_matches_sql(result_df.drop("estimated_c"), expected_sql, odd_dir)
    is_training_row = parse_time() < timestamp_literal(NOW - DAY)
    masked_df = read_observations(spark, odd_dir).withColumn(
        "apparent_temperature_c",
        when(is_training_row, col("apparent_temperature_c")).otherwise(99.0),
    )
    estimates = collect_column(
        apparent.impute_apparent(masked_df, NOW - DAY), "estimated_c"
    )
    assert estimates == pytest.approx(collect_column(result_df, "estimated_c"))


def test_isolated_spike_is_fault_and_correlated_spike_is_extreme_weather(spark):
    cities = ["A", "B", "C", "D"]
    registry = Register.of(
        make_df(
            spark,
            LANDED_TABLE_SCHEMAS["stations"],
            [make_reading(city) for city in cities],
        )
    )
    cases = {
        "lone spike": (make_reading("A", -601, temperature_c=47.0), "fault", "normal"),
        "spike in a gale": (
            make_reading("B", -901, temperature_c=-40.0, wind_speed_kmh=80.0),
            "fault",
            "warning",
        ),
        "alone in its hour": (
            make_reading("C", 30, temperature_c=50.0),
            "fault",
            "normal",
        ),
        "spike at no time": (
            make_reading("D", time_text="junk", temperature_c=52.0),
            "fault",
            "normal",
        ),
        "impossible": (make_reading("Unknown", temperature_c=-99.9), "fault", "normal"),
        "no temperature": (make_reading("A", temperature_c=None), "unscored", "normal"),
        "desert noon": (
            make_reading("Desert", -100, temperature_c=46.5),
            "extreme",
            "severe",
        ),
        **{
            f"heat burst {city}": (
                make_reading(city, -301, temperature_c=46.0),
                "extreme",
                "severe",
            )
            for city in "ABC"
        },
    }
    baseline_readings = [
        make_reading(
            city,
            minute,
            temperature_c=(44 if city == "Desert" else 25) + 3 * math.sin(minute / 229),
        )
        for city in [*cities, "Desert"]
        for minute in range(-1440, 0, 15)
    ]
    scored_df = faults.score_faults(
        make_observations(
            spark, [case[0] for case in cases.values()] + baseline_readings
        ),
        registry,
    )
    outcomes = collect_rows(
        scored_df.orderBy("seq").select("verdict", "screened_level")
    )
    assert dict(zip(cases, outcomes)) == {
        name: case[1:] for name, case in cases.items()
    }
    assert Counter(verdict for verdict, _ in outcomes[len(cases) :]) == {
        "usual": 4 * 96,
        "extreme": 96,
    }


def test_station_baseline_estimation_limits_rows_per_task(spark, task_rows):
    readings = [
        make_reading(f"City {i}", 60 * hour) for i in range(400) for hour in range(3)
    ]
    baselines_df = faults._expectations(make_observations(spark, readings))
    assert max_rows_per_task(baselines_df) <= 3 * task_rows
    assert collect_rows(baselines_df.select("usual_c", "hour_c")) == [
        (20.0, 20.0)
    ] * len(readings)
