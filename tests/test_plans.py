"""Test the physical plan properties needed to scale to large datasets."""

from __future__ import annotations

import re

import pytest

from skyledger.operators import history
from skyledger.operators.enrich import enrich
from skyledger.plans import alerting, analytics, data_quality, enrichment, serving
from skyledger.plans.inputs import AS_OF, read_observations, load_station_registry
from skyledger.runtime import scratch_folder
from tests.builders import assign_seq, write_landed_tables, make_reading
from tests.compare import assert_matches_sql, get_physical_plan


def test_enrichment_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(
        enrich(
            read_observations(spark, tiny_dir), load_station_registry(spark, tiny_dir)
        )
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Python", plan)


def test_scan_prunes_unused_columns(spark, tiny_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(enrichment.describe_weather_codes(spark, tiny_dir)),
    )
    assert read_schema == "seq:bigint,weather_code:int"


def test_filter_recent_pushes_down_predicates_and_parses_timestamps_once(
    spark, tiny_dir
):
    plan = get_physical_plan(
        history.filter_recent(
            read_observations(spark, tiny_dir), AS_OF, cities=["A", "B"]
        )
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "In(city, [A,B])" in pushed_filters
        and "GreaterThanOrEqual(time_text,2024-10-30)" in pushed_filters
    )
    assert plan.count("RLIKE") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        analytics.extreme_cities_by_country(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        alerting.threshold_backtest,
        analytics.kpi_timeline,
        data_quality.missing_stations,
        serving.view_history_filter,
    ],
)
def test_all_pairs_queries_use_only_equi_joins(spark, tiny_dir, query):
    assert not re.search(
        "NestedLoopJoin|CartesianProduct", get_physical_plan(query(spark, tiny_dir))
    )


def test_scratch_folder_is_under_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    )
    assert scratch_folder(spark, "step").startswith("hdfs:///shared/skyledger-")


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "step")


@pytest.mark.parametrize("size", [500, 1000])
def test_backtest_sort_partitions_scale_with_row_count(
    spark, tmp_path, task_rows, size
):
    readings = [
        make_reading(f"City {i // 4}", temperature_c=30.0 + i % 7) for i in range(size)
    ]
    thresholds = [{"set_id": 1, "alert_level": "warning", "temp_high": 32.0}]
    data_dir = write_landed_tables(
        tmp_path, observations=assign_seq(readings), threshold_sets=thresholds
    )
    result_df = alerting.threshold_backtest(spark, data_dir)
    assert re.findall(
        r"hashpartitioning\(city#\d+, (\d+)\)", get_physical_plan(result_df)
    ) == [str(size // task_rows)]
    assert_matches_sql(result_df, alerting.THRESHOLD_BACKTEST_SQL, data_dir)


@pytest.mark.parametrize("busy_readings", [0, 400])
def test_extra_threshold_sets_do_not_widen_sort_input(
    spark, tmp_path, as_if_huge, task_rows, busy_readings
):
    cities = ["Busy"] * busy_readings + [f"City {i // 8}" for i in range(2000)]
    readings = [
        make_reading(city, temperature_c=30.0 + i * 7 % 19)
        for i, city in enumerate(cities)
    ]
    thresholds = [
        {"set_id": set_id, "alert_level": level, "temp_high": base_threshold + set_id}
        for set_id in range(8)
        for level, base_threshold in (
            ("advisory", 31.0),
            ("warning", 34.0),
            ("severe", 39.0),
        )
    ]
    data_dir = write_landed_tables(
        tmp_path, observations=assign_seq(readings), threshold_sets=thresholds
    )
    result_df = alerting.threshold_backtest(spark, data_dir)
    (num_columns,) = re.findall(
        r"\) Sort\nInput \[(\d+)\]: .*\bseq#", get_physical_plan(result_df)
    )
    assert int(num_columns) <= 5
    assert_matches_sql(result_df, alerting.THRESHOLD_BACKTEST_SQL, data_dir)


def test_aqe_does_not_coalesce_backtest_sort_partitions(merging_session, tmp_path):
    readings = [
        make_reading(f"City {i // 4}", temperature_c=30.0 + i % 7) for i in range(1000)
    ]
    thresholds = [{"set_id": 1, "alert_level": "warning", "temp_high": 32.0}]
    data_dir = write_landed_tables(
        tmp_path, observations=assign_seq(readings), threshold_sets=thresholds
    )
    result_df = alerting.threshold_backtest(merging_session, data_dir)
    result_df.collect()
    final_plan, _ = get_physical_plan(result_df).split("== Initial Plan ==")
    assert re.findall(r"\bSort \(\d+\)\W+(\w+)", final_plan) == ["ShuffleQueryStage"]
    assert_matches_sql(result_df, alerting.THRESHOLD_BACKTEST_SQL, data_dir)
