"""Test that skew-handling operators split hot keys and match native Spark results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, last, lit, row_number

from skyledger.operators.ordered import (
    Max,
    Nearest,
    OrderedGroups,
    Span,
    Sum,
    add_global_row_number,
)
from skyledger.operators.skew import lookup_join
from tests.builders import minutes_from_now, collect_column, make_df
from tests.compare import (
    assert_same_rows,
    max_rows_per_task,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with two hot keys (one null). Half the rows share a timestamp, and a few are a year older."""
    rng = random.Random(1)
    rows = [
        {
            "seq": seq,
            "key": rng.choice(["hot", None, f"cold {rng.randrange(100)}"]),
            "time": minutes_from_now(
                rng.choice([0, rng.random()]) if seq % 50 else -500_000
            ),
            "value": rng.choice([None, None, None, rng.randrange(-9, 9)]),
        }
        for seq in range(900)
    ]
    return make_df(
        spark,
        {"seq": "bigint", "key": "string", "time": "timestamp", "value": "bigint"},
        rows,
    )


def test_running_aggregates_match_native_window_functions(skewed, any_size):
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = {
        Span.BEFORE: (start, -1),
        Span.UP_TO: (start, 0),
        Span.AFTER: (1, end),
        Span.WHOLE: (start, end),
    }
    value = col("value")
    aggregates = {}
    expected_columns = {}
    for frame, bounds in frames.items():
        window = Window.partitionBy("key").orderBy("time", "seq").rowsBetween(*bounds)
        nearest_fn = first if frame is Span.AFTER else last
        for aggregate_cls, expected in (
            (Sum, coalesce(F.sum(value).over(window), lit(0))),
            (Max, F.max(value).over(window)),
            (Nearest, nearest_fn(value, ignorenulls=True).over(window)),
        ):
            name = f"{aggregate_cls.__name__}_{frame.name}"
            aggregates[name], expected_columns[name] = (
                aggregate_cls(value, frame),
                expected,
            )
    result_df = OrderedGroups.plan(skewed, ["key"], ["time", "seq"]).running(
        skewed, **aggregates
    )
    assert_same_rows(
        collect_rows(result_df), collect_rows(skewed.withColumns(expected_columns))
    )


def test_hot_keys_are_split_evenly_despite_ties_and_outliers(skewed, as_if_huge):
    sliced_df = OrderedGroups.plan(skewed, ["key"], ["time", "seq"]).sliced(skewed)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] <= 30
    )


@pytest.mark.parametrize("one_task", ["true", "false"])
def test_global_row_number_follows_code_point_order(spark, one_task):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_task)
    names = [
        f"{prefix}{i}"
        for prefix in ("", " ", "a", "Z", '"', "é", "～", "🌪")
        for i in range(12)
    ]
    cities_df = make_df(session, {"city": "string"}, [{"city": name} for name in names])
    assert collect_column(
        add_global_row_number(cities_df, ["city"], "number"), "city", "number"
    ) == sorted(names)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    keys = ["hot", "hot", None, "cold 1", "unused"]
    lookup_df = make_df(
        spark,
        {"key": "string", "tag": "int"},
        [{"key": key, "tag": tag} for tag, key in enumerate(keys)],
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("key", ["id % 2000", "IF(id % 3 = 0, 0, id % 2000)"])
def test_windows_and_joins_limit_rows_per_task(spark, as_if_huge, task_rows, key):
    df = spark.range(6000).selectExpr("id AS seq", f"{key} AS key")
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS tag")
    numbered_df = OrderedGroups.plan(df, ["key"], ["seq"]).running(
        df, place=Sum(lit(1), Span.UP_TO)
    )
    for result_df, expected_df in (
        (
            numbered_df,
            df.withColumn(
                "place", row_number().over(Window.partitionBy("key").orderBy("seq"))
            ),
        ),
        (
            lookup_join(df, lookup_df, ["key"], "left"),
            df.join(lookup_df, "key", "left"),
        ),
    ):
        assert max_rows_per_task(result_df) <= 3 * task_rows
        assert_same_rows(collect_rows(result_df), collect_rows(expected_df))
