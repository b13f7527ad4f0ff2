"""Historical alert analysis: durations, the notification funnel and threshold backtesting."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from skyledger.config import (
    ADVISORY,
    ALERT_RULES,
    LEVELS,
    MAX_LAG,
    SEVERE,
    WARNING,
    AlertRules,
    Thresholds,
)
from skyledger.functions.alerts import (
    alert_rank,
    is_alerting,
    rank_to_level,
    level_rank,
)
from skyledger.functions.columns import alias_columns, sum_of
from skyledger.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    parse_time,
    filter_valid_event_time,
)
from skyledger.operators import cooldown, latch
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.ordered import Nearest, OrderedGroups, Span
from skyledger.operators.skew import KeySizeStats

# Each rule set adds columns to the window, so large backtests are split into several passes.
_RULE_SETS_PER_PASS = 8
_RANK_BITS = (len(LEVELS) - 1).bit_length()


def find_alert_episodes(classified: DataFrame) -> DataFrame:
    """Return each city's runs of consecutive non-normal readings in `seq` order, with their span and peak level."""
    alerting = is_alerting()
    readings = filter_with_city(classified).select(
        "city",
        "seq",
        "alert_level",
        when(alerting, col("time_text")).alias("time_text"),
    )
    # Key each run by the preceding normal reading. The normal reading that ends the run gets the same key.
    runs = OrderedGroups.plan(readings, ["city"], ["seq"]).running(
        readings,
        after_normal=Nearest(when(~alerting, col("seq")), Span.BEFORE),
        follows_alert=Nearest(alerting, Span.BEFORE),
    )
    return (
        runs.filter(alerting | col("follows_alert"))
        .withColumn("event_time", parse_time())
        .groupBy("city", "after_normal")
        .agg(
            *alias_columns(
                first_seq=F.min("seq"),
                last_seq=F.max(when(alerting, col("seq"))),
                readings=count_if(alerting),
                peak_level=rank_to_level(F.max(level_rank())),
                started_at=F.min("event_time"),
                ended_at=F.max("event_time"),
                is_open=bool_and(alerting),
            )
        )
        .filter("readings > 0")
        .drop("after_normal")
    )


def time_in_level(
    classified: DataFrame, max_duration: timedelta = MAX_LAG
) -> DataFrame:
    """Sum the minutes per city and level. A reading's level lasts until the next reading, up to `max_duration`."""
    readings = filter_with_city(classified)
    valid_readings = filter_valid_event_time(readings).select(
        "city", "seq", "event_time", "alert_level"
    )
    groups = OrderedGroups.plan(
        valid_readings,
        ["city"],
        ["event_time", "seq"],
        KeySizeStats.measure(readings, ["city"]),
    )
    with_next_time = groups.running(
        valid_readings, next_time=Nearest(col("event_time"), Span.AFTER)
    )
    duration_micros = least(
        micros_between(col("event_time"), col("next_time")),
        lit(to_micros(max_duration)),
    )
    return with_next_time.groupBy("city", "alert_level").agg(
        *alias_columns(
            readings=count("*"), minutes=F.sum(duration_micros) / to_micros(MINUTE)
        )
    )


def funnel(classified: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """Count the candidate, logged and notified alerts and the distinct alerting cities per country and level."""
    readings = classified.select("seq", "city", "country", "time_text", "alert_level")
    stages = {
        "candidates": cooldown.candidates(readings),
        "logged": cooldown.log_by_time(readings, rules.cooldown),
        "notified": latch.notifications(readings.drop("time_text")),
    }
    keys = ["country", "alert_level"]
    tagged = reduce(
        DataFrame.union,
        (
            df.select(*keys, "city", lit(stage).alias("stage"))
            for stage, df in stages.items()
        ),
    )
    counts = {stage: count_if(col("stage") == stage) for stage in stages}
    return (
        tagged.groupBy(*keys, "city")
        .agg(*alias_columns(**counts))
        .groupBy(*keys)
        .agg(
            count("*").alias("cities"), *(F.sum(stage).alias(stage) for stage in stages)
        )
        .select(*keys, "candidates", "cities", "logged", "notified")
    )


def read_rule_sets(
    threshold_sets: DataFrame, max_rows: int = 10_000
) -> dict[int, AlertRules]:
    """Parse a configuration table, one row per set and tier, into rules. A tier without a row never matches.

    The table is collected to the driver, so this raises `ValueError` if it has more than `max_rows` rows.
    """
    if threshold_sets.count() > max_rows:
        raise ValueError(
            f"Threshold sets are configuration; pass at most {max_rows} rows at a time"
        )
    empty_rules = AlertRules(
        severe=Thresholds(), warning=Thresholds(), advisory=Thresholds()
    )
    rule_sets: dict[int, AlertRules] = {}
    for row in threshold_sets.collect():
        rules = rule_sets.setdefault(row.set_id, empty_rules)
        if row.alert_level in (SEVERE, WARNING, ADVISORY):
            raw_thresholds = (
                row.temp_high,
                row.temp_low,
                row.wind_speed,
                row.precipitation,
            )
            thresholds = [
                None if value is None or math.isnan(value) else value
                for value in raw_thresholds
            ]
            codes = tuple(code for code in row.weather_codes or () if code is not None)
            rule_sets[row.set_id] = replace(
                rules, **{row.alert_level: Thresholds(*thresholds, codes)}
            )
    return rule_sets


def backtest(classified: DataFrame, rule_sets: Mapping[int, AlertRules]) -> DataFrame:
    """Count the readings, cities, changes from `alert_level` and notifications per rule set and level."""
    readings = filter_with_city(classified)
    if not rule_sets:
        return _backtest_pass(readings.filter("false"), {0: ALERT_RULES})
    chunks = batched(sorted(rule_sets.items()), _RULE_SETS_PER_PASS)
    return reduce(
        DataFrame.union, (_backtest_pass(readings, dict(chunk)) for chunk in chunks)
    )


def _backtest_pass(
    readings: DataFrame, rule_sets: Mapping[int, AlertRules]
) -> DataFrame:
    """Backtest several rule sets with a single shuffle and sort, bit-packing their ranks into one integer."""
    rank_columns = {set_id: f"rank_{index}" for index, set_id in enumerate(rule_sets)}
    shifts = {set_id: index * _RANK_BITS for index, set_id in enumerate(rule_sets)}
    packed_ranks = sum_of(
        shiftleft(alert_rank(rule_sets[set_id]), shift)
        for set_id, shift in shifts.items()
    )
    rank_exprs = {
        rank_columns[set_id]: shiftright("ranks", shift) % (1 << _RANK_BITS)
        for set_id, shift in shifts.items()
    }
    ranked = readings.select(
        "city", "seq", *alias_columns(usual_rank=level_rank(), ranks=packed_ranks)
    )
    stack_args = ", ".join(
        f"{set_id}L, {column}, {column}_notifies"
        for set_id, column in rank_columns.items()
    )
    conditions = {
        "raised": "rank > usual_rank",
        "lowered": "rank < usual_rank",
        "notifications": "notifies",
    }
    per_city = (
        latch.flag_notifications(ranked, list(rank_exprs), rank_exprs.get)
        .withColumns(rank_exprs)
        .selectExpr(
            "city",
            "usual_rank",
            f"stack({len(rank_columns)}, {stack_args}) AS (set_id, rank, notifies)",
        )
        .groupBy("set_id", "rank", "city")
        .agg(
            count("*").alias("readings"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return per_city.groupBy(
        "set_id", rank_to_level(col("rank")).alias("alert_level")
    ).agg(
        *alias_columns(readings=F.sum("readings"), cities=count("*")),
        *(F.sum(name).alias(name) for name in conditions),
    )
