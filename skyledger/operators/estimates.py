"""Approximate percentiles and distinct counts using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from skyledger.config import MAX_LAG
from skyledger.functions.alerts import ALERTING_MEASURES, is_alerting
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    filter_valid_event_time,
)
from skyledger.operators.enrich import filter_with_city

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _approx_percentiles(value: Column, quantiles: Mapping[str, float]) -> Column:
    """Return an aggregate expression for a struct of named quantiles, all computed from one sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return struct(
        *(estimates[index].alias(name) for index, name in enumerate(quantiles))
    )


def measure_percentiles(readings: DataFrame) -> DataFrame:
    """Return the value count and the 5th, 50th, 95th and 99th percentiles per country and alerting measure."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

    def summarize(value: Column) -> Column:
        return struct(
            *alias_columns(
                value_count=count(value), at=_approx_percentiles(value, quantiles)
            )
        )

    summaries = readings.groupBy("country").agg(
        *(summarize(measured(name)).alias(name) for name in ALERTING_MEASURES)
    )
    return (
        summaries.unpivot("country", list(ALERTING_MEASURES), "measure", "summary")
        .select("country", "measure", "summary.value_count", "summary.at.*")
        .filter("value_count > 0")
    )


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Summarize the fetch-to-topic latency of decoded messages per arrival hour."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    delay_seconds = micros_between(col("event_time"), col("arrived_at")) / to_micros(
        SECOND
    )
    return (
        filter_valid_event_time(messages)
        .groupBy(floor_time(col("arrived_at"), HOUR).alias("hour_start"))
        .agg(
            *alias_columns(
                messages=count("*"),
                over_ten_minutes=count_if(delay_seconds > MAX_LAG.total_seconds()),
                at=_approx_percentiles(delay_seconds, quantiles),
            )
        )
        .select("hour_start", "messages", "over_ten_minutes", "at.*")
    )


def count_reporting_cities(classified: DataFrame) -> DataFrame:
    """Estimate distinct reporting and alerting cities per UTC hour and day. Daily counts merge the hourly sketches."""
    # Hash the city because the sketch ignores empty strings, which are valid city names.
    city_hash = xxhash64("city")
    sketch_inputs = {
        "reporting_cities": city_hash,
        "alerting_cities": when(is_alerting(), city_hash),
    }
    hourly_sketches = (
        filter_valid_event_time(filter_with_city(classified))
        .groupBy(floor_time(col("event_time"), HOUR).alias("hour"))
        .agg(
            count("*").alias("readings"),
            *(
                hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    periods = hourly_sketches.withColumn("day", floor_time(col("hour"), DAY)).unpivot(
        ["readings", *sketch_inputs], ["hour", "day"], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("readings").alias("readings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
