"""Data quality checks on readings grouped by `batch_id`. Checks report issues and never modify or drop readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from skyledger.config import QUALITY_RULES, QualityRules
from skyledger.functions.columns import any_of, alias_columns, sum_of, text
from skyledger.functions.measures import measured, format_shortest
from skyledger.functions.times import parse_time
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.ordered import add_group_row_number
from skyledger.runtime import materialize

CRITICAL, WARNING = "critical", "warning"


def _city_text() -> Column:
    return expr("coalesce(city, 'None')")


def _batch_text() -> Column:
    return expr("CAST(batch_id AS STRING)")


def _to_issues(df: DataFrame, severity: str, *message_parts: Column | str) -> DataFrame:
    return df.withColumns({"severity": lit(severity), "message": text(*message_parts)})


def checked_columns(rules: QualityRules = QUALITY_RULES) -> list[str]:
    """Return the columns that the checks validate."""
    return list(
        dict.fromkeys(("batch_id", "city", "temperature_c", *rules.critical_fields))
    )


def is_implausible(rules: QualityRules = QUALITY_RULES) -> Column:
    """Return whether the temperature is outside the plausible range, or null if it is null or NaN."""
    return ~measured("temperature_c").between(rules.temp_min, rules.temp_max)


def issue_count_aggs(rules: QualityRules = QUALITY_RULES) -> list[Column]:
    """Return aggregate expressions that count the issues from the null and temperature range checks."""
    null_count = sum_of(isnull(name).cast("int") for name in rules.critical_fields)
    return alias_columns(
        null_issues=F.sum(null_count), range_issues=count_if(is_implausible(rules))
    )


def check_record_count(readings: DataFrame, expected: int) -> DataFrame:
    """Return a critical issue for each batch with fewer rows than `expected`. The count includes duplicates."""
    batch_counts = readings.groupBy("batch_id").agg(count("*").alias("received"))
    incomplete_batches = batch_counts.filter(col("received") < expected).withColumn(
        "expected", lit(expected).cast("long")
    )
    received = col("received").cast("string")
    return _to_issues(
        incomplete_batches,
        CRITICAL,
        "Batch ",
        _batch_text(),
        ": Only ",
        received,
        f"/{expected} cities received",
    )


def check_null_fields(
    readings: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Return a warning for each critical field that is null in a reading."""
    null_fields = array_compact(
        array(*(when(isnull(name), name) for name in rules.critical_fields))
    )
    violations = readings.filter(any_of(map(isnull, rules.critical_fields))).select(
        "seq", explode(null_fields).alias("field_name"), "batch_id", "city"
    )
    return _to_issues(
        violations,
        WARNING,
        "NULL ",
        col("field_name"),
        " for ",
        _city_text(),
        " in batch ",
        _batch_text(),
    )


def check_duplicate_cities(readings: DataFrame) -> DataFrame:
    """Return a warning for each reading after a city's first in a batch.

    First readings are excluded by an anti-join on the unique `seq`, so a high-volume city can't skew the join.
    """
    first_seqs = (
        readings.groupBy("batch_id", "city")
        .agg(F.min("seq").alias("seq"))
        .select("seq")
    )
    duplicates = readings.select("seq", "batch_id", "city").join(
        first_seqs, "seq", "left_anti"
    )
    return _to_issues(
        duplicates,
        WARNING,
        "Duplicate city ",
        _city_text(),
        " in batch ",
        _batch_text(),
    )


def check_temperature_range(
    readings: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Return a warning for each temperature outside the plausible range."""
    outliers = readings.filter(is_implausible(rules)).select(
        "seq", "batch_id", "city", "temperature_c"
    )
    value = format_shortest(col("temperature_c"))
    expected = f"°C (expected {rules.temp_min:g}–{rules.temp_max:g}°C)"
    return _to_issues(
        outliers, WARNING, _city_text(), " has anomalous temperature: ", value, expected
    )


def run_checks(
    readings: DataFrame, expected: int, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Run all four checks and return their issues, numbered within each batch by check, reading and field."""
    issues_by_check = {
        "Record Count": check_record_count(readings, expected),
        "Null Fields": check_null_fields(readings, rules),
        "Duplicates": check_duplicate_cities(readings),
        "Temperature Anomaly": check_temperature_range(readings, rules),
    }
    tagged_issues = [
        issues.withColumns({"check_no": lit(check_no), "check_name": lit(check_name)})
        for check_no, (check_name, issues) in enumerate(issues_by_check.items())
    ]
    all_issues = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_issues,
    )
    field_no = array_position(
        lit(list(rules.critical_fields)), col("field_name")
    ).alias("field_no")
    output_cols = ["check_name", "severity", "seq", "message"]
    issues = materialize(
        all_issues.select("batch_id", "check_no", field_no, *output_cols)
    )
    numbered_issues = add_group_row_number(
        issues, ["batch_id"], ["check_no", "seq", "field_no"], "issue_no"
    )
    return numbered_issues.select("batch_id", "issue_no", *output_cols)


def build_scorecard(
    readings: DataFrame, stations: DataFrame, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Compute coverage and issue counts for every city that appears in `stations` or `readings`."""
    per_batch = (
        filter_with_city(readings)
        .groupBy("city", "batch_id")
        .agg(
            *alias_columns(
                readings=count("*"), unreadable_times=count_if(parse_time().isNull())
            ),
            *issue_count_aggs(rules),
        )
    )
    listed_cities = stations.select("city", lit(True).alias("listed"))
    count_cols = ("readings", "null_issues", "range_issues", "unreadable_times")
    per_city = (
        per_batch.unionByName(listed_cities, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            *alias_columns(
                is_listed=count("listed") > 0, batches_seen=count("batch_id")
            ),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
        )
    )
    batch_count = readings.select(count_distinct("batch_id")).scalar()
    return per_city.select(
        "city",
        "is_listed",
        "readings",
        "batches_seen",
        try_divide("batches_seen", batch_count).alias("coverage"),
        (col("readings") - col("batches_seen")).alias("duplicate_issues"),
        *count_cols[1:],
    )
