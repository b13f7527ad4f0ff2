"""Operational incidents: data quality digests, the stale-data digest and job failures.

A digest lists every issue, so it grows with the station network. Each incident is therefore a small header row plus
one row per line. Only `Incidents.whole` and `build_issue_digests` aggregate a digest into a single row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from skyledger.functions.columns import lookup, alias_columns, text
from skyledger.operators.quality import CRITICAL, WARNING
from skyledger.schemas import create_empty_df

FAILURE, STALE = "failure", "stale"

INCIDENT_KEY_SCHEMA = {"kind": "string", "source_id": "bigint"}
INCIDENT_SCHEMA = {**INCIDENT_KEY_SCHEMA, "batch_label": "string", "body": "string"}
INCIDENT_LINE_SCHEMA = {**INCIDENT_KEY_SCHEMA, "line_no": "bigint", "line": "string"}

# Severity labels used in digest headings and lines.
_HEADINGS = {CRITICAL: "critical issues", WARNING: "warnings"}
_LINE_TAGS = {CRITICAL: "[CRITICAL] ", WARNING: "[WARNING] "}


class Incidents(NamedTuple):
    """One `INCIDENT_SCHEMA` header row per incident, plus the `INCIDENT_LINE_SCHEMA` rows that follow its body."""

    heads: DataFrame
    lines: DataFrame

    def union(self, other: Incidents) -> Incidents:
        return Incidents(self.heads.union(other.heads), self.lines.union(other.lines))

    def whole(self) -> DataFrame:
        """Return one row per incident, with its lines appended to `body` and counted in `line_count`."""
        joined_lines = array_join(
            sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
        )
        digests = self.lines.groupBy(*INCIDENT_KEY_SCHEMA).agg(
            *alias_columns(listed=joined_lines, line_count=count("*"))
        )
        body = coalesce(text(col("body"), "\n", col("listed")), col("body"))
        return (
            self.heads.join(digests, list(INCIDENT_KEY_SCHEMA), "left")
            .withColumn("body", body)
            .drop("listed")
        )


def to_incidents(
    df: DataFrame,
    kind: Column,
    source_id: Column,
    body: Column,
    batch_id: Column | None = None,
) -> Incidents:
    """Convert each row to an incident with no lines."""
    batch_id_col = lit(None) if batch_id is None else batch_id
    batch_label = coalesce(
        text("Batch ", batch_id_col.cast("string")), lit("Unknown batch")
    )
    headers = df.select(
        *alias_columns(
            kind=kind,
            source_id=source_id.cast("long"),
            batch_label=batch_label,
            body=body,
        )
    )
    return Incidents(headers, create_empty_df(df.sparkSession, INCIDENT_LINE_SCHEMA))


def build_quality_incidents(issues: DataFrame) -> Incidents:
    """Build one incident per batch and severity that has issues, with a line for each issue."""
    severity = col("severity")
    batch_id = col("batch_id")
    heading = text(
        "Batch ", batch_id.cast("string"), " ", lookup(severity, _HEADINGS), ":\n"
    )
    line = text(lookup(severity, _LINE_TAGS), col("check_name"), ": ", col("message"))
    incidents = to_incidents(
        issues.select(severity, batch_id).distinct(),
        severity,
        batch_id,
        heading,
        batch_id,
    )
    return incidents._replace(
        lines=issues.select(severity, batch_id, "issue_no", line).toDF(
            *INCIDENT_LINE_SCHEMA
        )
    )


def build_issue_digests(issues: DataFrame, readings: DataFrame) -> DataFrame:
    """Build one full digest per batch and severity, and a `passed` row for each batch without issues."""
    digests = (
        build_quality_incidents(issues)
        .whole()
        .select("source_id", "kind", "line_count", "body")
    )
    return (
        readings.select("batch_id")
        .distinct()
        .join(
            digests.toDF("batch_id", "severity", "issue_count", "digest"),
            "batch_id",
            "left",
        )
        .fillna({"severity": "passed", "issue_count": 0})
    )


def build_stale_incident(stale_cities: DataFrame, source_id: int = 0) -> Incidents:
    """Build one incident with a line for each stale city, or no incident if no city is stale."""
    key_cols = lit(STALE), lit(source_id).cast("long")
    incidents = to_incidents(
        stale_cities.limit(1), *key_cols, lit("Stale data detected:")
    )
    return incidents._replace(
        lines=stale_cities.select(*key_cols, "line_no", "label").toDF(
            *INCIDENT_LINE_SCHEMA
        )
    )


def build_failure_incidents(job_failures: DataFrame) -> Incidents:
    """Build one incident per reported job failure."""
    return to_incidents(
        job_failures,
        lit(FAILURE),
        col("failure_id"),
        col("error_text"),
        col("batch_id"),
    )


def build_single_incident(
    spark: SparkSession,
    kind: str,
    source_id: int,
    body: str,
    batch_id: int | None = None,
) -> Incidents:
    """Build an incident from literal values, for a job to report directly."""
    return to_incidents(
        spark.range(1, numPartitions=1),
        lit(kind),
        lit(source_id),
        lit(body),
        lit(batch_id),
    )
