"""Backfill a store from a backlog of decoded readings in a single batch run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.config import (
    ALERT_RULES,
    QUALITY_RULES,
    RETENTION,
    AlertRules,
    QualityRules,
)
from skyledger.jobs import steps
from skyledger.operators.current import latest_per_city
from skyledger.operators.enrich import (
    enrich,
    enrich_current,
    with_local_time,
    filter_with_city,
    reject_missing_city,
)
from skyledger.operators.history import drop_expired
from skyledger.operators.quality import checked_columns, run_checks
from skyledger.operators.stations import Register
from skyledger.runtime import run_concurrently
from skyledger.sources.store import Store, Transaction
from skyledger.sources.tables import (
    ALERTS,
    APPLIED_READINGS,
    CURRENT,
    HISTORY,
    QUALITY_ISSUES,
    REJECTED_READINGS,
    WEATHER_TABLES,
)


def adopt(
    store: Store,
    current_df: DataFrame,
    alerts_df: DataFrame,
    registry: Register,
    rules: AlertRules = ALERT_RULES,
) -> None:
    """Bootstrap a store from another system's current readings and alert log. Repeat calls are no-ops.

    Raises `ValueError` if the store has already ingested readings, since the import would overwrite them.
    """
    with store.transaction() as transaction:
        if not transaction.advance("adopted", 1):
            return
        if store.folders(CURRENT) or store.folders(ALERTS):
            raise ValueError(
                f"{store.root.location} has weather tables of its own, so it can't adopt others"
            )
        run_concurrently(
            store.spark,
            lambda: transaction.replace(
                CURRENT, enrich_current(current_df, registry, rules)
            ),
            lambda: transaction.append(
                ALERTS, with_local_time(alerts_df, registry, spread_by=["alert_id"])
            ),
        )


def run_backfill(
    store: Store,
    backlog_df: DataFrame,
    registry: Register,
    now: datetime,
    retention: timedelta = RETENTION,
    rules: AlertRules = ALERT_RULES,
    quality_rules: QualityRules = QUALITY_RULES,
) -> None:
    """Validate and enrich the backlog, upsert current conditions, append history and alerts, and expire old rows.

    All writes commit atomically, so a failed run changes nothing. The store tracks which readings have been applied
    and skips them, even if they have since been updated or deleted. Rows already past retention are never written.
    Backfills do not send notifications.
    """
    cutoff = now - retention
    store.create(*WEATHER_TABLES)
    with store.transaction() as transaction:
        new_df = store.unseen(APPLIED_READINGS, backlog_df)
        run_concurrently(
            store.spark,
            lambda: transaction.append(
                APPLIED_READINGS, new_df.select("seq", *checked_columns(quality_rules))
            ),
            lambda: transaction.append(REJECTED_READINGS, reject_missing_city(new_df)),
            lambda: _revalidate_batches(
                transaction, new_df, registry.count, quality_rules
            ),
            lambda: steps.upsert_current(
                transaction, enrich_current(latest_per_city(new_df), registry, rules)
            ),
            lambda: transaction.append(
                HISTORY,
                enrich(drop_expired(filter_with_city(new_df), cutoff), registry, rules),
            ),
            lambda: steps.log_alerts(transaction, new_df, rules, registry, cutoff),
            lambda: steps.expire(transaction, cutoff),
        )


def _revalidate_batches(
    transaction: Transaction,
    new_df: DataFrame,
    expected_count: int,
    rules: QualityRules,
) -> None:
    """Recompute quality issues for batches with new readings. Each is validated in full, even if it arrived in parts."""
    store = transaction.store
    columns = ["seq", *checked_columns(rules)]
    affected_partitions = store.partitions_holding(APPLIED_READINGS, new_df)
    full_batches_df = (
        store.read(APPLIED_READINGS, affected_partitions)
        .select(columns)
        .union(new_df.select(columns))
    )
    issues_df = run_checks(full_batches_df, expected_count, rules)
    transaction.replace(
        QUALITY_ISSUES, issues_df, store.partitions_holding(QUALITY_ISSUES, new_df)
    )
