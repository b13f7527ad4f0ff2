"""Standalone alerting on a stream of decoded readings in `seq` order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.config import ALERT_RULES, AlertRules
from skyledger.functions.alerts import ALERT_LEVEL_INPUT_COLUMNS
from skyledger.jobs import steps
from skyledger.operators import cooldown
from skyledger.operators.enrich import with_alert_level
from skyledger.runtime import run_concurrently
from skyledger.sources.store import WEATHER_JOB, Store, Transaction
from skyledger.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream


def start_alert_log(
    readings: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    rules: AlertRules = ALERT_RULES,
) -> StreamingQuery:
    """Apply the cooldown in arrival order and append the readings that pass to the alert log."""

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        steps.log_alerts(transaction, batch, rules)

    alerts = cooldown.candidates(with_alert_level(readings, rules)).select(
        "seq", "city", "time_text", *ALERT_LEVEL_INPUT_COLUMNS
    )
    return start_stream(
        alerts, store, "alert_log", apply_batch, trigger, job=WEATHER_JOB
    )


def start_notifier(
    readings: DataFrame,
    store: Store,
    trigger: Trigger = EVERY_30_SECONDS,
    rules: AlertRules = ALERT_RULES,
) -> StreamingQuery:
    """Append readings that pass the notification latch to the alert outbox."""

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: steps.notify(transaction, batch, rules),
            lambda: steps.move_latches(transaction, batch, rules),
        )

    alert_inputs = readings.select("seq", "city", "country", *ALERT_LEVEL_INPUT_COLUMNS)
    return start_stream(alert_inputs, store, "notifier", apply_batch, trigger)
