"""Scheduled reports on the current table: the freshness monitor and the daily summary."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.config import MAX_LAG
from skyledger.functions.times import as_utc
from skyledger.jobs.incident_log import raise_incidents
from skyledger.operators import incidents, panels
from skyledger.operators.current import find_stale_cities
from skyledger.operators.quality import CRITICAL
from skyledger.sources.store import Store, only_partitions
from skyledger.sources.tables import CURRENT, SUMMARY_OUTBOX

log = logging.getLogger(__name__)

_NO_DATA_MESSAGE = f"No data in {CURRENT.name} table"


def monitor_freshness(
    store: Store, now: datetime, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Return the cities whose current reading is older than `max_lag`, and raise one incident that lists them.

    An empty current table raises a critical incident instead. The incident's `source_id` is `now` in
    epoch seconds, so rerunning a check with the same `now` is idempotent.
    """
    check_id = int(as_utc(now).timestamp())
    current = store.read(CURRENT)
    stale_cities = find_stale_cities(current, now, max_lag)
    if current.isEmpty():
        log.critical("%s in %s", _NO_DATA_MESSAGE, store.root.location)
        incident = incidents.build_single_incident(
            store.spark, CRITICAL, check_id, _NO_DATA_MESSAGE
        )
    else:
        incident = incidents.build_stale_incident(stale_cities, check_id)
    with store.transaction("monitor") as transaction:
        raise_incidents(transaction, incident)
    return stale_cities


def write_daily_summary(store: Store, run_date: date) -> DataFrame:
    """Overwrite the outbox partition for `run_date` with a snapshot of every city, and return the snapshot."""
    header_columns = {
        "subject": lit(f"🌦 Daily Weather Summary — {run_date:%d %B %Y}"),
        "summary_date": lit(run_date),
    }
    with store.transaction(SUMMARY_OUTBOX.name) as transaction:
        lines = panels.build_summary_lines(store.read(CURRENT)).withColumns(
            header_columns
        )
        transaction.replace(
            SUMMARY_OUTBOX, lines.orderBy("line_no"), only_partitions([run_date])
        )
    return store.read(SUMMARY_OUTBOX, only_partitions([run_date]))
