"""Read and write a store's incident log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from skyledger.functions.times import EPOCH, to_micros, utc_now
from skyledger.operators.incidents import FAILURE, Incidents, build_single_incident
from skyledger.runtime import run_concurrently
from skyledger.sources.store import Store, Transaction
from skyledger.sources.tables import INCIDENT_LINES, INCIDENTS

log = logging.getLogger(__name__)


def raise_incidents(
    transaction: Transaction, incidents: Incidents, *, known_to_be_new: bool = False
) -> None:
    """Append incidents and their detail lines, skipping any that are already stored."""
    append = transaction.append if known_to_be_new else transaction.append_new
    run_concurrently(
        transaction.store.spark,
        lambda: append(INCIDENTS, incidents.heads),
        lambda: append(INCIDENT_LINES, incidents.lines),
    )


def read_incidents(store: Store) -> Incidents:
    return Incidents(store.read(INCIDENTS), store.read(INCIDENT_LINES))


def record_failure(
    store: Store, heading: str, error: Exception, batch_id: int | None = None
) -> None:
    """Try to record a failure as an incident. Write errors are only logged, to avoid masking the original error."""
    body = f"{heading}: {str(error) or repr(error)}"
    try:
        incident = build_single_incident(
            store.spark, FAILURE, to_micros(utc_now() - EPOCH), body, batch_id
        )
        with store.transaction("failures") as transaction:
            transaction.append(INCIDENTS, incident.heads)
    except Exception:
        log.exception("Could not record this failure as an incident: %s", body)


@contextmanager
def failures_recorded(
    store: Store, heading: str, batch_id: int | None = None
) -> Iterator[None]:
    """Record any exception raised in the block as an incident, then re-raise it."""
    try:
        yield
    except Exception as error:
        record_failure(store, heading, error, batch_id)
        raise
