"""Producer job: publish landed provider responses as messages on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from skyledger.jobs.incident_log import failures_recorded
from skyledger.operators import responses as provider
from skyledger.operators.enrich import first_missing_field
from skyledger.operators.incidents import to_incidents
from skyledger.operators.stations import Register
from skyledger.runtime import run_concurrently, materialize
from skyledger.sources.store import Store
from skyledger.sources.tables import FAILED_POLLS, INCIDENTS, POLLS, SKIPPED_RECORDS
from skyledger.sources.topic import POLL_ORIGIN_COLUMNS, Topic

FAILED_POLL = "failed_poll"
UNKNOWN_LIST = "unknown_list"
CRASH_INCIDENT_TITLE = "Producer unexpected error"
_JOB_NAME = "producer"


def produce(
    store: Store,
    topic: Topic,
    responses: DataFrame,
    poll_lists: DataFrame,
    registry: Register,
) -> None:
    """Publish one message, keyed by city, for every complete record in the unprocessed polls.

    Also stores per-poll record counts, records skipped for a missing field, and failed polls with one incident each.
    Failed polls are committed first, so they persist even if publishing fails, which is also recorded as an incident.
    Polls are committed only after their messages are published, so a failed run loses no messages.
    A rerun produces no duplicates on a directory-backed topic, but may on a broker (at-least-once delivery).
    """
    with failures_recorded(store, CRASH_INCIDENT_TITLE), store.transaction(
        _JOB_NAME
    ) as transaction:
        polls = provider.parse_polls(store.unseen(POLLS, responses), poll_lists)

        def publish() -> None:
            flattened = provider.flatten(polls, poll_lists, registry)
            records = materialize(
                flattened.withColumn("missing_field", first_missing_field())
            )
            transaction.append(
                SKIPPED_RECORDS, records.filter("missing_field IS NOT NULL")
            )
            topic.publish(
                records.filter("missing_field IS NULL"),
                ("fetched_at", *POLL_ORIGIN_COLUMNS),
                POLL_ORIGIN_COLUMNS,
            )

        _quarantine_failed_polls(
            store, polls.filter(col("status") != provider.STATUS_OK)
        )
        run_concurrently(
            store.spark,
            publish,
            lambda: transaction.append(
                POLLS, provider.count_poll_records(polls, poll_lists)
            ),
        )


def _quarantine_failed_polls(store: Store, failed_polls: DataFrame) -> None:
    with store.transaction(FAILED_POLLS.name) as transaction:
        new_failures = store.unseen(FAILED_POLLS, failed_polls)
        transaction.append(FAILED_POLLS, new_failures)
        transaction.append(INCIDENTS, _build_poll_incidents(new_failures))


def _build_poll_incidents(failed_polls: DataFrame) -> DataFrame:
    body = format_string(
        "Poll %d of list %d was not published: %s (HTTP status %s)",
        "response_id",
        "list_id",
        "status",
        "http_status",
    )
    # An unknown list is a configuration error, not a provider failure.
    kind = when(col("status") == UNKNOWN_LIST, UNKNOWN_LIST).otherwise(FAILED_POLL)
    return to_incidents(failed_polls, kind, col("response_id"), body).heads
