"""Input readers and helpers shared across queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.current import latest_per_city
from skyledger.operators.enrich import with_alert_level, enrich_current
from skyledger.operators.stations import Register
from skyledger.runtime import scratch_folder
from skyledger.schemas import LANDED_TABLE_SCHEMAS
from skyledger.sources.inbox import Inbox, split_by_arrival
from skyledger.sources.landed import read_landed
from skyledger.sources.store import Store
from skyledger.streaming.runner import UNTIL_CAUGHT_UP, Trigger

# Default reference time for queries that take a `now` argument.
AS_OF = datetime(2024, 11, 1, tzinfo=timezone.utc)


def read_observations(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_landed(spark, data_dir, "observations", spread)


def read_classified_observations(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return with_alert_level(read_observations(spark, data_dir, spread))


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "topic_messages", spread=True)


def read_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per city by arrival order, with its alert level."""
    return with_alert_level(latest_per_city(read_observations(spark, data_dir)))


def load_station_registry(spark: SparkSession, data_dir: str) -> Register:
    return Register.of(read_landed(spark, data_dir, "stations"))


def build_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per city by arrival order, with enrichment columns."""
    return enrich_current(
        latest_per_city(read_observations(spark, data_dir)),
        load_station_registry(spark, data_dir),
    )


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame, Store, Trigger], StreamingQuery],
    num_chunks: int = 2,
) -> Store:
    """Stream an entire landed table into a new store in `seq` order, split into `num_chunks` chunks.

    The stream stops after each chunk and resumes from its checkpoint for the next.
    """
    store = create_scratch_store(spark)
    inbox = Inbox(spark, scratch_folder(spark, table), LANDED_TABLE_SCHEMAS[table])
    df = read_landed(spark, data_dir, table)
    for _ in inbox.deliver_in_turn(df, *split_by_arrival(df, num_chunks)):
        start_query(inbox.stream(), store, UNTIL_CAUGHT_UP).awaitTermination()
    return store
