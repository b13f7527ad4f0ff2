"""Run the full pipeline end to end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.dashboard import get_city_status
from skyledger.jobs.producer import produce
from skyledger.operators.stations import Register
from skyledger.sources.landed import read_landed
from skyledger.sources.store import Store
from skyledger.sources.topic import FolderTopic
from skyledger.streaming.consumer import Consumer
from skyledger.streaming.runner import UNTIL_CAUGHT_UP


def run_end_to_end(
    spark: SparkSession, data_dir: str, topic_dir: str, store_dir: str, now: datetime
) -> DataFrame:
    """Publish the landed responses, consume the topic into the store, and return each city's status."""
    store = Store(spark, store_dir)
    topic = FolderTopic(spark, topic_dir)
    registry = Register.of(read_landed(spark, data_dir, "stations"))
    responses_df = read_landed(spark, data_dir, "provider_responses", spread=True)
    produce(
        store, topic, responses_df, read_landed(spark, data_dir, "poll_lists"), registry
    )
    Consumer(store, registry, clock=lambda: now).start(
        topic.stream(), UNTIL_CAUGHT_UP
    ).awaitTermination()
    return get_city_status(store, now)
