"""Streams that detect lost messages and deduplicate redelivered ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    count,
    count_if,
    expr,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import alias_columns
from skyledger.functions.times import with_event_time
from skyledger.operators.history import deduplicate_keep_first
from skyledger.operators.messages import accepted, decode
from skyledger.operators.skew import lookup_join
from skyledger.runtime import cached
from skyledger.schemas import READING_SCHEMA
from skyledger.sources.store import Store, Table, Transaction
from skyledger.sources.topic import Topic
from skyledger.streaming.runner import (
    EVERY_30_SECONDS,
    Trigger,
    in_arrival_order,
    start_stream,
)

UNIQUE_READINGS = Table(
    "unique_readings",
    {"seq": "bigint", **READING_SCHEMA, "event_time": "timestamp"},
    key=("city", "event_time"),
    partitioned_by="event_time",
)
START_POSITIONS = Table(
    "start_positions",
    {"partition_no": "bigint", "position": "bigint"},
    is_snapshot=True,
)
# One row per 32,768 offsets, the size of Spark's bitmaps. `seen` has a bit set for each consumed offset.
OFFSET_BLOCKS = Table(
    "offset_blocks",
    {
        "partition_no": "bigint",
        "block": "bigint",
        "skipped": "bigint",
        "consumed": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "seen": "binary",
    },
    is_snapshot=True,
)
_BLOCK_BITS = 15


def start_deduplication(
    messages: DataFrame, store: Store, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Deduplicate by city and event time, keeping the first message. Messages with unparseable timestamps are all kept.

    Duplicates can arrive arbitrarily late, so the output table serves as the deduplication state. Duplicates share
    an hourly partition, so only the partitions present in a micro-batch are scanned.
    """

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        decoded = accepted(decode(in_arrival_order(transaction, batch)))
        with cached(
            with_event_time(decoded).select(*UNIQUE_READINGS.schema)
        ) as readings:
            transaction.append(
                UNIQUE_READINGS,
                deduplicate_keep_first(store.unseen(UNIQUE_READINGS, readings)),
            )

    return start_stream(messages, store, UNIQUE_READINGS.name, apply_batch, trigger)


def _offset_count_aggs() -> list[Column]:
    return alias_columns(
        skipped=F.sum("skipped"),
        consumed=F.sum("consumed"),
        first_offset=F.min("first_offset"),
        last_offset=F.max("last_offset"),
    )


def start_subscription(
    topic: Topic, store: Store, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Consume the topic and track every offset, starting from the latest offsets on the first run.

    Restarts resume where the previous run stopped. Missing offsets never fail the stream.
    """
    with store.transaction("subscription") as transaction:
        if not store.folders(START_POSITIONS):
            transaction.replace(START_POSITIONS, topic.end_offsets())
    offsets = topic.stream().select("partition_no", "log_offset")
    offsets_with_start = lookup_join(
        offsets, store.read(START_POSITIONS), ["partition_no"], "left"
    )
    consumed_offset = expr(
        "IF(position IS NULL OR log_offset > position, log_offset, NULL)"
    )

    def apply_batch(transaction: Transaction, batch: DataFrame, _batch_id: int) -> None:
        blocks = batch.groupBy(
            "partition_no", shiftright("log_offset", _BLOCK_BITS).alias("block")
        ).agg(
            *alias_columns(
                skipped=count_if(consumed_offset.isNull()),
                consumed=count(consumed_offset),
                first_offset=F.min(consumed_offset),
                last_offset=F.max(consumed_offset),
                seen=bitmap_construct_agg(pmod(consumed_offset, 1 << _BLOCK_BITS)),
            )
        )
        grouped_blocks = blocks.unionByName(store.read(OFFSET_BLOCKS)).groupBy(
            "partition_no", "block"
        )
        transaction.replace(
            OFFSET_BLOCKS,
            grouped_blocks.agg(
                *_offset_count_aggs(), bitmap_or_agg("seen").alias("seen")
            ),
        )

    return start_stream(offsets_with_start, store, "subscription", apply_batch, trigger)


def read_subscription(store: Store) -> DataFrame:
    """Return each partition's skipped and consumed counts, consumed offset range, and number of offsets missing from it."""
    seen_count = F.sum(bitmap_count("seen")).alias("seen")
    lost_count = expr("coalesce(last_offset - first_offset + 1 - seen, 0)")
    partition_stats = (
        store.read(OFFSET_BLOCKS)
        .groupBy("partition_no")
        .agg(*_offset_count_aggs(), seen_count)
    )
    return partition_stats.withColumn("lost_offsets", lost_count).drop("seen")
