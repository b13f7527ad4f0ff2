"""The topic between the producer and its consumers, backed by Kafka or by a folder with the same columns."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    now,
    spark_partition_id,
    struct,
)

from skyledger.functions.columns import evaluate_once, alias_columns
from skyledger.operators.messages import message_key, message_value
from skyledger.operators.ordered import row_index_in_partition
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources.inbox import Inbox

DEFAULT_TOPIC = "raw_weather"
DEFAULT_BATCH_MESSAGES = 100_000_000

# Columns that identify a message's source: a poll response and an index into its list, or a replayed reading.
POLL_ORIGIN_COLUMNS = ("response_id", "station_idx")
READING_ORIGIN_COLUMNS = ("reading_seq",)

# A published batch's name encodes its last `seq` and the min and max of its first origin column.
_PUBLISHED_NAME_PATTERN = re.compile(r"published_(\d+)_(-?\d+)_(-?\d+)")


class FolderTopic(Inbox):
    """A Parquet-backed topic that supports one publisher at a time. Messages also include origin columns.

    The folder is a single log: messages are published to partition 0 with `seq` as the offset, so offsets have gaps.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            spark,
            location,
            MESSAGE_SCHEMA
            | dict.fromkeys((*POLL_ORIGIN_COLUMNS, *READING_ORIGIN_COLUMNS), "bigint"),
        )

    def end_offsets(self) -> DataFrame:
        """Return the highest offset in each partition as `position`."""
        return (
            self.read()
            .groupBy("partition_no")
            .agg(F.max("log_offset").alias("position"))
        )

    def publish(
        self, readings: DataFrame, order: Sequence[str], origin: Sequence[str]
    ) -> None:
        """Append one keyed message per reading, sorted by `order`, skipping origins that are already published.

        Only published batches whose origin range overlaps that of the readings are scanned.
        """
        self.folder.create()
        row_count, min_origin, max_origin = readings.agg(
            count("*"), F.min(origin[0]), F.max(origin[0])
        ).first()
        if not row_count:
            return
        published = list(
            filter(None, map(_PUBLISHED_NAME_PATTERN.fullmatch, self.folder.list()))
        )
        overlapping = self.read(
            [
                match[0]
                for match in published
                if int(match[2]) <= max_origin and min_origin <= int(match[3])
            ]
        )
        new_readings = readings.join(
            overlapping.select(*origin), list(origin), "left_anti"
        ).orderBy(*order)

        first_seq = max((int(match[1]) + 1 for match in published), default=0)
        seq = (
            first_seq
            + spark_partition_id().cast("long") * row_count
            + row_index_in_partition(monotonically_increasing_id())
        )
        staging_dir = f"_published-{uuid.uuid4().hex}"
        new_readings.withColumn("seq", seq).select(
            *alias_columns(
                seq=col("seq"),
                partition_no=lit(0).cast("long"),
                log_offset=col("seq"),
                arrived_at=now(),
            ),
            *alias_columns(msg_key=message_key(), msg_value=message_value()),
            *origin,
        ).write.parquet(self.folder / staging_dir)
        last_seq = self.read([f"{staging_dir}/part-*"]).agg(F.max("seq")).first()[0]
        if last_seq is None:
            self.folder.remove(staging_dir)
        else:
            self._reveal(
                staging_dir, f"published_{last_seq:019d}_{min_origin}_{max_origin}"
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to that connector."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the source options. The defaults start at the latest offsets, tolerate data loss and cap the batch size."""
        defaults = {
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(DEFAULT_BATCH_MESSAGES),
        }
        return {
            **defaults,
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def end_offsets(self) -> DataFrame:
        """Return an empty DataFrame, since Kafka already skips messages published before a stream first starts."""
        return self.spark.sql("SELECT 0L AS partition_no, 0L AS position WHERE false")

    def publish(
        self, readings: DataFrame, order: Sequence[str], origin: Sequence[str]
    ) -> None:
        """Send one keyed message per reading, with its origin in the headers. Delivery is at-least-once."""
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        to_kafka_records(readings, order, origin).write.format("kafka").options(
            **options
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema.

    Kafka has no ordering across partitions, so there is no `seq`. Streams that need it assign it per micro-batch.
    """
    return records.selectExpr(
        "CAST(partition AS BIGINT) AS partition_no",
        "offset AS log_offset",
        "timestamp AS arrived_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_records(
    readings: DataFrame, order: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Serialize readings into records for the Kafka sink.

    Kafka preserves per-key order only if one task sends all of a key's messages. Records are encoded before the shuffle.
    """
    headers = (
        struct(
            *alias_columns(key=lit(name), value=col(name).cast("string").cast("binary"))
        )
        for name in origin
    )
    record = struct(
        *alias_columns(
            key=message_key(), value=message_value(), headers=array(*headers)
        )
    )
    return (
        evaluate_once(readings, "record", record)
        .repartition("city")
        .sortWithinPartitions(*order)
        .select("record.*")
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port][/name]`, or a folder topic for any other path."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or DEFAULT_TOPIC)
