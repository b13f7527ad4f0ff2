"""A file-based streaming source, with support for replaying a table in batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from skyledger.functions.columns import count_at_or_below
from skyledger.runtime import small_scans, task_count
from skyledger.schemas import Schema, to_ddl, create_empty_df
from skyledger.sources.files import Folder

DEFAULT_BATCH_BYTES = 4 << 30


class Inbox:
    """A folder of Parquet deliveries that can be read as a stream.

    Each delivery is staged under a hidden name and then renamed, so a stream never sees a partial write. Its files
    hold increasing `seq` ranges and have increasing modification times, which determine Spark's read order.
    Delivering in `seq` order therefore produces micro-batches in `seq` order, regardless of their boundaries.
    """

    def __init__(self, spark: SparkSession, location: str, schema: Schema) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)

    def deliver(self, df: DataFrame) -> None:
        name = f"delivery-{uuid.uuid4().hex}"
        df.repartitionByRange("seq").write.parquet(self.folder / f"_{name}")
        self._reveal(f"_{name}", name)

    def deliver_in_turn(
        self, df: DataFrame, batch_col: Column, num_batches: int
    ) -> Iterator[int]:
        """Stage all rows in one pass, then publish one batch at a time from index 0, yielding each index.

        Tasks on both sides of the shuffle buffer their rows in memory, so the task count scales with the row count.
        """
        row_count = df.count()
        name = f"delivery-{uuid.uuid4().hex}"
        num_files = num_batches * task_count(self.spark, row_count // num_batches)
        partitioned_df = df.withColumn("turn", batch_col).repartitionByRange(
            num_files, "turn", "seq"
        )
        with small_scans(df.sparkSession, row_count):
            partitioned_df.write.partitionBy("turn").parquet(self.folder / f"_{name}")
        for batch_index in range(num_batches):
            if self.folder.exists(staging_path := f"_{name}/turn={batch_index}"):
                self._reveal(staging_path, f"{name}-{batch_index}")
            yield batch_index

    def read(self, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read the given deliveries, or all deliveries by default."""
        paths = [
            self.folder / name
            for name in (self.folder.list() if deliveries is None else deliveries)
        ]
        reader = self.spark.read.schema(to_ddl(self.schema))
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def stream(self, max_batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read the inbox as a stream. Each micro-batch reads up to `max_batch_bytes`, but at least one file."""
        self.folder.create()
        reader = self.spark.readStream.schema(to_ddl(self.schema)).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(self.folder.location, recursiveFileLookup=True)

    def _reveal(self, staging_path: str, name: str) -> None:
        files = sorted(
            self.folder.list(staging_path), key=lambda file: int(file.split("-")[1])
        )
        self.folder.touch_in_order([f"{staging_path}/{file}" for file in files])
        self.folder.publish(staging_path, name)


def split_by_arrival(
    df: DataFrame, num_batches: int, order_by: str = "seq"
) -> tuple[Column, int]:
    """Return a batch index column and the batch count, bucketing rows by approximate quantiles of `order_by`."""
    quantiles = [batch_index / num_batches for batch_index in range(num_batches)]
    boundaries = (df.agg(percentile_approx(order_by, quantiles)).first()[0] or [])[1:]
    return (
        count_at_or_below(
            lit(boundaries).cast("array<bigint>"), num_batches, col(order_by)
        ),
        num_batches,
    )
