"""Tuning settings, shared scratch storage and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Folder

T = TypeVar("T")

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter in the Spark configuration. Affects query plans, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size for broadcasting the lookup side of a join.
BROADCAST_BYTES = Setting("spark.skyledger.broadcastBytes", 64 << 20)
# Minimum average number of rows per slice when splitting a hot key.
SLICE_ROWS = Setting("spark.skyledger.sliceRows", 2_048)
# Maximum number of alert candidates per city and level to fold in a single array.
FOLD_ROWS = Setting("spark.skyledger.foldRows", 250_000)
# Target average number of rows per task in a large sort or join.
TASK_ROWS = Setting("spark.skyledger.taskRows", 500_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to average at most `TASK_ROWS` rows per task."""
    return max(shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS.get(spark)))


@contextmanager
def small_scans(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily split file scans of about `row_count` rows into tasks of `TASK_ROWS` rows, or one row group.

    Spark splits files by compressed size, but a shuffle into many partitions buffers each split uncompressed.
    """
    key = "spark.sql.files.minPartitionNum"
    previous_value = spark.conf.get(key, None)
    min_partitions = int(previous_value or spark.sparkContext.defaultParallelism)
    spark.conf.set(
        key, max(min_partitions, math.ceil(row_count / TASK_ROWS.get(spark)))
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and therefore share its disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a session without executors of its own falls back to a temporary folder when that is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    parent = (
        _SCOPE_FOLDER.get()
        or f"{checkpoint_dir.rstrip('/')}/skyledger-{sc.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the block's scratch files to a dedicated folder and delete it on exit.

    Yields a function that materializes a DataFrame outside the scope so that it outlives the block.
    """
    outer_context = copy_context()
    folder = scratch_folder(spark, "scope")
    token = _SCOPE_FOLDER.set(folder)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _SCOPE_FOLDER.reset(token)
        Folder(spark, folder).remove()


def materialize(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also resets
    Spark's size estimate, which otherwise grows without bound in iterative self-joins.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.options(**(parquet_options or {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that one Spark job's stragglers don't leave the cluster idle.

    Waits for all steps, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
