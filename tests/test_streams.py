"""Test exactly-once stream processing across arbitrary micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from skyledger.jobs.catch_up import run_backfill
from skyledger.sources.inbox import Inbox, split_by_arrival
from skyledger.sources.store import Transaction
from skyledger.sources.topic import FolderTopic
from tests.builders import NOW, minutes_from_now, collect_column
from tests.compare import max_rows_per_file


def run_crashing_stream(start_query, monkeypatch, *, after_commit: bool) -> None:
    """Run a stream that crashes just before or after committing a micro-batch. All later commits also fail."""
    original_commit, is_running = Transaction.commit, True

    def failing_commit(transaction: Transaction) -> None:
        nonlocal is_running
        if is_running and (after_commit or not transaction.positions):
            original_commit(transaction)
        is_running = is_running and not transaction.positions
        if not is_running:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        start_query().awaitTermination()


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_inbox_delivery_limits_rows_per_write_task(spark, tmp_path, task_rows):
    inbox = Inbox(spark, str(tmp_path / "inbox"), {"seq": "bigint"})
    df = spark.range(2000).toDF("seq")
    for _ in inbox.deliver_in_turn(df, *split_by_arrival(df, 2)):
        delivered_seqs = collect_column(inbox.read(), "seq")
        assert delivered_seqs == list(range(len(delivered_seqs)))
    assert len(delivered_seqs) == 2000
    assert max_rows_per_file(inbox.read()) <= 2 * task_rows


def test_inbox_delivery_limits_rows_per_read_task(spark, tmp_path, task_rows):
    spark.range(1000, numPartitions=20).toDF("seq").write.parquet(
        str(tmp_path / "table")
    )
    df = spark.read.parquet(str(tmp_path / "table")).selectExpr(
        "seq", "spark_partition_id() AS read_by"
    )
    inbox = Inbox(spark, str(tmp_path / "inbox"), {"seq": "bigint", "read_by": "int"})
    original_conf = spark.conf.getAll
    for _ in inbox.deliver_in_turn(df, *split_by_arrival(df, 2)):
        assert spark.conf.getAll == original_conf
    assert collect_column(inbox.read(), "seq") == list(range(1000))
    assert (
        max(
            row_count
            for _, row_count in inbox.read().groupBy("read_by").count().collect()
        )
        <= 2 * task_rows
    )
