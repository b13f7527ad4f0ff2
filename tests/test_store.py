from __future__ import annotations

from pathlib import Path

import pytest

from skyledger.functions.times import with_event_time
from skyledger.runtime import materialize
from skyledger.sources import tables
from skyledger.sources.files import Folder
from skyledger.sources.store import (
    RETIRED_FOLDER,
    CommitConflictError,
    Store,
    hours_since,
)
from skyledger.sources.tables import CURRENT, HISTORY
from tests.builders import (
    NOW,
    minutes_from_now,
    collect_column,
    make_observations,
    make_reading,
)


def create_history_df(spark, readings, first_seq=1):
    return with_event_time(make_observations(spark, readings, first_seq))


def append(store, table, df):
    with store.transaction() as transaction:
        transaction.append_new(table, df)


def test_read_fails_on_corrupt_file(spark, store):
    store.load({CURRENT: make_observations(spark, [make_reading()])})
    # Simulate corruption with a file that isn't valid Parquet.
    Path(store.root / store.folders(CURRENT)[0], "part-damaged.parquet").write_text(
        "not a table at all"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read(CURRENT).collect()


def test_reads_use_snapshot_isolation(spark, store):
    store.load({CURRENT: make_observations(spark, [make_reading("Old")])})
    snapshot_df = store.read(CURRENT)
    with store.transaction() as transaction:
        transaction.replace(CURRENT, make_observations(spark, [make_reading("New")]))
        assert collect_column(store.read(CURRENT), "city") == ["Old"]
    assert collect_column(snapshot_df, "city") == ["Old"]
    assert collect_column(Store(spark, store.root.location).read(CURRENT), "city") == [
        "New"
    ]


def test_different_jobs_append_concurrently_but_overlapping_retry_conflicts(
    spark, store
):
    other_store = Store(spark, store.root.location)
    table = tables.REJECTED_READINGS
    with store.transaction("another") as transaction:
        transaction.append(table, make_observations(spark, [make_reading("A")]))
        append(other_store, table, make_observations(spark, [make_reading("B")], 2))
    retry_df = make_observations(spark, [make_reading("C")], 3)
    with pytest.raises(CommitConflictError), store.transaction() as transaction:
        transaction.append_new(table, retry_df)
        append(other_store, table, retry_df)
    assert collect_column(store.read(table), "city") == ["A", "B", "C"]


def test_transaction_can_append_twice_to_same_new_hour_partition(spark, store):
    with store.transaction() as transaction:
        for seq in (1, 2):
            transaction.append(HISTORY, create_history_df(spark, [make_reading()], seq))
    assert (
        collect_column(store.read(HISTORY), "seq")
        == collect_column(store.read_added(HISTORY, store.last_commit()), "seq")
        == [1, 2]
    )


def test_only_first_claim_succeeds_when_existence_checks_race(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    monkeypatch.setattr(folder, "exists", lambda _: False)
    assert [folder.claim("log/1", text) for text in ("first", "second")] == [
        True,
        False,
    ]


def test_repeated_commits_keep_metadata_bounded_and_clean_up_files(spark, store):
    df = make_observations(spark, [make_reading()])
    record_sizes = []
    for batch in range(20):
        with store.transaction() as transaction:
            transaction.advance("stream", 100 + batch)
            transaction.replace(CURRENT, df)
        record_sizes.append(len(str(store.last_commit().moves)))
    with store.transaction() as transaction:
        scratch_files = materialize(df).inputFiles()
        transaction.append(tables.REJECTED_READINGS, df.filter("seq < 0"))
    assert len(set(record_sizes[4:])) == 1
    entry_counts = {
        name: len(store.root.list(name))
        for name in (CURRENT.name, "_commits/weather", "_staging", RETIRED_FOLDER, "")
    }
    assert list(entry_counts.values()) == [3, 2, 0, 0, 1]
    assert not any(Path(file.removeprefix("file:")).exists() for file in scratch_files)


def test_read_prunes_partitions_outside_time_range(spark, store):
    append(
        store,
        HISTORY,
        create_history_df(
            spark,
            [
                make_reading(minute=-1),
                make_reading(minute=0),
                make_reading(time_text="junk"),
            ],
        ),
    )
    pruned_df = store.read(HISTORY, hours_since(NOW))
    assert collect_column(pruned_df, "seq") == [2]
    assert all("hour=2024-11-01" in path for path in pruned_df.inputFiles())
