from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.queries import document_shards
from skyledger.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.integers(0, 2**64 - 1), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_reference_implementation(key, num_shards):
    state, shard, next_shard = key, -1, 0
    while next_shard < num_shards:
        state = (state * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((state >> 33) + 1)))
    assert jump_hash(
        np.array([key], np.uint64).view(np.int64), num_shards
    ).tolist() == [shard]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(
    spark, tmp_path, any_size
):
    spark.range(8_000).selectExpr("id AS doc_id", "'a' AS text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = document_shards(spark, str(tmp_path)).collect()
    assert_contiguous_slots(rows)
    shard_sizes = np.bincount([row.shard for row in rows])
    destination_shards = [
        row.grown_shard for row in rows if row.grown_shard != row.shard
    ]
    assert len(shard_sizes) == 16 and 420 < shard_sizes.min() <= shard_sizes.max() < 580
    assert set(destination_shards) == {16} and 400 < len(destination_shards) < 540


def test_sizes_and_checksums_are_computed_on_bytes(spark, tmp_path):
    make_documents(spark, [None, "", "123456789", "é" * 10**6]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(document_shards(spark, str(tmp_path)), "size", "text_crc32")
    assert [actual[doc_id] for doc_id in range(3)] == [
        (1, 0),
        (1, 0),
        (10, 0xCBF43926),
    ] and actual[3][0] == 2_000_001


def test_handles_edge_case_rows_and_hot_key(spark, any_size):
    rows = [
        (None, "a"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *((7, str(i)) for i in range(300)),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_with_ids(spark, rows), "shard", "slot"),
        5,
        tie_cols=["text"],
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert_contiguous_slots(sharded_rows := sharded_df.collect())
    expected_shards = collect_by_id(
        assign_shards(
            make_documents_with_ids(spark, [(None, ""), (1, ""), (7, "")]), 5
        ),
        "shard",
    )
    assert len(sharded_rows) == len(rows) and all(
        row.shard == expected_shards[row.doc_id] for row in sharded_rows
    )
    assert assign_shards(make_documents(spark, []), 5).isEmpty()


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        make_documents(spark, map(str, range(100))), str(tmp_path / "shards"), 3
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_contiguous_slots(
        written_rows := spark.read.parquet(str(tmp_path / "shards")).collect()
    )
    assert len(written_rows) == 100
