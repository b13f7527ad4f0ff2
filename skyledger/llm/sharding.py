"""Stable sharding using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table. Resharding from
n to n + 1 shards moves 1 / (n + 1) of the rows, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from skyledger.functions.columns import alias_columns
from skyledger.operators.ordered import add_group_row_number

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Each key jumps to higher shards until the next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the key's zero-based shard. Keys are hashed as strings, so 7 and "7" share a shard, as do all nulls."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit number")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    key_col: str = "doc_id",
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key and `tie_cols`, giving each shard a deterministic pseudorandom order. Large
    shards are numbered across multiple tasks. Rows with equal keys, including nulls, share a shard but get different
    slots. Pass tie-breaker columns in `tie_cols` if their order matters or the keys are skewed.

    Existing `shard` and `slot` columns are replaced. Other columns pass through unchanged. Empty input returns an
    empty DataFrame.
    """
    sharded = rows.select(
        struct(
            *(rows[f"`{name}`"] for name in rows.drop("shard", "slot").columns)
        ).alias("row"),
        *alias_columns(
            shard=shard_for_key(col(key_col), num_shards),
            order=xxhash64(lit("slot"), key_col, *tie_cols),
        ),
    )
    return add_group_row_number(sharded, ["shard"], ["order"], "place").selectExpr(
        "row.*", "shard", "place - 1 AS slot"
    )


def write_shards(rows: DataFrame, output_dir: str, num_shards: int, **options) -> None:
    """Write `assign_shards` output as Parquet, partitioned by shard. Each file holds a sorted range of slots."""
    sharded = assign_shards(rows, num_shards, **options)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
