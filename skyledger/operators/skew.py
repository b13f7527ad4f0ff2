"""Key skew and table size measurement, and skew-safe joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.runtime import (
    BROADCAST_BYTES,
    SLICE_ROWS,
    TASK_ROWS,
    materialize,
    task_count,
)

# Approximate cap on the total number of slices across all hot keys, regardless of data volume. This
# bounds any table with one row per hot key or slice, so those tables are safe to broadcast.
MAX_SLICES = 16_384
# A key is hot if its row count exceeds the per-task average (capped at this value) and fills a few slices.
_MAX_UNSLICED_ROWS = 1_000_000
_MIN_SLICES = 4
# Slices are hash-partitioned, so each task needs many of them to balance the load.
_SLICES_PER_TASK = 16
_ROW_OVERHEAD_BYTES = 32


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a compact value for counting rows per key. Collisions only overestimate counts."""
    return xxhash64(*keys)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition roughly `row_count` rows by `keys` to bound task size in a subsequent window or join.

    Spark never adds shuffle partitions and coalesces existing ones by compressed size, which can put millions of
    narrow rows in one task. It respects an explicit partition count, so one is set when the data exceeds one task.
    """
    spark = df.sparkSession
    return (
        df.repartition(task_count(spark, row_count), *keys)
        if row_count > TASK_ROWS.get(spark)
        else df
    )


@dataclass(frozen=True)
class KeySizeStats:
    """Total row count, row count of the largest key, hot key threshold and rows per slice."""

    total: int
    largest: int
    hot_above: int
    slice_rows: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> KeySizeStats:
        spark = df.sparkSession
        counts = df.groupBy(key_hash(keys)).count()
        largest, total = counts.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        rows_per_task = min(total // task_count(spark, total), _MAX_UNSLICED_ROWS)
        slice_rows = max(
            SLICE_ROWS.get(spark),
            rows_per_task // _SLICES_PER_TASK,
            total // MAX_SLICES,
        )
        return cls(
            total, largest, max(rows_per_task, _MIN_SLICES * slice_rows), slice_rows
        )

    @property
    def any_hot(self) -> bool:
        return self.largest > self.hot_above


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the hash table size of a DataFrame with a flat schema."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return expr(f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *string_sizes])}), 0)")


def estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(total_bytes(df)).first()[0]


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast. Its size is measured unless `size_bytes` gives a bound."""
    return (
        estimate_size_bytes(df) if size_bytes is None else size_bytes
    ) <= BROADCAST_BYTES.get(df.sparkSession)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("seq",),
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates heavily skewed join keys in `facts`.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: fact rows with a
    hot key are salted using the `spread_by` columns, and only the lookup rows for hot keys are replicated.
    Skew detection rescans `facts` and also determines the partition count. It is skipped for streaming input
    and when `spread_by` is empty, which callers use to declare that no key can be hot.
    """
    keys = list(keys)
    if fits_broadcast(lookup, lookup_bytes):
        return facts.join(broadcast(lookup), keys, how)
    if not spread_by or facts.isStreaming:
        return facts.join(lookup, keys, how)
    key_stats = KeySizeStats.measure(facts, keys)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return repartition_by_size(left, on, key_stats.total).join(
            repartition_by_size(right, on, key_stats.total), on, how
        )

    if not key_stats.any_hot:
        return shuffle_join(facts, lookup, keys)

    hot_keys = materialize(
        facts.groupBy(key_hash(keys).alias("_key"))
        .count()
        .filter(col("count") > key_stats.hot_above)
        .select("_key", ceil(col("count") / key_stats.slice_rows).alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash(keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salt_count = coalesce("_salts", lit(1))
    salted_facts = with_salt(facts, pmod(xxhash64(*spread_by), salt_count))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return shuffle_join(salted_facts, replicated_lookup, [*keys, "_salt"]).drop("_salt")
