"""Salted aggregations and joins that add group aggregates to each row of skewed data.

A window function or plain join would process a hot key in a single task. Instead, each row is salted, the aggregation
collects the salts present in each group, and the group's aggregates are replicated only for those salts. This needs
no skew detection or broadcast, and a single-row group produces only one aggregate row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from skyledger.functions.columns import alias_columns

# Salts are hash-partitioned across tasks, so each task needs several to balance the load.
_SALTS_PER_TASK = 4


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per group. The result may be filtered or extended before `join_group_aggregates`."""
    return rows.groupBy(*keys).agg(
        *alias_columns(**aggregates, _salts=collect_set(salt(rows, spread_by)))
    )


def join_group_aggregates(
    rows: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the output of `aggregate_groups` back to its input rows. As in any equi-join, null keys never match."""
    replicated = aggregated.withColumn("_salt", explode("_salts")).drop("_salts")
    return (
        rows.withColumn("_salt", salt(rows, spread_by))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row, dropping rows with null keys. Reads `rows` twice."""
    return join_group_aggregates(
        rows, aggregate_groups(rows, keys, spread_by, **aggregates), keys, spread_by
    )


def salt(rows: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a deterministic salt that distributes a group's rows across all shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*spread_by), lit(_SALTS_PER_TASK * num_partitions)).cast("int")
