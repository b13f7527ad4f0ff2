"""Skew-tolerant running aggregates and row numbers.

A plain window processes each group in a single task, and one city can hold a third of all readings.
`OrderedGroups` measures group sizes first. If there are no hot keys it uses a plain window. Otherwise it splits
the hot groups into contiguous slices, runs the window on each slice, and merges in the other slices' partial
aggregates from a small summary. The results are the same either way, and the task count scales with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.functions.columns import count_at_or_below, alias_columns
from skyledger.operators.skew import KeySizeStats, key_hash, repartition_by_size
from skyledger.runtime import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Span(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    UP_TO = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # AFTER uses preceding rows in descending order, because Spark recomputes a frame with a moving start per row.
        window_spec = Window.partitionBy(*keys).orderBy(
            *(map(desc, order_by) if self is Span.AFTER else order_by)
        )
        frame_end = {
            Span.UP_TO: Window.currentRow,
            Span.WHOLE: Window.unboundedFollowing,
        }.get(self, -1)
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True, eq=False)
class Sum:
    """The sum over a window frame; 0 if the frame has no values."""

    value: Column
    span: Span

    def over(self, value: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local: Column, carried: Column) -> Column:
        return local + coalesce(carried, lit(0))


@dataclass(frozen=True, eq=False)
class Max:
    """The maximum over a window frame; null if the frame has no values."""

    value: Column
    span: Span

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def combine(self, local: Column, carried: Column) -> Column:
        return greatest(local, carried)


@dataclass(frozen=True, eq=False)
class Nearest:
    """The non-null value in the frame closest to the current row, like `lag` or `lead` ignoring nulls."""

    value: Column
    span: Span

    def over(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = min_by if self.span is Span.AFTER else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, local: Column, carried: Column) -> Column:
        return coalesce(local, carried)


WindowAggregate = Sum | Max | Nearest


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """A window plan for rows grouped by `keys` and sorted by `order`, which should be unique within a group.

    `is_hot` and `slice_no` are expressions over those columns, or None if no group is split. Slice
    boundaries affect only load balancing, so a plan is valid for any DataFrame with those columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None
    slice_no: Column | None = None
    row_count: int = 0

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        key_stats: KeySizeStats | None = None,
    ) -> OrderedGroups:
        """Measure group sizes and choose slice boundaries for the hot keys.

        A row starts a new slice if its hash is a multiple of the slice size. This follows the data distribution,
        including ties and outliers, and is deterministic across task retries. The hash only selects the
        boundaries; every row belongs to a slice.

        Pass `key_stats` to skip measuring. Approximate statistics, such as those of coarser keys, are sufficient.
        """
        key_stats = key_stats or KeySizeStats.measure(rows, keys)
        unsplit_plan = cls(tuple(keys), tuple(order_by), row_count=key_stats.total)
        if not key_stats.any_hot:
            return unsplit_plan
        sort_key = struct(key_hash(keys).alias("_key"), *order_by)
        boundaries = (
            rows.filter(pmod(xxhash64(*keys, *order_by), key_stats.slice_rows) == 0)
            .groupBy(key_hash(keys).alias("_key"))
            .agg(collect_set(sort_key).alias("cuts"))
            # The boundary count estimates a key's size. Keys estimated below half the hot threshold are not split.
            .filter(size("cuts") >= key_stats.hot_above // (2 * key_stats.slice_rows))
        )
        all_boundaries = flatten(collect_list("cuts"))
        # Collect the boundaries as JSON to preserve their exact types and embed them as one literal in the query plan.
        hot_keys, boundaries_json, boundary_count = boundaries.agg(
            collect_list("_key"),
            to_json(all_boundaries, _TIMESTAMP_OPTIONS),
            size(all_boundaries),
        ).first()
        if not hot_keys:
            return unsplit_plan
        sorted_boundaries = sort_array(
            from_json(
                lit(boundaries_json),
                boundaries.schema["cuts"].dataType,
                _TIMESTAMP_OPTIONS,
            )
        )
        slice_no = count_at_or_below(sorted_boundaries, boundary_count, sort_key)
        return cls(
            unsplit_plan.keys,
            unsplit_plan.order,
            key_hash(keys).isin(hot_keys),
            slice_no,
            key_stats.total,
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice` if groups are split. Call this first to let several `running` calls share one shuffle."""
        if self.slice_no is None or "_slice" in rows.columns:
            return rows
        return rows.withColumn("_slice", when(self.is_hot, self.slice_no).otherwise(0))

    def running(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column for each named aggregate."""
        keys = self.keys if self.slice_no is None else (*self.keys, "_slice")
        results = {
            name: agg.over(agg.value, agg.span.window(keys, self.order))
            for name, agg in aggregates.items()
        }
        if self.slice_no is None:
            return self._dealt(rows, keys, aggregates).withColumns(results)
        sliced = self.sliced(rows)
        local_results = {f"_own_{name}": result for name, result in results.items()}
        windowed = self._dealt(sliced, keys, aggregates).withColumns(local_results)
        for name, agg in aggregates.items():
            local = col(f"_own_{name}")
            carried = col(f"_carried_{name}")
            results[name] = (
                coalesce(carried, local)
                if agg.span is Span.WHOLE
                else agg.combine(local, carried)
            )
        # Safe to broadcast: one row per slice of a hot group, so its size is bounded by `skew.MAX_SLICES`.
        carryover = self._carry(sliced.filter(self.is_hot), aggregates)
        joined = windowed.join(
            broadcast(carryover), struct(*keys) == col("_carried_to"), "left"
        )
        return joined.select(*rows.columns, *alias_columns(**results))

    def _dealt(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        """Repartition and sort large input up front, before the window widens it by one column per aggregate."""
        partitioned = repartition_by_size(rows, keys, self.row_count)
        sorts_descending = any(agg.span is Span.AFTER for agg in aggregates.values())
        return (
            partitioned
            if partitioned is rows or sorts_descending
            else partitioned.sortWithinPartitions(*keys, *self.order)
        )

    def _carry(
        self, hot_rows: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice, aggregate the other slices in its frame (all slices for WHOLE)."""
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        partial_aggs = hot_rows.groupBy(*self.keys, "_slice").agg(
            *(agg.of_slice(sort_key).alias(name) for name, agg in aggregates.items())
        )
        carried_cols = []
        for name, agg in aggregates.items():
            frame = Span.BEFORE if agg.span is Span.UP_TO else agg.span
            carried_cols.append(
                agg.over(col(name), frame.window(self.keys, ["_slice"])).alias(
                    f"_carried_{name}"
                )
            )
        return partial_aggs.select(
            struct(*self.keys, "_slice").alias("_carried_to"), *carried_cols
        )


def add_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the given order. Reads `rows` more than once."""
    return OrderedGroups.plan(rows, keys, order_by).running(
        rows, **{output_col: Sum(lit(1), Span.UP_TO)}
    )


def row_index_in_partition(increasing_id: Column) -> Column:
    return increasing_id % (1 << _ROW_INDEX_BITS)


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1 using a distributed sort. The ordering must have no ties.

    Rows are numbered within each sorted partition and materialized so the numbers can't change. They are then
    offset by the sizes of the preceding partitions, which requires one count per partition.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS)
    row_index = row_index_in_partition(col(output_col))
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id.cast("int")
    ]
    return sorted_rows.withColumn(output_col, partition_offset + row_index)
