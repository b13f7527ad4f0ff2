"""Helpers for streaming a partition's rows through Python in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

PartitionTransform = Callable[[Iterator[tuple]], Iterable[tuple]]

_BATCH_ROWS = 8_192
_BATCH_BYTES = 2 << 20
_INPUT_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def arrow_function(
    result_type: DataType | str,
) -> Callable[[Callable[[pa.Array], pa.Array]], Callable[..., Column]]:
    """Return an `arrow_udf` decorator and limit the input batch size, for UDFs over large values such as documents."""
    _limit_input_batch_size(SparkSession.active())
    return arrow_udf(result_type)


def map_values(column: Column, func: Callable, result_type: str) -> Column:
    """Apply `func` to every value of a column, including nulls. Inputs are converted to Python one at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_function(spark_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return map_batch(column)


def map_rows(df: DataFrame, transform: PartitionTransform, schema: str) -> DataFrame:
    """Pass each partition through `transform` as an iterator of tuples."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_input_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            transform(_batches_to_tuples(batches)), arrow_schema
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: PartitionTransform,
    schema: str,
) -> DataFrame:
    """Pass each group through `transform` as an iterator of its sorted rows, without the key columns.

    Unlike `applyInArrow`, this never loads a whole group into memory, and many small groups can share one batch.
    """
    num_keys = len(keys)

    def transform_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(slice(num_keys))):
            yield from transform(row[num_keys:] for row in group)

    keys_first = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        keys_first.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        transform_groups,
        schema,
    )


def get_column_type(df: DataFrame, name: str) -> str:
    return df.select(name).schema[0].dataType.simpleString()


def _limit_input_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches Spark sends to Python, unless the session already sets a limit.

    This does not affect results. Default-sized batches are copied several times off-heap, where executor memory is
    limited.
    """
    if spark.conf.get(_INPUT_BYTES_KEY, None) is None:
        spark.conf.set(_INPUT_BYTES_KEY, 2 * _BATCH_BYTES)


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_slice).columns
                )
            )


def _tuples_to_batches(
    tuples: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), schema.types)
            ],
            schema,
        )

    buffer, buffered_bytes = [], 0
    for row in tuples:
        buffer.append(row)
        buffered_bytes += sum(map(_estimate_size_bytes, row))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def _estimate_size_bytes(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return len(value)
    return value.nbytes if isinstance(value, np.ndarray) else 0
