"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    create_map,
    explode,
    get,
    lit,
    try_element_at,
    when,
)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like `withColumn`, for expensive expressions that downstream filters depend on.

    Spark inlines a projected expression into every filter on it, so a parse would run once per reference.
    Exploding a single-element array prevents that, while still allowing predicate pushdown on other columns.
    """
    return df.select("*", explode(array(expression)).alias(name))


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, lit(0))


def text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias columns by keyword, for `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def count_at_or_below(sorted_values: Column, max_length: int, value: Column) -> Column:
    """Count elements <= `value` by binary search in a constant, ascending array of up to `max_length` elements."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(max_length.bit_length()))))
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
