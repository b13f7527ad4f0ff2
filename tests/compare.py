"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same landed tables."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes regardless of the system time zone."""

    def to_naive_utc(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return list(
        zip(
            *(
                [to_naive_utc(value) for value in column.to_pylist()]
                for column in df.toArrow().columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_rows_per_file(df: DataFrame) -> int:
    """Return the largest row count of any scanned file."""
    return max(
        row_count
        for _, row_count in df.groupBy("_metadata.file_path").count().collect()
    )


def max_rows_per_task(df: DataFrame) -> int:
    """Return the largest output row count of any task in the final stage."""
    return max(
        Counter(
            row[-1] for row in df.select("*", spark_partition_id()).collect()
        ).values()
    )
