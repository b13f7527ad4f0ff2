"""Column expressions for cleaning and formatting measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, replace

from skyledger.functions.columns import text

DASH = "—"


def measured(column: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise trigger alerts."""
    return expr(f"nanvl(`{column}`, CAST(NULL AS DOUBLE))")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(isnan(`{column}` * 0), NULL, `{column}`)")


def _format_number(value: Column, pattern: str) -> Column:
    return replace(
        call_function("format_number", value, lit(pattern)), lit("∞"), lit("inf")
    )


def format_fixed(value: Column, decimals: int = 1) -> Column:
    """Format without thousands separators, rounding the exact binary value half to even: 35.25 becomes 35.2."""
    return _format_number(value, "0." + "0" * decimals if decimals else "0")


def format_shortest(value: Column) -> Column:
    """Format as the shortest decimal string that round-trips, with at least one decimal place."""
    return _format_number(value, "0.0" + "#" * 20)


def label(column: str, unit: str, decimals: int = 1, missing: str = DASH) -> Column:
    """Format a measure with its unit, e.g. `21.5°C`, falling back to `missing` for null or NaN."""
    return coalesce(text(format_fixed(measured(column), decimals), unit), lit(missing))
