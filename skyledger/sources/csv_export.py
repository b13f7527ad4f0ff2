"""CSV exports in the RFC 4180 dialect, which Spark's defaults don't follow."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import as_utc
from skyledger.schemas import Schema, to_ddl, create_empty_df

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
_NULL_IF_BLANK_EXPRS = {
    "string": "nullif(`{0}`, '') AS `{0}`",
    "double": "nanvl(`{0}`, NULL) AS `{0}`",
}


def export_csv(
    df: DataFrame, order_by: Sequence[str], folder: str, table_name: str, now: datetime
) -> str | None:
    """Write sorted rows to `<table_name>_<date>_<time>.csv` and return the path, or None if `df` is empty.

    The export is a folder of part files, each with a header, named in sort order. Nulls, NaNs and empty
    strings are all written as empty fields. If the export already exists, raises without modifying it.
    """
    if df.isEmpty():
        return None
    path = f"{folder.rstrip('/')}/{table_name}_{as_utc(now):%Y%m%d_%H%M%S}.csv"
    select_exprs = [
        _NULL_IF_BLANK_EXPRS.get(dtype, "`{0}`").format(name)
        for name, dtype in df.dtypes
    ]
    df.orderBy(*order_by).selectExpr(*select_exprs).write.options(**_CSV_OPTIONS).csv(
        path
    )
    return path


def read_export(spark: SparkSession, path: str | None, schema: Schema) -> DataFrame:
    """Read the path returned by `export_csv`. Malformed rows fail the read instead of being parsed as nulls."""
    if path is None:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
