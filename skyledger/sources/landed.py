"""Raw inputs, landed as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import LANDED_TABLE_SCHEMAS, to_ddl
from skyledger.sources.files import Folder

_ROW_GROUP_BYTES = 128 << 20


def read_landed(
    spark: SparkSession, folder: str, table: str, spread: bool = False
) -> DataFrame:
    """Read `<folder>/<table>.parquet`, using its declared schema if it has one.

    Tasks read whole row groups, so a small table may use only one core. Set `spread` to repartition it before
    expensive per-row work. The shuffle is skipped if the scan already uses at least half the cores.
    """
    name = f"{table}.parquet"
    reader = (
        spark.read.schema(to_ddl(LANDED_TABLE_SCHEMAS[table]))
        if table in LANDED_TABLE_SCHEMAS
        else spark.read
    )
    df = reader.parquet(f"{folder}/{name}")
    cores = spark.sparkContext.defaultParallelism
    if not spread or Folder(spark, folder).size_bytes(name) >= cores * _ROW_GROUP_BYTES:
        return df
    nonempty_partitions = (
        df.selectExpr("spark_partition_id() AS task")
        .selectExpr("size(collect_set(task))")
        .first()[0]
    )
    return (
        df.repartition(cores, df.columns[0]) if 2 * nonempty_partitions < cores else df
    )
