"""SparkSession setup with defaults tuned for this library. None of the settings affect results."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that allow predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One consumer batch generates more classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The library adds no artifacts, and per-session class loaders make every stream recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark re-renders the plan after every AQE stage, which is cheaper in simple mode.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        # A small shuffle can still produce hundreds of files, which a single task would write sequentially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Listing local folders on the driver is faster than launching a job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without Hadoop's native library, every new file spawns a process to set permissions. VFORK makes that cheap.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        ),
    }
