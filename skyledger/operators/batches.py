"""Missing stations and KPI snapshots for each delivery batch.

Both are defined over every (city, batch) pair. To avoid a cross join, each reading represents the range
of batches up to its city's next reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, try_divide

from skyledger.functions.alerts import is_alerting
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import measured
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.ordered import (
    Nearest,
    OrderedGroups,
    Span,
    add_global_row_number,
)
from skyledger.operators.skew import lookup_join, total_bytes
from skyledger.operators.stations import Register


class _BatchIndex:
    """Lookup table of observed batches, with a `received` row count and a consecutive `batch_no` starting at 1."""

    def __init__(self, readings: DataFrame) -> None:
        batch_sizes = readings.groupBy("batch_id").agg(count("*").alias("received"))
        self.table = add_global_row_number(batch_sizes, ["batch_id"], "batch_no")
        self.count, self.size_bytes = self.table.agg(
            count("*"), total_bytes(self.table)
        ).first()

    def attach(
        self, df: DataFrame, join_key: str, *columns: str, spread_by: str
    ) -> DataFrame:
        lookup = self.table.select(join_key, *columns)
        return lookup_join(
            df, lookup, [join_key], spread_by=[spread_by], lookup_bytes=self.size_bytes
        )

    def spans(self, readings: DataFrame, starts: DataFrame | None = None) -> DataFrame:
        """Add `batch_no` and `next_no`, the batch number of the city's next reading or one past the last batch.

        Each city in `starts` gets a sentinel row for batch 0.
        """
        groups = OrderedGroups.plan(readings, ["city"], ["batch_id", "seq"])
        with_batch_no = self.attach(readings, "batch_id", "batch_no", spread_by="seq")
        if starts is not None:
            with_batch_no = with_batch_no.unionByName(
                starts.selectExpr("city", "0L AS batch_no"), allowMissingColumns=True
            )
        with_next_no = groups.running(
            with_batch_no, next_no=Nearest(col("batch_no"), Span.AFTER)
        )
        return with_next_no.fillna({"next_no": self.count + 1})


def find_missing_stations(readings: DataFrame, registry: Register) -> DataFrame:
    """Return the stations missing from each batch, flagged `hidden` if the batch still passes the row count check."""
    batches = _BatchIndex(readings)
    spans = batches.spans(
        filter_with_city(readings).select("city", "batch_id", "seq"),
        starts=registry.stations,
    )
    gaps = spans.filter("next_no > batch_no + 1").select("city", "batch_no", "next_no")
    missing = registry.attach(gaps, "country", how="inner", spread_by=()).selectExpr(
        "city", "country", "explode(sequence(batch_no + 1, next_no - 1)) AS batch_no"
    )
    with_batch_id = batches.attach(
        missing, "batch_no", "batch_id", "received", spread_by="city"
    )
    return with_batch_id.select(
        "batch_id",
        "city",
        "country",
        (col("received") >= registry.count).alias("hidden"),
    )


def kpi_timeline(classified: DataFrame) -> DataFrame:
    """Compute the KPIs over every city's latest reading as of each batch.

    A maximum can't be maintained incrementally with additions and retractions. Instead, each reading's span is
    split into aligned blocks of 1, 2, 4, ... batches, as in a segment tree, and each batch aggregates the blocks
    that contain it. A span of n batches needs at most 2 log2(n) blocks, and most need one.
    """
    batches = _BatchIndex(classified)
    metric_columns = alias_columns(
        temperature=measured("temperature_c"),
        wind=measured("wind_speed_kmh"),
        alerting=is_alerting(),
    )
    readings = filter_with_city(classified).select(
        "city", "batch_id", "seq", *metric_columns
    )
    span_blocks = (
        batches.spans(readings)
        .filter("next_no > batch_no")
        .withColumn(
            "height", expr("explode(sequence(0, length(bin(next_no - batch_no)) - 1))")
        )
        .withColumn("first_block", expr("shiftright(batch_no - 1, height) + 1"))
        .withColumn("end_block", expr("shiftright(next_no, height)"))
        .filter("first_block < end_block")
        # Keep a boundary block at this height unless it merges with its sibling into a parent block.
        .selectExpr(
            "*",
            "stack(2, first_block, first_block % 2, end_block - 1, end_block % 2) AS (block, unpaired)",
        )
        .filter("unpaired = 1")
    )
    block_stats = span_blocks.groupBy("height", "block").agg(
        *alias_columns(
            cities=count("*"),
            temperature_sum=F.sum("temperature"),
            temperatures=count("temperature"),
            wind=F.max("wind"),
            alerts=count_if("alerting"),
        )
    )
    return (
        batches.table.withColumn(
            "height", expr(f"explode(sequence(0, {batches.count.bit_length()}))")
        )
        .withColumn("block", expr("shiftright(batch_no, height)"))
        .join(block_stats, ["height", "block"], "left")
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                city_count=coalesce(F.sum("cities"), lit(0)),
                avg_temp_c=try_divide(F.sum("temperature_sum"), F.sum("temperatures")),
                max_wind_kmh=F.max("wind"),
                active_alerts=coalesce(F.sum("alerts"), lit(0)),
            )
        )
    )
