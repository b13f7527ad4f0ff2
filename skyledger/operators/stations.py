"""Station registry for enriching rows with station metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from skyledger.functions.zones import is_iana_zone, to_java_zone_id
from skyledger.operators.skew import lookup_join, total_bytes


@dataclass(frozen=True)
class Register:
    """The `stations` table with precomputed statistics for job planning.

    `zones` lists only the valid IANA zones in use, so its size is bounded by the time zone database.
    """

    stations: DataFrame
    count: int
    size_bytes: int
    zones: tuple[str, ...]

    @classmethod
    def of(cls, stations: DataFrame) -> Register:
        zone = col("zone_name")
        count, size_bytes, zones = stations.agg(
            F.count("*"),
            total_bytes(stations),
            collect_set(when(is_iana_zone(zone), zone)),
        ).first()
        return cls(stations, count, size_bytes, tuple(sorted(zones)))

    def clock_zone(self) -> Column:
        """Return the station's Spark-compatible time zone ID, or null if the zone is missing or invalid."""
        zone_name = col("zone_name")
        return when(zone_name.isin(list(self.zones)), to_java_zone_id(zone_name))

    def attach(
        self,
        df: DataFrame,
        *columns: Column | str,
        how: str = "left",
        spread_by: Sequence[str] = ("seq",),
    ) -> DataFrame:
        """Join the given station columns to `df` on an exact `city` match."""
        station_lookup = self.stations.select("city", *columns)
        return lookup_join(
            df,
            station_lookup,
            ["city"],
            how,
            spread_by=spread_by,
            lookup_bytes=self.size_bytes,
        )
