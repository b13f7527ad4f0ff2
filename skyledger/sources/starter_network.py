"""Seed data for deployments that don't have a station registry yet."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from skyledger.schemas import LANDED_TABLE_SCHEMAS

# City, country, latitude, longitude and IANA time zone, in provider request order.
STATIONS = (
    ("Lagos", "Nigeria", 6.4550, 3.3841, "Africa/Lagos"),
    ("Abuja", "Nigeria", 9.0667, 7.4833, "Africa/Lagos"),
    ("Kano", "Nigeria", 12.0000, 8.5167, "Africa/Lagos"),
    ("Ibadan", "Nigeria", 7.3964, 3.9167, "Africa/Lagos"),
    ("Port Harcourt", "Nigeria", 4.8242, 7.0336, "Africa/Lagos"),
    ("Benin City", "Nigeria", 6.3333, 5.6222, "Africa/Lagos"),
    ("Maiduguri", "Nigeria", 11.8333, 13.1500, "Africa/Lagos"),
    ("Jos", "Nigeria", 9.8965, 8.8583, "Africa/Lagos"),
    ("Enugu", "Nigeria", 6.4525, 7.5105, "Africa/Lagos"),
    ("Kaduna", "Nigeria", 10.5105, 7.4165, "Africa/Lagos"),
    ("Accra", "Ghana", 5.6037, -0.1870, "Africa/Accra"),
    ("Nairobi", "Kenya", -1.2921, 36.8219, "Africa/Nairobi"),
    ("Cape Town", "South Africa", -33.9249, 18.4241, "Africa/Johannesburg"),
    ("Johannesburg", "South Africa", -26.2041, 28.0473, "Africa/Johannesburg"),
    ("Cairo", "Egypt", 30.0444, 31.2357, "Africa/Cairo"),
    ("Addis Ababa", "Ethiopia", 9.0320, 38.7469, "Africa/Addis_Ababa"),
    ("Dakar", "Senegal", 14.7167, -17.4677, "Africa/Dakar"),
)


def land_starter_network(spark: SparkSession, folder: str) -> None:
    """Write the `stations` table and a single poll list of all stations. Fails if either table exists."""
    stations = [
        dict(zip(LANDED_TABLE_SCHEMAS["stations"], station)) for station in STATIONS
    ]
    poll_list = [
        {"list_id": 1, "station_idx": index, "city": row["city"]}
        for index, row in enumerate(stations)
    ]
    for table, rows in (("stations", stations), ("poll_lists", poll_list)):
        spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(
            f"{folder}/{table}.parquet"
        )
