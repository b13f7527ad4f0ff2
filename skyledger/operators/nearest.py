"""Exact nearest-neighbour search between cities."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    xxhash64,
)

from skyledger.config import MAX_LAG
from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import (
    great_circle_km,
    has_valid_coordinates,
    cartesian_coordinates,
)
from skyledger.functions.measures import measured
from skyledger.functions.times import filter_valid_event_time
from skyledger.operators.current import is_stale
from skyledger.operators.skew import lookup_join, estimate_size_bytes
from skyledger.runtime import materialize

_AXES = "xyz"
# Each level splits a grid cell in four along each axis. For a 100 km search, the finest cells are about 1 cm wide.
_MAX_DEPTH = 12
# Stop subdividing and compute exact distances once no candidate cell has more points than this.
_SPLIT_THRESHOLD = 64
# Tolerance for rounding errors, so that ties are not pruned.
_TOLERANCE_KM = 1e-6


def find_nearest_fresh(
    current: DataFrame,
    now: datetime,
    radius_km: float = 100.0,
    max_lag: timedelta = MAX_LAG,
) -> DataFrame:
    """For each stale city, return the nearest fresh city within the radius and its temperature, or nulls."""
    cities = materialize(
        filter_valid_event_time(current.filter(has_valid_coordinates()))
        .withColumns(
            {
                "temperature_c": measured("temperature_c"),
                "stale": is_stale(now, max_lag),
                **cartesian_coordinates(),
            }
        )
        .select("city", "latitude", "longitude", "temperature_c", "stale", *_AXES)
    )
    stale_cities = cities.filter("stale").select(
        "city", "latitude", "longitude", *_AXES
    )
    # Ties are broken by name, so keep only the first fresh city at each location.
    fresh_cities = (
        cities.filter("NOT stale")
        .groupBy(*_AXES)
        .agg(
            *(
                min_by(name, "city").alias(f"fresh_{name}")
                for name in ("city", "latitude", "longitude", "temperature_c")
            )
        )
    )
    distance = great_circle_km(
        *map(col, ("latitude", "longitude", "fresh_latitude", "fresh_longitude"))
    )
    neighbour = struct("fresh_city", "distance_km", "fresh_temperature_c")
    nearest = (
        _find_candidate_pairs(stale_cities, materialize(fresh_cities), radius_km)
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .groupBy("city")
        .agg(
            min_by(neighbour, struct(F.round("distance_km", 9), "fresh_city")).alias(
                "answer"
            )
        )
    )
    return stale_cities.join(nearest, "city", "left").select("city", "answer.*")


def _find_candidate_pairs(
    query_points: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each query point with a small set of candidates that includes its nearest target within the radius.

    Stations cluster around capitals, so joining all points in neighbouring cells would be quadratic. Instead,
    each query point descends a hierarchical 3D grid, pruning cells whose minimum distance exceeds another
    cell's maximum distance. Euclidean distance ranks points in the same order as great-circle distance.
    """
    min_cell_km = 2 * radius_km / 4**_MAX_DEPTH

    def cell_index_sql(coordinate: str, depth: int) -> str:
        return f"shiftright(floor(({coordinate}) / {min_cell_km!r}D), {2 * (_MAX_DEPTH - depth)})"

    def cell_hash(depth: int) -> Column:
        return expr(
            f"xxhash64({', '.join(cell_index_sql(axis, depth) for axis in _AXES)})"
        )

    frontier = query_points
    for axis in _AXES:
        index_range_sql = f"sequence({cell_index_sql(f'{axis} - {radius_km}D', 0)}, {cell_index_sql(f'{axis} + {radius_km}D', 0)})"
        frontier = frontier.withColumn(f"{axis}_index", explode(expr(index_range_sql)))
    frontier = frontier.select(
        *query_points.columns,
        xxhash64(*(f"{axis}_index" for axis in _AXES)).alias("cube"),
    )

    # There are never more occupied cells than targets, so one size estimate covers every level.
    size_bytes = 2 * estimate_size_bytes(targets)
    bounds = [
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in _AXES
        for agg_name in ("min", "max")
    ]
    cell_aggs = [count("*").alias("points"), *bounds]
    for depth in range(1, _MAX_DEPTH + 1):
        bounding_boxes = targets.groupBy(
            *alias_columns(cube=cell_hash(depth - 1), part=cell_hash(depth))
        ).agg(*cell_aggs)
        child_cells = lookup_join(
            frontier,
            bounding_boxes,
            ["cube"],
            spread_by=["city"],
            lookup_bytes=size_bytes,
        )
        candidate_cells = materialize(
            _prune_boxes(child_cells, radius_km).selectExpr(
                *query_points.columns, "part AS cube", "points"
            )
        )
        frontier = candidate_cells.drop("points")
        if candidate_cells.filter(col("points") > _SPLIT_THRESHOLD).isEmpty():
            break
    indexed_targets = targets.withColumn("cube", cell_hash(depth)).drop(*_AXES)
    return lookup_join(
        frontier, indexed_targets, ["cube"], spread_by=["city"], lookup_bytes=size_bytes
    )


def _prune_boxes(boxes: DataFrame, radius_km: float) -> DataFrame:
    """Drop bounding boxes whose minimum distance to the query point exceeds the radius or another box's maximum."""

    def euclidean_distance(axis_template: str) -> Column:
        return sqrt(
            expr(" + ".join(f"pow({axis_template.format(axis)}, 2)" for axis in _AXES))
        )

    min_distance = euclidean_distance("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    max_distance = euclidean_distance("greatest({0} - min_{0}, max_{0} - {0})")
    upper_bound = least(
        F.min(max_distance).over(Window.partitionBy("city")), lit(radius_km)
    )
    return boxes.withColumn("certain_km", upper_bound).filter(
        min_distance <= col("certain_km") + _TOLERANCE_KM
    )
