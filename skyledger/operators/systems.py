"""Group warnings that are adjacent in space and time into weather systems."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from skyledger.config import NOTIFYING_LEVELS
from skyledger.functions.alerts import rank_to_level, level_rank
from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.times import (
    HOUR,
    period_index,
    period_start,
    filter_valid_event_time,
)
from skyledger.operators.enrich import filter_with_city
from skyledger.operators.skew import lookup_join
from skyledger.runtime import materialize

_NODE_COLUMNS = ("hour", "row", "col")
# Half of a node's 26 neighbour offsets, so each adjacent pair is generated in one direction only.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _wrap_grid_column(column: str) -> str:
    """Return SQL that wraps a half-degree longitude index into the range -360 to 359."""
    return f"pmod({column} + 360, 720) - 360"


def _block_id() -> Column:
    """Return the ID of a node's 2 x 2 x 2 block. All nodes in a block are adjacent to each other."""
    return expr(
        "(shiftright(hour, 1) * 1000 + shiftright(row, 1)) * 1000 + shiftright(col, 1)"
    )


def find_weather_systems(classified: DataFrame) -> DataFrame:
    """Return one row per connected component of nodes (one hour by half a degree) with warning or severe readings."""
    warnings = filter_with_city(classified).filter(
        has_valid_coordinates() & col("alert_level").isin(*NOTIFYING_LEVELS)
    )
    node_columns = alias_columns(
        hour=period_index(col("event_time"), HOUR),
        row=expr("floor(2 * latitude)"),
        col=expr(_wrap_grid_column("floor(2 * longitude)")),
    )
    node_city_stats = materialize(
        filter_valid_event_time(warnings)
        .groupBy(*node_columns, "city")
        .agg(*alias_columns(readings=count("*"), rank=F.max(level_rank())))
        .withColumn("vertex", _block_id())
    )
    nodes = node_city_stats.select(*_NODE_COLUMNS, "vertex").distinct()
    neighbour_sql = ", ".join(
        f"hour + {dh}, row + {dr}, {_wrap_grid_column(f'col + {dc}')}"
        for dh, dr, dc in _FORWARD_NEIGHBOUR_OFFSETS
    )
    neighbours = nodes.selectExpr(
        "vertex AS other",
        f"stack({len(_FORWARD_NEIGHBOUR_OFFSETS)}, {neighbour_sql}) AS (hour, row, col)",
    )
    components = connected_components(
        neighbours.join(nodes, list(_NODE_COLUMNS)).select("vertex", "other")
    )
    return (
        lookup_join(node_city_stats, components, ["vertex"], "left", spread_by=["city"])
        .groupBy(coalesce("component", "vertex"))
        .agg(
            *alias_columns(
                first=F.min(struct(*_NODE_COLUMNS)),
                last_hour=period_start(F.max("hour"), HOUR),
                nodes=count_distinct(*_NODE_COLUMNS),
                cities=count_distinct("city"),
                readings=F.sum("readings"),
                peak_level=rank_to_level(F.max("rank")),
            )
        )
        .select(
            period_start(col("first.hour"), HOUR).alias("first_hour"),
            *alias_columns(
                first_row=col("first.row").cast("int"),
                first_col=col("first.col").cast("int"),
            ),
            *("last_hour", "nodes", "cities", "readings", "peak_level"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated vertex in the (`vertex`, `other`) edges with a representative vertex as its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every vertex merges into
    its neighbour with the lowest hash. This shrinks even a long chain by a constant factor, so the number
    of iterations is logarithmic and each is cheaper than the last.
    """

    def symmetrize_edges(pairs: DataFrame) -> DataFrame:
        symmetric = pairs.filter("vertex != other").selectExpr(
            "stack(2, vertex, other, other, vertex) AS (vertex, other)"
        )
        return materialize(symmetric.distinct())

    edges = symmetrize_edges(edges)
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        vertex_hash, neighbour_hash = (
            xxhash64(name, lit(len(contractions))) for name in ("vertex", "other")
        )
        representative = when(
            vertex_hash < F.min(neighbour_hash), col("vertex")
        ).otherwise(min_by("other", neighbour_hash))
        contraction = materialize(
            edges.groupBy("vertex").agg(representative.alias("component"))
        )
        contractions.append(contraction)
        for _ in range(2):
            edges = edges.join(contraction, "vertex").selectExpr(
                "other AS vertex", "component AS other"
            )
        edges = symmetrize_edges(edges)

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("vertex", "other AS component")
    )
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("vertex AS component", "component AS final")
        labels = contraction.join(final_labels, "component", "left").selectExpr(
            "vertex", "coalesce(final, component) AS component"
        )
    return materialize(labels)
