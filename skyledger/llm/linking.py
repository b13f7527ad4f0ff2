"""Shared similarity join utilities: exact deduplication, tiled link counting and per-id results.

Rows with identical content are collapsed into one *node*. Candidate nodes are assigned to *blocks* of bounded size,
and a *tile* compares two blocks, or one block with itself. A tile returns one row per linked node rather than per
pair, so a large cluster of near-duplicates produces many evenly sized tasks and little output.

A cluster's *core* is the set of nodes within half the distance threshold of a *pivot* node. By the triangle inequality,
any two core nodes are linked, so they are compared only with the pivot and with nodes outside the core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.components import local_connected_components
from skyledger.llm.groups import (
    aggregate_groups,
    join_group_aggregates,
    salt,
    with_group_aggregates,
)
from skyledger.llm.tasks import map_groups, get_column_type
from skyledger.operators.skew import lookup_join
from skyledger.runtime import materialize

# Added to a core's minimum similarity so that floating-point error can't link a pair below the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ExactDuplicateGroups:
    """Rows grouped by identical content.

    `members` has one row per id. `nodes` has one row per distinct content, with `node` (its smallest id), `copies`
    and `detail`.
    """

    members: DataFrame
    nodes: DataFrame

    @classmethod
    def collapse(cls, df: DataFrame) -> ExactDuplicateGroups:
        """Group rows of `id`, `content` and `detail` by content. Rows with a null id or content belong to no node.

        When rows share an id, the one with the smallest content is used as the representative.
        """
        representative = F.min(
            when(
                expr("id IS NOT NULL AND content IS NOT NULL"),
                struct("content", "detail"),
            )
        )
        by_id = df.groupBy("id").agg(
            *alias_columns(n_rows=count("*"), chosen=representative)
        )
        members = materialize(by_id.select("id", "n_rows", "chosen.*"))
        aggregates = {
            "node": F.min("id"),
            "copies": count("*"),
            "detail": min_by("detail", "id"),
        }
        nodes = aggregate_groups(
            members.filter("content IS NOT NULL"), ["content"], ["id"], **aggregates
        )
        return cls(members.drop("detail"), materialize(nodes))

    def report(self, links: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
        """Return one row per id with `n_links`, `component_id`, `kept` and `n_rows` (the id's input row count)."""
        link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
        nodes = (
            self.nodes.drop("detail")
            .join(link_counts, "node", "left")
            .join(components, "node", "left")
        )
        component = coalesce("component", "node", "id")
        return join_group_aggregates(
            self.members, nodes, ["content"], ["id"], "left"
        ).select(
            col("id").alias(id_col),
            expr("coalesce(copies - 1, 0) + coalesce(linked, 0)").alias("n_links"),
            *alias_columns(
                component_id=component, kept=component.eqNullSafe(col("id"))
            ),
            "n_rows",
        )


def find_cores(
    clusters: DataFrame,
    values: DataFrame,
    make_predicate: Callable[..., Callable[..., bool]],
) -> DataFrame:
    """Filter rows of `node`, `copies` and `pivot` to the nodes in their pivot's core.

    `values` has one `value` per `node`, including pivots. `make_predicate` takes a pivot's value and returns a predicate
    for core membership. Each cluster is split by salt (`share`), and the pivot is replicated to each salted group so
    that its rows can be streamed.
    """

    def filter_core_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
        pivot, _, pivot_value = next(rows)
        is_in_core = make_predicate(pivot_value)
        return (
            (node, copies, pivot) for node, copies, value in rows if is_in_core(value)
        )

    members = clusters.select(
        "node", "copies", "pivot", salt(clusters, ["node"]).alias("share")
    )
    # Setting `copies` to 0 sorts the pivot first in each salted group.
    pivots = members.selectExpr(
        "pivot AS node", "0L AS copies", "pivot", "share"
    ).distinct()
    with_values = lookup_join(values, members.union(pivots), ["node"], spread_by=())
    salted_groups = with_values.select("pivot", "share", "node", "copies", "value")
    schema = "node {0}, copies long, pivot {0}".format(
        get_column_type(clusters, "node")
    )
    return materialize(
        map_groups(
            salted_groups, ["pivot", "share"], ["copies"], filter_core_nodes, schema
        )
    )


def count_core_links(cores: DataFrame) -> DataFrame:
    """Count the links within each core from `find_cores`. The output schema matches `links_in_tiles`."""
    with_totals = with_group_aggregates(
        cores, ["pivot"], ["node"], total=F.sum("copies"), other=F.min("node")
    )
    return with_totals.selectExpr("node", "total - copies AS linked", "other")


def links_in_tiles(
    tile_inputs: DataFrame,
    payload_cols: Sequence[str],
    compare: Callable[..., np.ndarray],
) -> DataFrame:
    """Count links per tile, given one row of `node`, `copies`, `block` and payload per node and `partner` block.

    `compare` takes a tile's values, one sequence per payload column, and returns the adjacency matrix of its nodes.
    The result has one row per tile and linked `node`, with `linked` (the number of rows it links to in that tile) and
    `other` (the smallest reachable node). Each pair is compared in at most one tile, so the summed counts are exact.
    """

    def count_links(tile: Iterator[tuple]) -> Iterator[tuple]:
        nodes, copies, blocks, partners, *values = zip(*tile)
        adjacency = compare(*values) & np.equal.outer(partners, blocks)
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ np.array(copies)
        roots = local_connected_components(len(nodes), *np.nonzero(np.triu(adjacency)))
        return (
            (nodes[index], int(link_counts[index]), nodes[roots[index]])
            for index in np.flatnonzero(link_counts)
        )

    tiles = tile_inputs.select(
        *alias_columns(
            low=least("block", "partner"), high=greatest("block", "partner")
        ),
        *("node", "copies", "block", "partner", *payload_cols),
    )
    node_type = get_column_type(tile_inputs, "node")
    return map_groups(
        tiles,
        ["low", "high"],
        ["node"],
        count_links,
        f"node {node_type}, linked long, other {node_type}",
    )
