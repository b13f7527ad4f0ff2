"""Near-duplicate vector detection with multi-pass sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to a 64-bit random-hyperplane key, sorts by that key, and compares each vector with the
next `window` vectors: first by Hamming distance, then by cosine similarity. Similar vectors share a long key prefix in
some pass, so they sort close together. In dense regions, a *run* of vectors with the same prefix can exceed the window
and is compared exactly in tiles. Connected components are built from the verified pairs of all windows and runs, and
the links within each component are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    sha1,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.components import connected_components, local_connected_components
from skyledger.llm.groups import with_group_aggregates
from skyledger.llm.linking import ExactDuplicateGroups, links_in_tiles
from skyledger.llm.tasks import map_groups, get_column_type
from skyledger.operators.ordered import add_global_row_number
from skyledger.operators.skew import lookup_join
from skyledger.runtime import materialize, scratch_scope

_KEY_BITS = 64
# Sorted vectors are verified in chunks of this many windows. Adjacent chunks overlap by one window.
_WINDOWS_PER_CHUNK = 8


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.98,
    window: int = 32,
    recall: float = 0.9999,
    block_rows: int = 512,
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Returns one row per id: `n_links` (number of directly linked vectors), `component_id` (the smallest id in its
    connected component), `kept` (whether the id equals `component_id`) and `n_rows`. Pairs below the threshold are never
    linked. The number of passes is chosen to find a pair at the threshold with probability `recall`; see
    `passes_for_recall`. `block_rows` bounds the memory used by exact comparisons, whose cost is quadratic in the
    number of distinct vectors in a dense cluster.

    Vectors are compared only if they have the same dimension and, when `label_col` is set, the same label. Rows with
    a null id, label or vector are never linked, nor are vectors that are empty, all zero or contain null, NaN or
    infinity. Identical vectors are always linked. Rows with the same id count as one. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window must be positive"
        )
    space = _VectorSpace(
        (
            "float32"
            if get_column_type(vectors, vector_col) == "array<float>"
            else "float64"
        ),
        threshold,
    )
    label = col(label_col) if label_col else lit(0)
    packed = vectors.select(
        *alias_columns(id=col(id_col), label=label, vector=space.pack(col(vector_col)))
    )
    content = struct(
        *alias_columns(
            scope=xxhash64("label", length("vector")), digest=unhex(sha1("vector"))
        )
    )
    hashed = packed.withColumn(
        "content", when(expr("label IS NOT NULL AND vector IS NOT NULL"), content)
    )

    with scratch_scope(vectors.sparkSession) as keep:
        duplicate_groups = ExactDuplicateGroups.collapse(
            hashed.selectExpr("id", "content", "content.scope AS detail")
        )
        nodes = materialize(_with_vectors(duplicate_groups.nodes, hashed))
        max_scope_size = (
            nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        num_passes = passes_for_recall(max_scope_size, threshold, window, recall)
        sorted_keys = _build_sorted_lsh_keys(nodes, space, num_passes)
        candidates = _find_candidates(
            sorted_keys, window, _max_hamming_distance(threshold, recall)
        )
        components = connected_components(
            _verify_candidates(
                candidates.join(nodes.select("node", "vector"), "node"), space, window
            )
        )
        runs = _find_oversized_runs(
            sorted_keys, components, _prefix_bits(max_scope_size, window), window
        )
        run_links = links_in_tiles(
            _pair_blocks_in_runs(nodes, runs, block_rows), ["vector"], space.links
        )
        components = connected_components(
            run_links.select("node", "other").union(components)
        )
        links = links_in_tiles(
            _pair_blocks_in_components(nodes, components, block_rows),
            ["vector"],
            space.links,
        )
        return keep(duplicate_groups.report(links, components, id_col))


def passes_for_recall(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to compare a pair at the threshold with probability `recall`.

    Two vectors match on a key bit with probability 1 - angle / pi. A pass compares them if their prefixes match and
    their keys are within the Hamming distance limit, regardless of how many other vectors share that prefix.
    """
    recall_per_pass = recall * (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass))


def _prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length that splits uniformly distributed vectors into runs of at most a quarter window."""
    return min(
        max(math.ceil(math.log2(max(num_vectors, 1) * 4 / window)), 1), _KEY_BITS
    )


def _max_hamming_distance(threshold: float, recall: float) -> int:
    """Return the Hamming distance that the keys of a pair at the threshold stay within with probability `recall`."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(_KEY_BITS, bits)
        * flip_prob**bits
        * (1 - flip_prob) ** (_KEY_BITS - bits)
        for bits in range(_KEY_BITS)
    )
    return sum(cumulative_prob < recall for cumulative_prob in accumulate(pmf))


@dataclass(frozen=True)
class _VectorSpace:
    """Operations on vectors serialized as raw bytes."""

    dtype: str
    threshold: float

    def pack(self, vector: Column) -> Column:
        """Serialize a vector to bytes, or return null if it cannot be normalized."""

        @arrow_udf("binary")
        def pack_vectors(batch: pa.Array) -> pa.Array:
            values = batch.flatten().to_numpy(zero_copy_only=False).astype(self.dtype)
            offsets = np.append(0, np.cumsum(batch.value_lengths().fill_null(0)))

            def any_per_vector(mask: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(mask))[offsets]) > 0

            buffers = [
                None,
                pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
                pa.py_buffer(values),
            ]
            is_valid = any_per_vector(values != 0) & ~any_per_vector(
                ~np.isfinite(values)
            )
            return pc.if_else(
                is_valid, pa.Array.from_buffers(pa.binary(), len(batch), buffers), None
            )

        return pack_vectors(vector.cast("array<double>"))

    def directions(self, packed: Sequence[bytes]) -> np.ndarray:
        """Return the vectors as L2-normalized rows. Prescaling by a power of two is exact and prevents overflow."""
        matrix = (
            np.frombuffer(b"".join(packed), self.dtype)
            .reshape(len(packed), -1)
            .astype(np.float64)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def links(self, packed: Sequence[bytes]) -> np.ndarray:
        unit_vectors = self.directions(packed)
        return unit_vectors @ unit_vectors.T >= self.threshold

    def sort_keys(self, vector: Column, num_passes: int) -> Column:
        """Compute one LSH key per pass from the signs of the hyperplane projections, most significant bit first."""

        @arrow_udf("array<long>")
        def projection_keys(batch: pa.Array) -> pa.Array:
            sizes = pc.binary_length(batch).to_numpy()
            keys = np.empty((len(batch), num_passes), np.int64)
            for size in np.unique(sizes):
                size_mask = sizes == size
                unit_vectors = self.directions(batch.filter(size_mask).to_pylist())
                for pass_no in range(num_passes):
                    planes = np.random.default_rng(pass_no).standard_normal(
                        (unit_vectors.shape[1], _KEY_BITS)
                    )
                    keys[size_mask, pass_no] = (
                        np.packbits(unit_vectors @ planes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                    )
            return pa.array(list(keys), pa.list_(pa.int64()))

        return projection_keys(vector)


def _with_vectors(nodes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each node to its input vector. Exact deduplication uses only the digest, which saves a shuffle."""
    join_keys = ["node", "content"]
    joined = vectors.selectExpr("id AS node", "content", "vector").join(
        nodes.select(*join_keys, "copies"), join_keys
    )
    return joined.dropDuplicates(join_keys).select(
        "node", "copies", "content.scope", "vector"
    )


def _build_sorted_lsh_keys(
    nodes: DataFrame, space: _VectorSpace, num_passes: int
) -> DataFrame:
    """Return each node's LSH `key` per pass, with a global row number (`place`) ordered by pass, scope and key."""
    keys = nodes.select(
        "node",
        "scope",
        posexplode(space.sort_keys(col("vector"), num_passes)).alias("pass_no", "key"),
    )
    return add_global_row_number(keys, ["pass_no", "scope", "key", "node"], "place")


def _find_candidates(
    sorted_keys: DataFrame, window: int, max_distance: int
) -> DataFrame:
    """Return the chunk id (`stretch`), `place` and `node` of each row with a similar key within its window.

    Only keys are sorted and compared here, which avoids shuffling most vectors once per pass.
    """

    def filter_by_hamming_distance(chunk: Iterator[tuple]) -> Iterator[tuple]:
        rows = list(chunk)
        keys = np.array([row[-1] for row in rows], np.int64).view(np.uint64)
        is_candidate = np.zeros(len(rows), bool)
        for offset in range(1, min(window + 1, len(rows))):
            is_similar = (
                np.bitwise_count(keys[:-offset] ^ keys[offset:]) <= max_distance
            )
            is_candidate[:-offset] |= is_similar
            is_candidate[offset:] |= is_similar
        return (rows[index][:-1] for index in np.flatnonzero(is_candidate))

    chunk_size = window * _WINDOWS_PER_CHUNK
    chunk_index = expr(
        f"explode(array_distinct(array(place div {chunk_size}, (place + {window}) div {chunk_size})))"
    )
    overlapping = sorted_keys.withColumn("number", chunk_index)
    chunk_id = xxhash64("pass_no", "scope", "number")
    chunks = overlapping.select(
        *alias_columns(group=chunk_id, stretch=chunk_id), "place", "node", "key"
    )
    schema = f"stretch long, place long, node {get_column_type(sorted_keys, 'node')}"
    return map_groups(chunks, ["group"], ["place"], filter_by_hamming_distance, schema)


def _verify_candidates(
    candidates: DataFrame, space: _VectorSpace, window: int
) -> DataFrame:
    """Verify candidates by cosine similarity and return at most one edge per sorted row.

    The edges form the same connected components as the verified pairs of all passes.
    """

    def verify_chunk(chunk: Iterator[tuple]) -> Iterator[tuple]:
        _, node_ids, packed = zip(*chunk)
        unit_vectors = space.directions(packed)
        is_match = np.zeros((len(unit_vectors), window + 1), bool)
        for offset in range(1, min(window + 1, len(unit_vectors))):
            is_match[:-offset, offset] = (
                np.einsum("ij,ij->i", unit_vectors[:-offset], unit_vectors[offset:])
                >= space.threshold
            )
        left_indices, offsets = np.nonzero(is_match)
        id_order = sorted(range(len(node_ids)), key=node_ids.__getitem__)
        rank = np.argsort(id_order)
        roots = local_connected_components(
            len(node_ids), rank[left_indices], rank[left_indices + offsets]
        )
        return (
            (node_ids[id_order[index]], node_ids[id_order[root]])
            for index, root in enumerate(roots)
            if index != root
        )

    schema = "node {0}, other {0}".format(get_column_type(candidates, "node"))
    return map_groups(
        candidates.select("stretch", "place", "node", "vector"),
        ["stretch"],
        ["place"],
        verify_chunk,
        schema,
    )


def _find_oversized_runs(
    sorted_keys: DataFrame, components: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return each `node` in a `run` longer than the window, with its current `component`."""
    prefix = shiftrightunsigned("key", _KEY_BITS - prefix_bits)
    runs = sorted_keys.select("node", xxhash64("pass_no", "scope", prefix).alias("run"))
    oversized_runs = materialize(
        runs.groupBy("run").count().filter(col("count") > window).select("run")
    )
    members = lookup_join(runs, oversized_runs, ["run"], spread_by=["node"])
    labelled = lookup_join(members, components, ["node"], "left", spread_by=())
    return materialize(
        labelled.select("run", "node", coalesce("component", "node").alias("component"))
    )


def _pair_blocks_in_runs(
    nodes: DataFrame, runs: DataFrame, block_rows: int
) -> DataFrame:
    """Split each run into blocks and pair them so that all nodes in different components are compared.

    Nodes in a run's largest component are already connected. They are assigned the last blocks and paired only with
    the blocks of other components, so a run with a single component needs no comparisons.
    """
    component_sizes = runs.groupBy("run", "component").agg(count("*").alias("size"))
    run_stats = component_sizes.groupBy("run").agg(
        *alias_columns(total=F.sum("size"), largest=F.max(struct("size", "component")))
    )
    multi_component_runs = run_stats.filter("total > largest.size").selectExpr(
        "run",
        "largest.component AS main",
        f"ceil(largest.size / {block_rows}) AS main_blocks",
        f"ceil((total - largest.size) / {block_rows}) AS other_blocks",
    )
    members = lookup_join(
        runs, materialize(multi_component_runs), ["run"], spread_by=["node"]
    ).join(nodes, "node")
    in_main = expr("component = main")
    node_hash = xxhash64("node")
    other_blocks = col("other_blocks")
    block_id = xxhash64(
        "run",
        when(in_main, other_blocks + pmod(node_hash, "main_blocks")).otherwise(
            pmod(node_hash, other_blocks)
        ),
    )
    partner_indices = expr(
        "sequence(0L, other_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    partner_ids = transform(partner_indices, lambda index: xxhash64("run", index))
    return members.select(
        "node",
        "copies",
        "vector",
        *alias_columns(block=block_id, partner=explode(partner_ids)),
    )


def _pair_blocks_in_components(
    nodes: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Split each component into blocks and pair each node with every block of its component."""
    members = components.union(components.select("component", "component").distinct())
    with_block_counts = with_group_aggregates(
        members, ["component"], ["node"], blocks=ceil(count("*") / block_rows)
    )
    partner_ids = transform(
        expr("sequence(0L, blocks - 1)"), lambda index: xxhash64("component", index)
    )
    block_id = xxhash64("component", pmod(xxhash64("node"), "blocks"))
    return with_block_counts.join(nodes, "node").select(
        "node",
        "copies",
        "vector",
        *alias_columns(block=block_id, partner=explode(partner_ids)),
    )
