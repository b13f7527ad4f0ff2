"""Jaccard similarity self-join on word n-grams using MinHash LSH banding (Broder, 1997).

Documents that match on all rows of a band share a *bucket* and become candidates, which are verified against their
full n-gram sets. Candidate pairs are never materialized: documents are assigned to blocks, and only blocks that
share a bucket are compared in a tile. Comparisons between blocks of the same core are skipped (see `linking`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    mode,
    pmod,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.components import connected_components
from skyledger.llm.groups import (
    aggregate_groups,
    join_group_aggregates,
    with_group_aggregates,
)
from skyledger.llm.linking import (
    ROUNDING_TOLERANCE,
    ExactDuplicateGroups,
    find_cores,
    count_core_links,
    links_in_tiles,
)
from skyledger.llm.tasks import map_values
from skyledger.operators.skew import lookup_join
from skyledger.runtime import materialize, scratch_scope

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# N-gram matrices are built in batches of this size to bound their memory regardless of text length.
_NGRAM_BATCH_SIZE = 2_048
# Approximate maximum number of documents per block, even for very short texts.
_BLOCK_DOCUMENTS = 512


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters for a MinHash signature of `bands` * `rows` values."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the banding with the most rows (fewest false positives) that reaches `recall` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def jaccard_join(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_hashes: int = 256,
    block_grams: int = 1 << 18,
) -> DataFrame:
    """Link documents whose sets of word `n`-grams have a Jaccard similarity of at least `threshold`.

    Returns one row per id: `n_links` (number of directly linked documents), `component_id` (the smallest id in its
    connected component), `kept` (whether the id equals `component_id`) and `n_rows`. Pairs below the threshold are never
    linked. A pair at the threshold is found with probability `recall`, more similar pairs with higher probability,
    and identical sets always. Bucket sizes are not capped; `block_grams` only bounds the n-grams on each side of a tile.

    Texts are lowercased and split on whitespace. A text with fewer than `n` words is a single n-gram. Rows with a null
    id or a null or blank text are never linked. Texts are never truncated. Rows with the same id count as one
    document. Other columns are ignored, and empty input returns an empty result.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    texts = docs.select(
        *alias_columns(id=col(id_col), text=col(text_col), version=xxhash64(text_col))
    )
    signatures = texts.select(
        "id", "version", _minhash_signature(col("text"), n, banding).alias("signed")
    )
    hashed = signatures.select(
        "id",
        "signed.content",
        struct("version", "signed.grams", "signed.buckets").alias("detail"),
    )

    def verify_tile(
        buckets: Sequence[list[int]], tile_texts: Sequence[str]
    ) -> np.ndarray:
        is_candidate = (
            _pairwise_intersection_sizes(
                [np.array(doc_buckets) for doc_buckets in buckets]
            )
            > 0
        )
        ngram_sets = [hash_ngrams(text, n) for text in tile_texts]
        intersection_sizes = _pairwise_intersection_sizes(ngram_sets)
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        return is_candidate & (
            intersection_sizes / (np.add.outer(sizes, sizes) - intersection_sizes)
            >= threshold
        )

    def make_core_predicate(pivot_text: str) -> Callable[[str], bool]:
        pivot_ngrams = hash_ngrams(pivot_text, n)
        min_similarity = (1 + threshold) / 2 + ROUNDING_TOLERANCE
        return (
            lambda text: _jaccard_similarity(hash_ngrams(text, n), pivot_ngrams)
            >= min_similarity
        )

    with scratch_scope(docs.sparkSession) as keep:
        duplicate_groups = ExactDuplicateGroups.collapse(hashed)
        candidates = _find_candidates(
            duplicate_groups.nodes.select("node", "copies", "detail.*"), block_grams
        )
        with_cluster_load = with_group_aggregates(
            candidates, ["pivot"], ["node"], crowd_load=F.sum("load")
        )
        large_clusters = materialize(
            with_cluster_load.filter(col("crowd_load") > block_grams).select(
                "node", "copies", "pivot"
            )
        )
        cluster_nodes = candidates.join(
            large_clusters.selectExpr("explode(array(node, pivot)) AS node").distinct(),
            "node",
        )
        cores = find_cores(
            large_clusters,
            _get_node_texts(cluster_nodes, texts).selectExpr("node", "text AS value"),
            make_core_predicate,
        )
        blocks = _assign_blocks(candidates, cores, block_grams)
        tile_inputs = (
            _get_node_texts(candidates, texts)
            .join(blocks, "node")
            .join(_find_partner_blocks(blocks), "node")
        )
        links = materialize(
            links_in_tiles(tile_inputs, ["buckets", "text"], verify_tile).union(
                count_core_links(cores)
            )
        )
        return keep(duplicate_groups.report(links, connected_components(links), id_col))


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **join_options
) -> DataFrame:
    """Keep one row with the smallest id per `jaccard_join` component. All columns and all null-id rows are preserved."""
    components = jaccard_join(docs, id_col=id_col, **join_options)
    duplicate_ids = components.filter("NOT kept OR n_rows > 1").select(id_col)
    repeated_canonical_ids = components.filter("kept AND n_rows > 1").select(id_col)
    unique_docs = lookup_join(docs, duplicate_ids, [id_col], "left_anti", spread_by=())
    # Only rows with repeated ids are shuffled for deduplication.
    deduplicated_docs = lookup_join(
        docs, repeated_canonical_ids, [id_col], "left_semi", spread_by=()
    ).dropDuplicates([id_col])
    return unique_docs.union(deduplicated_docs).select(
        *(f"`{name}`" for name in docs.columns)
    )


def hash_ngrams(text: str | None, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, (text or "").lower().split())),
        np.uint64,
    )
    if not len(word_hashes):
        return word_hashes
    hashes = np.zeros(max(len(word_hashes) - n + 1, 1), np.uint64)
    for offset in range(min(n, len(word_hashes))):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _minhash_signature(text: Column, n: int, banding: LshBanding) -> Column:
    """Return the n-gram set's digest, its size and one LSH bucket per band, or null if the text has no words."""
    num_hashes = banding.bands * banding.rows
    masks, multipliers = np.random.default_rng(0).integers(
        1 << 32, size=(2, num_hashes), dtype=np.uint32
    )
    multipliers |= 1
    band_seeds = np.arange(banding.bands, dtype=np.uint64) * _HASH_MULTIPLIER

    def compute_signature(value: str | None) -> tuple | None:
        ngrams = hash_ngrams(value, n)
        if not len(ngrams):
            return None
        min_hashes = np.full(num_hashes, (1 << 32) - 1, np.uint32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            permuted = (
                ngrams[start : start + _NGRAM_BATCH_SIZE, None].astype(np.uint32)
                ^ masks
            )
            permuted *= multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        buckets = band_seeds
        for row in min_hashes.reshape(banding.rows, -1):
            buckets = (buckets ^ row) * _HASH_MULTIPLIER
        return (
            xxhash.xxh3_128_digest(ngrams.tobytes()),
            len(ngrams),
            buckets.view(np.int64),
        )

    return map_values(
        text, compute_signature, "content binary, grams long, buckets array<long>"
    )


def _find_candidates(nodes: DataFrame, block_grams: int) -> DataFrame:
    """Return the nodes that share a bucket, with their shared `buckets` and their `load` (weight for block sizing).

    A node's `anchor` is its largest bucket, and its `pivot` is the most frequent minimum node id across its buckets.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = with_group_aggregates(
        node_buckets, ["bucket"], ["node"], size=count("*"), smallest=F.min("node")
    ).filter("size > 1")
    candidates = shared_buckets.groupBy("node").agg(
        *alias_columns(
            anchor=F.max(struct("size", "bucket"))["bucket"],
            buckets=collect_set("bucket"),
        ),
        mode("smallest", deterministic=True).alias("pivot"),
    )
    load = greatest("grams", lit(math.ceil(block_grams / _BLOCK_DOCUMENTS)))
    return materialize(
        candidates.join(
            nodes.select("node", "copies", "version", load.alias("load")), "node"
        )
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = ["node", "version"]
    matched = lookup_join(
        texts.withColumnRenamed("id", "node"),
        nodes.select(join_keys),
        join_keys,
        "left_semi",
        spread_by=(),
    )
    return matched.select("node", "text").dropDuplicates(["node"])


def _assign_blocks(
    candidates: DataFrame, cores: DataFrame, block_grams: int
) -> DataFrame:
    """Assign each candidate a `block` and a block range (`party`): all blocks of its core, or else just its own block.

    Core nodes are grouped by core and other nodes by anchor, so most near-duplicates are compared in one tile instead
    of once per band. Each group (`family`) is split into as many blocks as its n-gram count requires.
    """
    in_core = col("core").isNotNull()
    with_cores = candidates.join(
        cores.select("node", xxhash64("pivot").alias("core")), "node", "left"
    )
    with_group_keys = with_cores.withColumn("family", coalesce("core", "anchor"))
    with_block_counts = with_group_aggregates(
        with_group_keys, ["family"], ["node"], blocks=ceil(F.sum("load") / block_grams)
    )
    block_index = pmod(xxhash64("node"), "blocks")
    first = when(in_core, 0).otherwise(block_index)
    last = when(in_core, col("blocks") - 1).otherwise(block_index)
    block_range = struct(
        "family", *alias_columns(first=first, last=last, is_core=in_core)
    )
    block_cols = alias_columns(block=xxhash64("family", block_index), party=block_range)
    return materialize(
        with_block_counts.select("node", "copies", "buckets", *block_cols)
    )


def _find_partner_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each `node` with every `partner` block in the block ranges containing its candidates, except its own core."""
    node_buckets = blocks.select(
        "node", "block", "party", explode("buckets").alias("bucket")
    )
    bucket_blocks = node_buckets.groupBy("bucket", "block", "party").agg(
        collect_list("node").alias("nodes")
    )
    bucket_salts = aggregate_groups(bucket_blocks, ["bucket"], ["block"])
    partner_ranges = (
        bucket_blocks.selectExpr("bucket", "party AS met")
        .distinct()
        .join(bucket_salts, "bucket")
    )
    pairs = join_group_aggregates(bucket_blocks, partner_ranges, ["bucket"], ["block"])
    pairs_to_compare = pairs.filter(
        "party != met OR (size(nodes) > 1 AND NOT party.is_core)"
    )
    tiles = pairs_to_compare.groupBy("block", "met").agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    partner = expr(
        "explode(transform(sequence(met.first, met.last), number -> xxhash64(met.family, number)))"
    )
    return tiles.withColumn("partner", partner).select(
        explode("nodes").alias("node"), "partner"
    )


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying binary incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(value_set) for value_set in sets]
    )[order]
    is_boundary = np.diff(values[order]) != 0
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    is_shared = ~(is_first & is_last)
    set_indices = set_indices[is_shared]
    col_indices = np.cumsum(is_first[is_shared]) - 1
    num_cols = col_indices[-1] + 1 if len(col_indices) else 0

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, num_cols, _NGRAM_BATCH_SIZE):
        batch = slice(*np.searchsorted(col_indices, [start, start + _NGRAM_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_NGRAM_BATCH_SIZE, num_cols - start)), np.float32
        )
        incidence[set_indices[batch], col_indices[batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
