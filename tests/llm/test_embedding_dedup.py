from __future__ import annotations

import math

import numpy as np
import pytest

from skyledger.llm.embedding_dedup import find_near_duplicate_vectors, passes_for_recall
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def create_embeddings_df(spark, rows, element_type="double"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>, label int"
    )


def test_links_match_brute_force_for_pairs_chains_and_cluster_larger_than_window(spark):
    rng = np.random.default_rng(3)
    base_points = rng.standard_normal((300, 24))
    near_threshold = base_points[:80] + 0.2 * rng.standard_normal((80, 24))
    cluster = base_points[100] + 0.12 * rng.standard_normal((150, 24))
    chain = [
        math.cos(0.15 * step) * base_points[101]
        + math.sin(0.15 * step) * base_points[102]
        for step in range(10)
    ]
    points = np.vstack(
        [base_points, near_threshold, cluster, chain, cluster[:20], cluster[:5]]
    ).astype(np.float32)
    ids = rng.permutation(len(points)).tolist()
    items = {
        vec_id: (point / np.linalg.norm(point), int(vec_id % 7 == 0))
        for vec_id, point in zip(ids, points.astype(float))
    }
    embeddings = create_embeddings_df(
        spark,
        [
            (vec_id, point.tolist(), items[vec_id][1])
            for vec_id, point in zip(ids, points)
        ],
        "float",
    )

    result = find_near_duplicate_vectors(
        embeddings, label_col="label", window=16, block_rows=40
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force_components(
        items, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    )


@pytest.mark.parametrize("spread", [0.2, 0.18])
def test_links_match_brute_force_for_large_loose_cluster(spark, any_size, spread):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    # Most cosine similarities are near 0.96 or 0.97, so the few true matches must be found among vectors with similar keys.
    points = 8 * centre / np.linalg.norm(centre) + spread * rng.standard_normal(
        (3_000, 64)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98).tolist()
    expected = brute_force_components(
        {vec_id: vec_id for vec_id in range(len(points))}, lambda a, b: adjacency[a][b]
    )

    embeddings = create_embeddings_df(
        spark, [(vec_id, point.tolist(), 1) for vec_id, point in enumerate(points)]
    )
    assert (
        collect_by_id(
            find_near_duplicate_vectors(embeddings, label_col="label"), *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-310, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(8, [-1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    actual = collect_by_id(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows), "vector"),
            label_col="label",
        ),
        *RESULT_COLUMNS,
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id, *_ in rows}
    assert actual == singletons | {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}


def test_duplicate_ids_use_one_representative_vector(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1)] * 3 + [
        (2, [1.0, 0.01], 1),
        (3, [0.01, 1.0], 1),
    ]
    actual = collect_by_id(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, rows), label_col="label"
        ),
        "n_links",
        "n_rows",
    )
    assert actual[1] == (1, 6) and sorted([actual[2], actual[3]]) == [(0, 1), (1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_passes_grow_with_vector_count_and_invalid_threshold_is_rejected(spark):
    small_input_passes, large_input_passes = (
        passes_for_recall(count, 0.98, 32, 0.9999) for count in (10**3, 10**9)
    )
    assert 1 < small_input_passes < large_input_passes < 60
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(create_embeddings_df(spark, []), threshold=1.5)
