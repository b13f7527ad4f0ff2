from __future__ import annotations

import random

import pytest

from skyledger.llm.jaccard_join import LshBanding, drop_near_duplicates, jaccard_join
from skyledger.llm.queries import ngram_near_duplicates
from skyledger.sources.landed import read_landed
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    brute_force_components,
    spy_on_tile_row_counts,
    with_conflicting_columns,
    make_documents_with_ids,
    random_words,
)

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def brute_force_jaccard_dedup(texts: dict) -> dict:
    def extract_ngrams(text: str) -> set:
        tokens = text.lower().split()
        return (
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            }
            if tokens
            else set()
        )

    def is_near_duplicate(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return intersection_size > 0 and 5 * intersection_size >= 4 * (
            len(a) + len(b) - intersection_size
        )

    return brute_force_components(
        {doc_id: extract_ngrams(text or "") for doc_id, text in texts.items()},
        is_near_duplicate,
    )


def test_selects_strictest_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.99999, 256)
    assert banding == LshBanding(bands=38, rows=6)
    assert LshBanding(37, 6).recall_at(0.8) < 0.99999 <= banding.recall_at(0.8)
    with pytest.raises(ValueError):
        LshBanding.for_recall(0.1, 0.99999, 8)


def test_links_match_brute_force_for_cluster_spanning_many_blocks(spark):
    rng = random.Random(5)

    def replace_random_words(original: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(original)), num_edits)
        return " ".join(
            random_words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(original)
        )

    cluster_words = random_words(rng, 200)
    boilerplate = random_words(rng, 60)
    long_doc_words = random_words(rng, 400)
    texts = [replace_random_words(cluster_words, rng.randint(0, 5)) for _ in range(150)]
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randint(1, 40))) for _ in range(80)
    ]
    texts += [
        " ".join(long_doc_words[start : start + 200]) for start in range(0, 200, 15)
    ]
    rng.shuffle(texts)
    result_df = jaccard_join(make_documents(spark, texts), block_grams=2_000)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force_jaccard_dedup(
        dict(enumerate(texts))
    )


def test_tile_row_count_is_linear_in_dense_cluster_size(spark, monkeypatch):
    original = random_words(random.Random(6), 100)
    texts = [" ".join([*original, f"visitor{i}"]) for i in range(300)] * 2
    texts += [" ".join(original[start:]) for start in (12, 18, 25)]
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, "skyledger.llm.jaccard_join")
    result_df = jaccard_join(make_documents(spark, texts), block_grams=1_000)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force_jaccard_dedup(
        dict(enumerate(texts))
    )
    assert sum(tile_row_counts) < 4 * 300


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = collect_by_id(read_landed(spark, small_dir, "documents"), "text")
    assert collect_by_id(
        ngram_near_duplicates(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force_jaccard_dedup(texts)


def test_handles_edge_case_rows(spark):
    long_doc_words = [f"w{i}" for i in range(200_000)]
    texts = [None, None, "", "", " \n", "Two words", "two\tWORDS ", "words two"]
    # The first pair shares 4 of 5 5-grams (exactly the Jaccard threshold); the second shares 3 of 4 (below it).
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9_000:]),
        " ".join(long_doc_words[:150_000]),
    ]
    docs_df = make_documents_with_ids(
        spark, [*enumerate(texts), (5, "Two words"), (None, "Two words")]
    )
    actual = collect_by_id(
        jaccard_join(with_conflicting_columns(docs_df)), *RESULT_COLUMNS
    )
    assert actual == brute_force_jaccard_dedup(dict(enumerate(texts))) | {
        None: (0, None, True)
    }
    assert {doc_id for doc_id, (*_, is_kept) in actual.items() if not is_kept} == {
        6,
        9,
        13,
    }


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, any_size):
    rows = [
        ("b", "same text"),
        ("a", "Same text"),
        ("a", "Same text"),
        ("c", None),
        ("c", None),
        ("d", "other"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, body string")
    )
    deduplicated_df = drop_near_duplicates(docs_df, id_col="url", text_col="body")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "body") == {
        "a": "Same text",
        "c": None,
        "d": "other",
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()
