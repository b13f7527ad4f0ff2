from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.decontamination import (
    find_contamination,
    normalized,
    substring_edit_distance,
)
from skyledger.llm.queries import benchmark_contamination
from skyledger.sources.landed import read_landed
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_prose,
    with_conflicting_columns,
    make_documents_with_ids,
)

# Synthetic benchmark question.
QUESTION = "Which river runs through the old town of Examplestad?"


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (text_char != pattern_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abé", min_size=1, max_size=80), st.text("abcé", max_size=100))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_finds_exactly_the_leaks_within_max_edit_distance(spark, block_chars):
    rng = random.Random(7)
    items = ["".join(rng.choices("abcd", k=length)) for length in (20, 39, 64, 110)]

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, len(text) // 5)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", "a", "x"])
                + text[index + rng.randint(0, 1) :]
            )
        return "ab" * rng.randint(0, 2) + text + "c" * rng.randint(0, 2)

    texts = [apply_random_edits(rng.choice(items)) for _ in range(200)]
    result = find_contamination(
        make_documents(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        block_chars=block_chars,
    )
    for doc_id, leaks in collect_by_id(result, "leaks").items():
        distances = enumerate(
            reference_substring_edit_distance(item, texts[doc_id]) for item in items
        )
        assert leaks == [
            (item_id, distance)
            for item_id, distance in distances
            if distance <= len(items[item_id]) // 10
        ]


def test_handles_edge_case_rows(spark):
    items = create_benchmark_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, None),
            (3, ""),
            (4, "the"),
            (None, "z" * 30),
        ],
    )
    filler = random_prose(random.Random(1), 20_000)
    rows = [
        (0, None),
        (1, ""),
        (2, QUESTION.upper().replace(" ", "\n ")),
        (3, filler),
        (4, QUESTION[:30]),
    ]
    rows += [(5, filler + QUESTION.replace("old", "new")), (None, "z" * 5_000)]
    result = find_contamination(
        with_conflicting_columns(
            make_documents_with_ids(spark, rows * 2), "leaks", "contaminated"
        ),
        items,
    )
    assert "Exchange" not in get_physical_plan(result) and result.count() == 2 * len(
        rows
    )
    assert collect_by_id(result.filter("contaminated").distinct(), "leaks") == {
        2: [(1, 0)],
        5: [(1, 3)],
        None: [(None, 0)],
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), create_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()
    assert collect_by_id(
        find_contamination(
            make_documents(spark, [QUESTION]), create_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == {0: False}


def test_finds_all_verbatim_leaks_in_sample_corpus(spark, small_dir):
    texts, items = (
        collect_by_id(read_landed(spark, small_dir, table), "text")
        for table in ("documents", "benchmark")
    )
    leaks_by_doc = collect_by_id(benchmark_contamination(spark, small_dir), "leaks")
    for doc_id, text in zip(texts, map(normalized, texts.values())):
        verbatim_ids = {
            item_id for item_id, item in items.items() if normalized(item) in text
        }
        assert {
            item_id for item_id, distance in leaks_by_doc[doc_id] if distance == 0
        } == verbatim_ids
    assert 0 < sum(map(bool, leaks_by_doc.values())) < len(texts) / 10
