from __future__ import annotations

import random

from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.queries import (
    TEXTS_WITHOUT_REPEATED_LINES_SQL,
    repeated_line_removal,
)
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)


def test_removes_later_duplicate_windows_and_merges_overlapping_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\n b\r\n\nc\nd\n",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr",
        "a\nb\nc",
    ]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)),
        "text",
        "removed_lines",
        "removed_spans",
    ) == {
        0: (texts[0], 0, []),
        1: ("x\ny\n", 8, [(1, 4), (6, 9)]),
        2: (texts[2], 0, []),
        3: ("p\nq\nr", 3, [(3, 5)]),
        4: ("", 3, [(0, 2)]),
    }


def test_random_and_sample_texts_match_reference_sql(spark, small_dir, tmp_path):
    rng = random.Random(2)
    lines = ["", " ", "é", "a", "a ", "b", "ab", "c", "d", "e", "f"]
    texts = [
        None,
        "",
        *("\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(200)),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (str(tmp_path), small_dir):
        assert_matches_sql(
            repeated_line_removal(spark, data_dir),
            TEXTS_WITHOUT_REPEATED_LINES_SQL,
            data_dir,
        )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(
            spark, [*rows, (5, long_text), (6, f"{long_text}\nend")]
        ),
        "removed_lines",
    )
    cleaned_df = remove_repeated_lines(docs_df)
    expected = [(1, ""), *rows[1:], (5, long_text), (6, "end")]
    assert sorted(
        map(tuple, cleaned_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
        "removed_spans",
    ]
    assert "EvalPython" not in get_physical_plan(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
