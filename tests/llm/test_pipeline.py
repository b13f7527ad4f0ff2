"""Corpus pipeline tests. All documents, including the toxic one, are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    random_prose,
    with_conflicting_columns,
    make_documents_with_ids,
)

_RNG = random.Random(1)
ITEM = random_prose(_RNG, 3)
ARTICLE = random_prose(_RNG, 40)
FOOTER = "Home\nAbout us\nContact"
TEXTS = {
    1: f"{ARTICLE} You are a worthless idiot.",
    2: ARTICLE,
    3: f"{ARTICLE} Read more.",
    4: f"First page.\n{FOOTER}",
    5: f"Second page.\n{FOOTER}",
    6: FOOTER,
    7: f"{random_prose(_RNG, 5)} {ITEM[:50]}#{ITEM[51:]}",
    8: None,
    9: "",
    10: random_prose(_RNG, 10_000),
}


def add_metadata_columns(docs_df):
    null_string = lit(None).cast("string")
    return docs_df.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": length("text").cast("long"),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    add_metadata_columns(make_documents_with_ids(spark, TEXTS.items())).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, folder):
    expected = {2: ARTICLE, 4: TEXTS[4], 5: "Second page.", 8: "", 9: "", 10: TEXTS[10]}
    assert collect_by_id(corpus_pipeline.run(spark, folder), "text") == expected


def test_line_dedup_recomputes_n_chars(spark, folder):
    docs_df = add_metadata_columns(
        make_documents_with_ids(
            spark, [(doc_id, TEXTS[doc_id]) for doc_id in (4, 5, 6, 8)]
        )
    )
    assert collect_by_id(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, folder), "n_chars"
    ) == {4: 33, 5: 12, 8: None}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [(1, None), (2, ""), (None, "No id."), (3, FOOTER), (3, FOOTER)]
    docs_df = with_conflicting_columns(
        add_metadata_columns(make_documents_with_ids(spark, rows)),
        "removed_lines",
        "leaks",
        "toxicity",
        "token_ids",
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.count() == (4 if name == "ngram_jaccard_join" else 5)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) == set(
            docs_df.collect()
        )
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
