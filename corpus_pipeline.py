"""Corpus pipeline: remove toxic documents, repeated lines, near-duplicates and benchmark contamination, then tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the tables described in `skyledger.llm.queries`. All
stages except the last preserve the input columns, including any extra ones. Every stage processes the full text,
passes null and empty texts through, ignores nulls in other columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from skyledger.llm import bpe
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.queries import (
    TOXIC_FROM,
    load_default_vocabulary,
    train_toxicity_model,
)
from skyledger.runtime import materialize, scratch_scope
from skyledger.sources.landed import read_landed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored as toxic by a model trained on the labelled documents in `sf_dir`. Does not deduplicate."""
    return docs.filter(
        train_toxicity_model(spark, sf_dir).judge(col("text")).score < TOXIC_FROM
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, and drop documents that this reduces to whitespace.

    `n_chars` is recomputed for modified texts. Rows with the same id and text get the same result.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = col("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(updated_row[name].alias(name) for name in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (5-gram Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark in `sf_dir`. Does not deduplicate."""
    flagged_df = find_contamination(
        docs.select("text", struct("*").alias("row")),
        read_landed(spark, sf_dir, "benchmark"),
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the decoded `text` for each row. Null text is treated as empty."""
    vocabulary = load_default_vocabulary()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "string(decoded) AS text",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared scratch space for the next stage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_landed(spark, sf_dir, "documents", spread=True)
    with scratch_scope(spark) as keep_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))
