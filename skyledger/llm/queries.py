"""Queries that run each corpus operator over a full landed table, as functions of `(spark, data_dir)`.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding, label), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
Where a query can be expressed in SQL, the equivalent DuckDB SQL is defined next to it.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.columns import evaluate_once, alias_columns, text
from skyledger.llm import bpe
from skyledger.llm.chat import ChatTemplate, format_conversations
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from skyledger.llm.groups import with_group_aggregates
from skyledger.llm.jaccard_join import jaccard_join
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.quality import QualityModel
from skyledger.llm.sharding import assign_shards, shard_for_key
from skyledger.llm.tasks import get_column_type
from skyledger.llm.toxicity import ToxicityModel
from skyledger.llm.warc import read_warc, write_warc
from skyledger.runtime import materialize, scratch_folder, scratch_scope
from skyledger.sources.landed import read_landed

TOXIC_FROM, GOOD_FROM = 0.5, 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.98), connected component and keep flag."""
    return find_near_duplicate_vectors(
        read_landed(spark, data_dir, "embeddings"), label_col="label"
    ).drop("n_rows")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out one of five folds."""
    labels = read_landed(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return ToxicityModel.fit(read_landed(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, prediction and number of matched clauses."""
    scored = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    predictions = _prediction_columns(
        col("toxicity.score"), TOXIC_FROM, held_out=_in_fold(0, of=5)
    )
    return scored.select(*predictions, size("toxicity.clauses").alias("n_clauses"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with up to 10% edits, and report which items match and how closely."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_landed(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "leaks")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's payload size, digest and revisit target, if any."""
    pages = read_landed(spark, data_dir, "pages")
    with scratch_scope(spark) as keep:
        folder = scratch_folder(spark, "archives")
        write_warc(pages, folder)
        page_id = col("page_id").cast(get_column_type(pages, "page_id"))
        records = read_warc(spark, folder).select(
            *alias_columns(
                page_id=page_id,
                holder=coalesce("refers_to", "record_id"),
                size=length("payload").cast("long"),
            ),
            *(
                "record_type",
                "segments",
                "status",
                col("payload_digest").alias("digest"),
            ),
        )
        # Only the response record in each group has a payload, so max() picks up that record's values.
        response_page_id = F.max(when(col("record_type") == "response", col("page_id")))
        aggregates = {
            "payload_bytes": F.max("size"),
            "payload_digest": F.max("digest"),
            "response": response_page_id,
        }
        resolved = with_group_aggregates(
            materialize(records.distinct()), ["holder"], ["page_id"], **aggregates
        )
        refers_to = when(col("record_type") == "revisit", col("response")).alias(
            "refers_to"
        )
        columns = (
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            refers_to,
            "segments",
            "status",
        )
        return keep(resolved.select(*columns))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score, prediction, and total and low-quality line counts."""
    held_out = _in_fold(2, of=4)
    labels = read_landed(spark, data_dir, "labels").filter(~held_out)
    scored = QualityModel.fit(read_landed(spark, data_dir, "documents"), labels).score(
        _read_documents(spark, data_dir)
    )
    bad_lines = F.filter("quality.lines", lambda line: line.good < 0.5)
    line_counts = alias_columns(
        n_lines=size("quality.lines"), n_bad_lines=size(bad_lines)
    )
    return scored.select(
        *_prediction_columns(col("quality.score"), GOOD_FROM, held_out), *line_counts
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and return each document's text and removed line count."""
    return remove_repeated_lines(read_landed(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_lines"
    )


TEXTS_WITHOUT_REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
filled AS (SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER next AS last_line,
           content || chr(10) || lead(content, 1) OVER next || chr(10) || lead(content, 2) OVER next AS content
    FROM filled WINDOW next AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone FROM later),
remaining AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           count(gone) AS removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, remaining.text, coalesce(removed_lines, 0)::INTEGER AS removed_lines
FROM documents LEFT JOIN remaining USING (doc_id)
"""


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links (5-gram Jaccard similarity >= 0.8), duplicate cluster and keep flag."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("n_rows")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load `RANK_FILE` from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def bpe_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids (little-endian uint32) and decoded text."""

    @arrow_udf("string")
    def ids_sha256(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        *alias_columns(
            n_tokens=size("token_ids").cast("long"), ids_sha256=ids_sha256("token_ids")
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), **options
) -> DataFrame:
    """Format conversations, then parse the output and compute digests of the turns and the loss-span text.

    SHA-256 digests of parts can't be merged, so unlike formatting, this check collects each conversation into one row.
    """
    parts = format_conversations(turns, template, **options)
    parsed = evaluate_once(parts, "turns", template.read_turns(col("formatted")))
    transcript = transform("turns", lambda turn: text(turn.role, "\n", turn.text, "\n"))
    loss_texts = template.read_spans(col("formatted"), col("loss_spans"))
    part = struct(
        "part",
        *alias_columns(
            transcript=array_join(transcript, ""), learned=array_join(loss_texts, "")
        ),
    )
    conversations = parsed.groupBy("conv_id").agg(
        *alias_columns(
            n_turns=F.sum(size("turns")), formatted_chars=F.sum(length("formatted"))
        ),
        sort_array(collect_list(part)).alias("parts"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.learned, ''))) AS loss_chars",
        "sha2(array_join(parts.learned, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after resharding to `num_shards + 1`."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = read_landed(spark, data_dir, "documents").select(
        "doc_id",
        *alias_columns(
            size=length(text_bytes).cast("long") + 1,
            text_crc32=crc32(text_bytes),
            law=lit("key"),
        ),
    )
    return assign_shards(doc_stats, num_shards).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), num_shards + 1)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _prediction_columns(
    score: Column, threshold: float, held_out: Column
) -> list[Column]:
    return alias_columns(
        doc_id=col("doc_id"),
        held_out=held_out,
        score=score,
        predicted=(score >= threshold).cast("int"),
    )
