"""Shared classifier helpers: size-limited sampling of labelled texts, and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from skyledger.functions.columns import alias_columns


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample at most `max_rows` labelled ids by hash and return their distinct (`text`, `label`) pairs.

    Labels other than 0 and 1 are dropped, as are null ids and texts. If an id has several texts, only one is used.
    The sample is deterministic.
    """
    valid_labels = labels.select(
        *alias_columns(id=col(id_col), label=col(label_col).try_cast("int"))
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    # Downsample first so the final limit, which runs in a single task, stays small for any number of labels.
    downsampled = valid_labels.filter(
        pmod(xxhash64("id"), lit(max(valid_labels.count() // (2 * max_rows), 1))) == 0
    )
    sampled_labels = downsampled.orderBy(xxhash64("id"), "label").limit(max_rows)
    texts = docs.select(*alias_columns(id=col(id_col), text=col(text_col))).filter(
        "text IS NOT NULL"
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return examples.select("text", "label").distinct()


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
