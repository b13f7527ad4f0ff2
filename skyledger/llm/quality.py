"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its own surface features and those of the adjacent lines. All features are language-agnostic.
A document's quality score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from skyledger.llm.chain_crf import ChainCrf
from skyledger.llm.tasks import arrow_function, map_rows
from skyledger.llm.training import sample_labelled_texts

# Character classes whose ratios are used as line features. Each character belongs to the first matching class.
_CHARACTER_CLASSES = {
    "capitals": str.isupper,
    "other_letters": str.isalpha,
    "digits": str.isdigit,
    "spaces": str.isspace,
    "prose_marks": ".,;:'’\"()-。、".__contains__,
    "symbols": bool,
}
_WORD_FEATURES = (
    "length",
    "word_length",
    "distinct_words",
    "echoed_words",
    "ends_sentence",
    "copies",
    "present",
)
LINE_FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)
_SENTENCE_TERMINATORS = (".", "!", "?", "。", '"', "”")
_NUM_FEATURES = 3 * len(LINE_FEATURES)
# Training documents are split into chunks of this many lines to bound the sample size.
_CHUNK_LINES = 16
_DOCUMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over the features of the previous, current and next line."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        max_rows: int = 6_000,
    ) -> QualityModel:
        """Train on at most `max_rows` chunks from a sample of at most `max_rows` labelled documents.

        Lines inherit their document's label. Chunks are concatenated in pairs so that the CRF sees label transitions
        and doesn't learn that labels never change. Null labels and blank texts are skipped. With no training examples,
        every line gets a probability of 0.5.
        """

        def extract_feature_chunks(examples: Iterator[tuple]) -> Iterator[tuple]:
            for text, label in examples:
                features = extract_line_features(
                    [line for _, line in _non_blank_lines(text)]
                )
                for start in range(0, len(features), _CHUNK_LINES):
                    yield features[start : start + _CHUNK_LINES].astype(
                        np.float32
                    ).tobytes(), label

        sample = sample_labelled_texts(
            docs,
            labels,
            id_col=id_col,
            text_col=text_col,
            label_col=label_col,
            max_rows=max_rows,
        )
        chunks = map_rows(sample, extract_feature_chunks, "features binary, label int")
        sampled_chunks = (
            chunks.orderBy(xxhash64("features"), "label").limit(max_rows).collect()
        )
        if not sampled_chunks:
            return cls(ChainCrf(np.zeros(_NUM_FEATURES), 0.0, np.zeros((2, 2))))
        features = [
            np.frombuffer(chunk.features, np.float32).reshape(-1, _NUM_FEATURES)
            for chunk in sampled_chunks
        ]
        lengths = [len(chunk) for chunk in features]
        line_labels = np.repeat([chunk.label for chunk in sampled_chunks], lengths)
        sequence_lengths = np.array([sum(pair) for pair in batched(lengths, 2)])
        return cls(
            ChainCrf.fit(
                np.concatenate(features, dtype=np.float64),
                line_labels,
                sequence_lengths,
            )
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the `quality` column (see `judge`). Empty input returns an empty result."""
        return docs.withColumn("quality", self.judge(col(text_col)))

    def judge(self, text: Column) -> Column:
        """Return a struct with the text's `score`, from 0 to 1, and predictions for its non-blank `lines`.

        Each line has a zero-based `number` and the probability that it is `good`. Texts are never truncated. The score
        depends only on the text, so duplicate rows get the same score. A null or blank text has no lines and scores 0.
        """
        crf = self.crf
        line_type = pa.struct([("number", pa.int32()), ("good", pa.float64())])
        result_type = pa.struct(
            [("score", pa.float64()), ("lines", pa.list_(line_type))]
        )

        @arrow_function("score double, lines array<struct<number: int, good: double>>")
        def label_lines(texts: pa.Array) -> pa.Array:
            batches = (
                texts.slice(start, _DOCUMENT_BATCH_SIZE)
                for start in range(0, len(texts), _DOCUMENT_BATCH_SIZE)
            )
            scored_batches = [
                pa.array(list(_score_texts(crf, batch.to_pylist())), result_type)
                for batch in batches
            ]
            return pa.chunked_array(scored_batches, result_type).combine_chunks()

        return label_lines(text)


def _score_texts(crf: ChainCrf, texts: list[str | None]) -> Iterator[tuple]:
    documents = [_non_blank_lines(text) for text in texts]
    features = np.concatenate(
        [extract_line_features([line for _, line in lines]) for lines in documents]
    )
    lengths = np.array([len(lines) for lines in documents])
    for lines, good_probs in zip(
        documents, np.split(crf.marginals(features, lengths), np.cumsum(lengths))
    ):
        line_lengths = [len(line) for _, line in lines]
        score = min(float(good_probs @ line_lengths) / max(sum(line_lengths), 1), 1.0)
        yield score, [
            (line_number, prob)
            for (line_number, _), prob in zip(lines, good_probs.tolist())
        ]


def extract_line_features(lines: list[str]) -> np.ndarray:
    """Return the `LINE_FEATURES` of the previous, current and next line for each of a document's non-blank lines."""
    if not lines:
        return np.zeros((0, _NUM_FEATURES))
    line_counts = Counter(lines)
    padded = np.zeros((len(lines) + 2, len(LINE_FEATURES)))
    padded[1:-1] = np.hstack(
        [
            _character_class_ratios(lines),
            [_extract_word_features(line, line_counts[line]) for line in lines],
        ]
    )
    return np.hstack([padded[:-2], padded[1:-1], padded[2:]])


def _non_blank_lines(text: str | None) -> list[tuple[int, str]]:
    return [
        (line_number, line)
        for line_number, line in enumerate(map(str.strip, (text or "").split("\n")))
        if line
    ]


def _extract_word_features(line: str, num_occurrences: int) -> tuple:
    words = line.split()
    return (
        math.log(len(line)),
        math.log(len(line) / len(words)),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        line.endswith(_SENTENCE_TERMINATORS),
        math.log(num_occurrences),
        1,
    )


class _CharacterClassCache(dict):
    """A lazily populated mapping from code point to character class index."""

    def __missing__(self, code_point: int) -> int:
        self[code_point] = next(
            index
            for index, predicate in enumerate(_CHARACTER_CLASSES.values())
            if predicate(chr(code_point))
        )
        return self[code_point]


_CHARACTER_CLASS_CACHE = _CharacterClassCache()


def _character_class_ratios(lines: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = list(
        map(_CHARACTER_CLASS_CACHE.__getitem__, distinct_code_points.tolist())
    )
    line_lengths = np.array([len(line) for line in lines])
    num_classes = len(_CHARACTER_CLASSES)
    flat_indices = (
        np.repeat(np.arange(len(lines)) * num_classes, line_lengths)
        + class_lookup[code_points]
    )
    return (
        np.bincount(flat_indices, minlength=len(lines) * num_classes).reshape(
            -1, num_classes
        )
        / line_lengths[:, None]
    )
