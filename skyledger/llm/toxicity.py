"""Toxicity scoring based on the clauses matched by `abuse_grammar`.

A text's log-odds are a bias plus the weights of the matched clauses in its most toxic passage. The default grammar
handles English without training. Fitting it to labels adds corpus-specific insults, in any language, and adjusts each
pattern's weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    isnull,
    lit,
    ln,
    lower,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.abuse_grammar import GRAMMAR, VOCABULARY, build_transition_table
from skyledger.llm.tasks import map_values
from skyledger.llm.training import sample_labelled_texts, logistic
from skyledger.runtime import cached

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’]\p{L}+)?"
_TOKEN_PATTERN = regex.compile(rf"{_WORD_PATTERN}|[.!?;,:\"“”„«»]")
# A learned term is a word, or a stem of one of these lengths followed by a "*" wildcard (one or more characters).
_STEM_LENGTHS = range(4, 9)
# Minimum precision, toxic document frequency and log-likelihood ratio for a term to count as discriminative.
_LEAST_PRECISION = 0.7
_LEAST_TEXTS = 3
_LEAST_EVIDENCE = 8.5
# One term subsumes another if it covers at least this fraction of the other's toxic occurrences.
_TERM_COVERAGE_THRESHOLD = 0.8
# Spurious matches grow with text length, so the model can learn a length penalty per chunk of this many characters.
_CHUNK_CHARS = 10_000
# Prior log-odds of a text with no matches, and the prior standard deviation of the bias and pattern weights.
_PRIOR_BIAS, _PRIOR_DEVIATION = -4.5, 2.0
_FIT_ITERATIONS = 100


class ClauseMatcher:
    """Matches text against the grammar, treating `terms` as additional insults."""

    def __init__(self, terms: Sequence[str] = ()) -> None:
        self._arcs = build_transition_table(GRAMMAR)
        self.weights = {
            pattern: weight
            for arcs in self._arcs
            for _, pattern, weight in arcs.values()
            if pattern
        }
        self._stems = tuple(term[:-1] for term in terms if term.endswith("*"))
        self._kinds = dict.fromkeys(
            (term for term in terms if not term.endswith("*")), "insult"
        )
        self._kinds |= {
            word: kind for kind, words in VOCABULARY.items() for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (
            *self._stems,
            *(
                word
                for word, kind in self._kinds.items()
                if kind in ("insult", "violence")
            ),
        ):
            self._triggers.add_word(word)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield the start, length and patterns of each matched clause. The grammar state resets on every line."""
        offset = 0
        for line in text.split("\n"):
            if self._could_match(_normalize_text(line)):
                yield from (
                    (offset + start, end - start, patterns)
                    for start, end, patterns in self._transduce(line)
                )
            offset += len(line) + 1

    def pattern_counts(self, text: str) -> list[int]:
        """Count the matches of each pattern in the text, in the order of `weights`."""
        counts = Counter(
            pattern for *_, patterns in self.clauses(text) for pattern in patterns
        )
        return [counts[pattern] for pattern in self.weights]

    def _could_match(self, line: str) -> bool:
        """Check for an insulting or violent word. Every pattern requires one, so other lines can skip tokenization."""
        return any(
            end < length or not line[end - length].isalpha()
            for end, length in self._triggers.iter(line)
        )

    def _transduce(self, line: str) -> Iterator[tuple[int, int, list[str]]]:
        state, start, patterns = 0, None, []
        for token in _TOKEN_PATTERN.finditer(line):
            word = _normalize_text(token[0])
            kind = self._kinds.get(word) or (
                "insult" if word[:-1].startswith(self._stems) else "other"
            )
            state, pattern, _ = self._arcs[state][kind]
            start = token.start() if start is None else start
            if pattern:
                patterns.append(pattern)
            if kind == "end":
                if patterns:
                    yield start, token.end(), patterns
                start, patterns = None, []
        if patterns:
            yield start, len(line), patterns


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with additional insult `terms` and pattern `weights` that override the grammar's defaults."""

    terms: tuple[str, ...] = ()
    weights: Mapping[str, float] = field(default_factory=dict)
    bias: float = _PRIOR_BIAS
    stretch_weight: float = 0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        max_rows: int = 10_000,
        max_terms: int = 2_000,
    ) -> ToxicityModel:
        """Learn the weights and up to `max_terms` insults from a sample of at most `max_rows` labelled documents.

        Null labels and texts are ignored. Returns the default model unless the sample contains both classes.
        """
        sample = sample_labelled_texts(
            docs,
            labels,
            id_col=id_col,
            text_col=text_col,
            label_col=label_col,
            max_rows=max_rows,
        )
        with cached(sample):
            if sample.agg(avg("label")).first()[0] in (None, 0, 1):
                return cls()
            terms = _learn_terms(sample, max_terms)
            matcher = ClauseMatcher(terms)
            counts = map_values(col("text"), matcher.pattern_counts, "array<int>")
            examples = sample.select(
                F.length("text") / _CHUNK_CHARS, counts, "label"
            ).collect()
        scaled_lengths, counts, targets = zip(*sorted(examples))
        features = np.column_stack([np.ones(len(targets)), scaled_lengths, counts])
        prior = [_PRIOR_BIAS, 0, *matcher.weights.values()]
        bias, length_weight, *weights = _fit_logistic_weights(
            features, np.array(targets), prior
        )
        return cls(
            tuple(terms),
            dict(zip(matcher.weights, weights)),
            bias,
            min(length_weight, 0),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the `toxicity` column (see `judge`). Empty input returns an empty DataFrame."""
        return docs.withColumn("toxicity", self.judge(col(text_col)))

    def judge(self, text: Column) -> Column:
        """Return a struct of the text's toxicity `score`, from 0 to 1, and its matched `clauses`.

        Each clause has a zero-based `start` and a `length` in code points, plus its `patterns` and `weight`. Texts are
        never truncated and are scored by their most toxic passage. The score depends only on the text, so duplicate
        rows get the same score. Texts with no matched clauses, including null and empty ones, are scored on bias alone.
        """
        matcher = ClauseMatcher(self.terms)
        weights = {**matcher.weights, **self.weights}
        bias = self.bias
        char_weight = self.stretch_weight / _CHUNK_CHARS

        def score_text(value: str | None) -> tuple:
            clauses = [
                (*clause, float(sum(map(weights.get, clause[2]))))
                for clause in matcher.clauses(value or "")
            ]
            return (
                float(
                    logistic(
                        bias
                        + _max_passage_score(clauses, len(value or ""), char_weight)
                    )
                ),
                clauses,
            )

        clause_type = (
            "struct<start: int, length: int, patterns: array<string>, weight: double>"
        )
        return map_values(
            text, score_text, f"score double, clauses array<{clause_type}>"
        )


def _max_passage_score(
    clauses: Sequence[tuple], text_chars: int, char_weight: float
) -> float:
    """Return the highest score of any single clause, or of any passage after applying its length penalty.

    A passage can start at any clause and have any length. The penalty covers at least one chunk, or the whole text if
    that is shorter, because a few spurious matches often occur close together.
    """
    if not clauses:
        return 0
    starts, weights = np.array([(start, weight) for start, *_, weight in clauses]).T
    window_chars = min(text_chars, _CHUNK_CHARS)
    prefix_sums = np.append(0, np.cumsum(weights))
    window_ends = np.searchsorted(starts, starts + window_chars)
    window_scores = (
        prefix_sums[window_ends] - prefix_sums[:-1] + char_weight * window_chars
    )
    suffix_max = np.maximum.accumulate(
        np.append(prefix_sums[1:] + char_weight * starts, -np.inf)[::-1]
    )[::-1]
    long_passage_scores = (
        suffix_max[window_ends] - prefix_sums[:-1] - char_weight * starts
    )
    return max(weights.max(), window_scores.max(), long_passage_scores.max())


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _learn_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that occur mostly in toxic texts, and more often than expected by chance."""
    candidates = {
        row.term: (row.toxic, row.clean, set(row.texts))
        for row in _find_discriminative_terms(sample, max_terms)
    }

    def is_redundant_stem(stem: str) -> bool:
        """Return whether a single longer term covers nearly all of the stem's toxic occurrences."""
        longer_counts = (
            count
            for term, (count, *_) in candidates.items()
            if term != stem and term.startswith(stem[:-1])
        )
        return (
            stem.endswith("*")
            and max(longer_counts, default=0)
            >= _TERM_COVERAGE_THRESHOLD * candidates[stem][0]
        )

    def is_confounded_by(term: str, word: str) -> bool:
        """Return whether `term` is predictive only alongside `word`, like benign words in a widely duplicated text."""
        _, clean_count, toxic_texts = candidates[term]
        count_without_word = len(toxic_texts - candidates[word][2])
        is_predictive_alone = count_without_word >= max(
            _LEAST_TEXTS, _LEAST_PRECISION * (count_without_word + clean_count)
        )
        return (
            len(toxic_texts) - count_without_word
            >= _TERM_COVERAGE_THRESHOLD * len(toxic_texts)
            and not is_predictive_alone
        )

    words, stems = [], []
    for term in candidates:
        if not is_redundant_stem(term) and not any(
            is_confounded_by(term, word) for word in words
        ):
            (stems if term.endswith("*") else words).append(term)
    return stems + words


def _find_discriminative_terms(sample: DataFrame, max_terms: int) -> list[Row]:
    """Return each discriminative `term` with its `toxic` and `clean` counts and the hashes of its toxic `texts`.

    Each word counts once per text. Results are sorted by toxic count, descending.
    """
    normalized = replace(lower("text"), lit("’"), lit("'"))
    word = explode(
        array_distinct(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0))
    )
    occurrences = sample.withColumn(
        "toxic_text", when(col("label") == 1, xxhash64("text"))
    ).withColumn("word", word)
    stems = (
        when(F.length("word") > n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    word_aggs = alias_columns(
        texts=collect_list("toxic_text"), clean=count_if(isnull("toxic_text"))
    )
    count_aggs = alias_columns(toxic=F.sum(size("texts")), clean=F.sum("clean"))

    with cached(occurrences.groupBy("word").agg(*word_aggs)) as word_stats:
        total_toxic, total_clean = word_stats.agg(*count_aggs).first()
        if not total_toxic or not total_clean:
            return []
        toxic, clean = col("toxic"), col("clean")
        precision = toxic / (toxic + clean)
        base_rate = total_toxic / (total_toxic + total_clean)
        log_likelihood_ratio = toxic * ln(precision / base_rate) + zeroifnull(
            clean * ln((1 - precision) / (1 - base_rate))
        )
        terms = word_stats.withColumn(
            "term", explode(array_compact(array("word", *stems)))
        )
        term_counts = terms.groupBy("term").agg(*count_aggs)
        discriminative = term_counts.filter(
            (precision >= _LEAST_PRECISION) & (log_likelihood_ratio >= _LEAST_EVIDENCE)
        )
        top_terms = broadcast(
            discriminative.orderBy(desc("toxic"), "term").limit(max_terms)
        )
        text_hashes = array_distinct(flatten(collect_list("texts"))).alias("texts")
        term_stats = (
            terms.drop("clean")
            .join(top_terms, "term")
            .groupBy("term", "toxic", "clean")
            .agg(text_hashes)
        )
        return sorted(
            term_stats.filter(size("texts") >= _LEAST_TEXTS).collect(),
            key=lambda row: (-row.toxic, row.term),
        )


def _fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, prior: list[float]
) -> list[float]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with a bounded step size."""
    weights = np.array(prior, float)
    precision = _PRIOR_DEVIATION**-2
    for iteration in range(_FIT_ITERATIONS):
        probs = logistic(features @ weights)
        gradient = features.T @ (labels - probs) - precision * (weights - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + precision * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max() * math.sqrt(1 + iteration))
    return weights.tolist()
