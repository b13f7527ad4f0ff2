"""Corpus-wide deduplication of repeated line sequences using sliding windows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.columns import evaluate_once, alias_columns
from skyledger.llm.groups import with_group_aggregates

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 3
) -> DataFrame:
    """Remove all but the first occurrence of each sequence of `window` consecutive lines.

    Occurrences are ordered by document id, then line number, so duplicates within a document are also removed.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Windows skip blank
    lines, which are removed only if they fall inside a removed window.

    Returns every row with the remaining text, `removed_lines` and `removed_spans`: the merged ranges of removed line
    numbers (`first`, `last`, zero-based). Existing columns with those names are replaced; all others are preserved.
    Null texts, empty texts and texts shorter than a window are unchanged; a text with all its lines removed becomes
    empty. Texts are never truncated. Null ids sort first. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by their hash. Empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_key = struct(*alias_columns(id=col(id_col), version=xxhash64(text_col)))
    windows = _hash_line_windows(
        docs.select(*alias_columns(doc=doc_key, text=col(text_col))), window
    )
    position = struct("doc", "first")
    with_counts = with_group_aggregates(
        windows,
        ["high", "low"],
        ["doc", "first"],
        copies=count("*"),
        earliest=F.min(position),
    )
    duplicates = with_counts.filter((col("copies") > 1) & (position != col("earliest")))
    duplicates_by_doc = duplicates.groupBy("doc").agg(
        sort_array(collect_set(struct("first", "last"))).alias("windows")
    )

    doc_col, spans_col, lines_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("doc", "spans", "lines")
    )
    spans_to_remove = duplicates_by_doc.select(
        col("doc").alias(doc_col), _merge_windows(col("windows")).alias(spans_col)
    )
    joined = docs.join(spans_to_remove, doc_key == col(doc_col), "left")
    with_lines = evaluate_once(
        joined, lines_col, when(col(spans_col).isNotNull(), split(text_col, "\n"))
    )
    removed_spans = coalesce(spans_col, array())
    return with_lines.withColumns(
        {
            text_col: coalesce(
                _remove_spans(col(lines_col), col(spans_col)), col(text_col)
            ),
            "removed_lines": aggregate(
                removed_spans,
                lit(0),
                lambda total, span: total + span.last - span.first + 1,
            ),
            "removed_spans": removed_spans,
        }
    ).drop(doc_col, spans_col, lines_col)


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its `doc`, `first` and `last` line numbers, and 128-bit hash (`high`, `low`)."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            *alias_columns(number=index, line=btrim(line, lit(_TRIM_CHARS)))
        ),
    )
    with_lines = evaluate_once(
        texts, "lines", F.filter(numbered_lines, lambda entry: entry.line != "")
    )

    def hash_window(start: Column) -> Column:
        window_lines = [col("lines")[start + offset] for offset in range(window)]
        high, low = (
            xxhash64(lit(seed), *(entry.line for entry in window_lines))
            for seed in range(2)
        )
        return struct(
            *alias_columns(
                first=window_lines[0].number,
                last=window_lines[-1].number,
                high=high,
                low=low,
            )
        )

    starts = when(size("lines") >= window, sequence(lit(0), size("lines") - window))
    return with_lines.select("doc", inline(transform(starts, hash_window)))


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent. Ends increase with starts, so comparing neighbours suffices."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later.first > earlier.last + 1, lit(True))

    start_windows = F.filter(
        windows, lambda window, index: has_gap(get(windows, index - 1), window)
    )
    end_windows = F.filter(
        windows, lambda window, index: has_gap(window, get(windows, index + 1))
    )
    return zip_with(
        start_windows,
        end_windows,
        lambda start, end: struct(*alias_columns(first=start.first, last=end.last)),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside the given spans."""
    starts = array_prepend(transform(spans, lambda span: span.last + 1), 0)
    ends = array_append(spans["first"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
