"""Detect benchmark contamination in documents using approximate string matching with a pigeonhole filter.

If an item occurs with at most k edits, at least one of its k + 1 segments matches exactly. An Aho-Corasick automaton
finds the segments of all items in a single pass over the text, and the bit-parallel algorithm of Myers (1999) computes
the edit distance around each candidate match.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.tasks import map_values, get_column_type
from skyledger.operators.skew import lookup_join, estimate_size_bytes
from skyledger.runtime import materialize

# Approximate number of segments per group in the secondary filter that rejects chance matches.
_PIECES_PER_GROUP = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.1,
    min_item_chars: int = 20,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add a `leaks` array of matching benchmark items and a `contaminated` flag to every row.

    A leak is an item that occurs in the text with at most `error_rate` edits per item character. It holds the
    `item_id` and the minimum Levenshtein `distance` between the item and any substring of the text. There are no false
    negatives. Both sides are compared in `normalized` form and are never truncated.

    Null or empty texts have no leaks. Null items are skipped, as are items shorter than `min_item_chars`, which would
    match by chance. Items are deduplicated. Rows are checked independently, so duplicate rows are allowed. Existing
    output columns are replaced and all others are preserved. Empty input gives empty output.

    The benchmark is sized and broadcast in blocks of about `block_chars` characters, and each task holds only one.
    The first block needs no shuffle. Each additional block requires a separate scan, whose matches are joined back.
    """
    if not 0 <= error_rate <= 0.25:
        raise ValueError("error_rate must lie between 0 and 0.25")
    items = benchmark.select(
        *alias_columns(item_id=col(item_id_col), text=col(item_text_col))
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    result_type = (
        f"array<struct<item_id: {get_column_type(items, 'item_id')}, distance: int>>"
    )

    def find_block_leaks(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("text"), lit(num_blocks)) == block_id
        ).collect()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(block_items, error_rate, max(min_item_chars, 1))
        )
        return map_values(
            col(text_col),
            lambda value: _find_leaks(normalized(value), *broadcast_index.value),
            result_type,
        )

    digest_col, extra_leaks_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("content", "further")
    )
    joined = docs.withColumn(extra_leaks_col, array())
    if num_blocks > 1:
        digest = sha2(text_col, 256).alias(digest_col)
        scans = (
            docs.select(digest, explode(find_block_leaks(block_id)).alias("leak"))
            for block_id in range(1, num_blocks)
        )
        matches = materialize(
            reduce(DataFrame.union, scans)
            .groupBy(digest_col)
            .agg(collect_set("leak").alias(extra_leaks_col))
        )
        size_bytes = estimate_size_bytes(
            matches.select(digest_col, inline(extra_leaks_col))
        )
        keyed_docs = docs.select("*", digest)
        doc_columns = [f"`{name}`" for name in docs.columns]
        joined = lookup_join(
            keyed_docs,
            matches,
            [digest_col],
            "left",
            spread_by=doc_columns,
            lookup_bytes=size_bytes,
        )
    leaks = sort_array(
        array_union(find_block_leaks(0), coalesce(extra_leaks_col, array()))
    )
    return (
        joined.withColumn("leaks", leaks)
        .withColumn("contaminated", size("leaks") > 0)
        .drop(digest_col, extra_leaks_col)
    )


def normalized(text: str | None) -> str:
    """Case-fold and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join((text or "").casefold().split())


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the dynamic programming table is stored as two bit vectors: positive and negative vertical deltas.
    """
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        if distance < min_distance:
            min_distance = distance
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
    return min_distance


def _split_range_evenly(start: int, end: int, num_parts: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            start + (end - start) * part // num_parts for part in range(num_parts + 1)
        )
    )


def _build_benchmark_index(
    rows: Iterable[tuple], error_rate: float, min_chars: int
) -> tuple[list[tuple], ahocorasick.Automaton]:
    """Return the items as (id, text, max edits) and an automaton mapping each segment to its postings.

    Short segments often match by chance, so the pigeonhole principle is applied again: some group of j segments has
    fewer than j edits, so one of its segments matches exactly, as do at least j - 1 halves of the others. A posting
    holds the item index, the segment's last offset in the item, the search window for those halves, and the halves.
    """
    texts = ((item_id, normalized(text)) for item_id, text in rows)
    items = [
        (item_id, text, int(error_rate * len(text)))
        for item_id, text in texts
        if len(text) >= min_chars
    ]
    postings = defaultdict(list)
    for item_index, (_, text, max_edits) in enumerate(items):
        segments = _split_range_evenly(0, len(text), max_edits + 1)
        for low, high in _split_range_evenly(
            0, len(segments), math.ceil(len(segments) / _PIECES_PER_GROUP)
        ):
            group = segments[low:high]
            for start, end in group:
                halves = [
                    text[a:b]
                    for other in group
                    if other != (start, end)
                    for a, b in _split_range_evenly(*other, 2)
                ]
                window_bounds = group[0][0] - len(group), group[-1][1] + len(group)
                postings[text[start:end]].append(
                    (item_index, end - 1, *window_bounds, halves)
                )
    automaton = ahocorasick.Automaton()
    for segment, segment_postings in postings.items():
        automaton.add_word(segment, segment_postings)
    automaton.make_automaton()
    return items, automaton


def _find_leaks(
    text: str, items: list[tuple], automaton: ahocorasick.Automaton
) -> list[tuple]:
    candidate_starts = defaultdict(set)
    for end, postings in automaton.iter(text) if items else ():
        for item_index, last_offset, low, high, halves in postings:
            start = end - last_offset
            context = text[max(start + low, 0) : start + high]
            if 2 * sum(map(context.__contains__, halves)) >= len(halves):
                candidate_starts[item_index].add(start)

    leaks = []
    for item_index, starts in candidate_starts.items():
        item_id, item_text, max_edits = items[item_index]
        windows = (
            text[low:high]
            for low, high in _merge_candidate_ranges(
                sorted(starts), len(item_text), max_edits
            )
        )
        distance = (
            0
            if item_text in text
            else min(substring_edit_distance(item_text, window) for window in windows)
        )
        if distance <= max_edits:
            leaks.append((item_id, distance))
    return leaks


def _merge_candidate_ranges(
    starts: list[int], item_length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the candidate ranges for the sorted `starts`, padded by `max_edits` on each side, with overlaps merged."""
    range_start = starts[0]
    for start, next_start in pairwise([*starts, math.inf]):
        if next_start - max_edits > start + item_length + max_edits:
            yield max(range_start - max_edits, 0), start + item_length + max_edits
            range_start = next_start
