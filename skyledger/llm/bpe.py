"""Byte-level byte-pair encoding (Sennrich et al., 2016; Radford et al., 2019), distributed by shuffling distinct words.

1. Pre-tokenize texts into words. Dictionary-encode each *block* of documents as its distinct words plus the word id
   at each position, so even the most frequent word is shuffled only once per block.
2. Hash-partition the words into buckets and encode each distinct word in the corpus once.
3. Join the token ids back to their blocks and reassemble them in document order.

All words sent from one block to one bucket are packed into a single row, which takes a fraction of the space
of one row per word.
"""

from __future__ import annotations

import base64
import heapq
import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from skyledger.functions.columns import alias_columns
from skyledger.llm.tasks import arrow_function, map_groups, map_rows, get_column_type
from skyledger.runtime import materialize

# Standard pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
# Distinct word limit per block, and target distinct word count per bucket.
_BLOCK_WORDS = _BUCKET_WORDS = 500_000
# Per-document overhead, so empty documents also count toward the block size limit.
_DOCUMENT_OVERHEAD_CHARS = 64
# Sample one in this many distinct word hashes, used only to estimate the number of buckets.
_PROBE_RATE = 1_024
_BATCH_ROWS = 256
# Blocks are large and already compressed, so write each as its own row group.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([value]) in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if regex.compile(self.pattern).groups:
            raise ValueError("The split pattern must have no capturing groups")

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Executors do not need access to the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "token_id": pa.array(self.ranks.values(), pa.int32()),
                "token_bytes": list(self.ranks),
            }
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 40_000_000,
) -> DataFrame:
    """Tokenize each input row and return its id and `token_ids`. Special token strings are encoded as plain text.

    Null or empty texts produce no tokens, and texts are never truncated. Document ids are passed through, so they may
    be null or duplicated. Other columns are ignored, and empty input gives empty output. A block is flushed after
    `block_chars` characters, which bounds task memory without affecting the result. The result reads the blocks from
    shared scratch storage, which is cleaned up only if the work runs inside a `scratch_scope`.
    """
    spark = docs.sparkSession
    id_type = get_column_type(docs, id_col)
    pretokenized = map_rows(
        docs.select(*alias_columns(id=col(id_col), text=coalesce(text_col, lit("")))),
        partial(
            _split_into_blocks, pattern=vocabulary.pattern, block_chars=block_chars
        ),
        f"ids array<{id_type}>, lengths binary, positions binary, words binary, probes array<long>",
    )
    # Materialize so the blocks and their ids stay stable across downstream task retries.
    blocks = materialize(
        pretokenized.withColumn("block", monotonically_increasing_id()),
        _BLOCK_WRITE_OPTIONS,
    )

    sampled_word_count = (
        blocks.select(explode("probes").alias("probe"))
        .agg(approx_count_distinct("probe"))
        .first()[0]
    )
    buckets = max(
        math.ceil(sampled_word_count * _PROBE_RATE / _BUCKET_WORDS),
        4 * spark.sparkContext.defaultParallelism,
    )
    bucketed_words = map_rows(
        blocks.select("block", "words"),
        partial(_partition_words, buckets=buckets),
        "bucket long, block long, numbers binary, words binary",
    )
    broadcast_ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    encoded = map_groups(
        bucketed_words,
        ["bucket"],
        [],
        lambda batches: _encode_bucket(batches, broadcast_ranks.value),
        "block long, numbers binary, sizes binary, tokens binary",
    )
    encoded_by_block = encoded.groupBy("block").agg(
        collect_list(struct("numbers", "sizes", "tokens")).alias("parcels")
    )
    joined = blocks.join(encoded_by_block, "block").select(
        "ids", "lengths", "positions", "parcels"
    )
    return map_rows(
        joined, _assemble_document_tokens, f"id {id_type}, token_ids array<int>"
    ).withColumnRenamed("id", id_col)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column. It is binary because arbitrary ids may not form valid UTF-8.

    The vocabulary-sized token table is broadcast. Each batch's ids are flattened, hash-joined with the table, and
    reassembled by offset. This acts as a broadcast join without exploding to one Spark row per token.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null. An existing
    `decoded` column is replaced and all others are preserved. Empty input gives empty output.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        token_indices = pc.index_in(
            id_lists.flatten(), broadcast_tokens.value["token_id"]
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets,
            broadcast_tokens.value["token_bytes"].take(token_indices),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(token_bytes, b"")

    @arrow_function("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            decode_chunk(batch.slice(start, _BATCH_ROWS))
            for start in range(0, len(batch), _BATCH_ROWS)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return df.withColumn("decoded", decode_batch(ids_col))


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap of candidate merges keeps this fast even for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of segments, indexed by start offset: the end offset (0 once merged) and the previous segment's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pack_varints(values: Iterable[int]) -> bytes:
    """Encode mostly small integers as varints (seven data bits and a continuation bit per byte) and compress them.

    All first bytes are stored first, then all second bytes, and so on, to group bytes with similar distributions.
    """
    remaining = np.asarray(values, np.uint32)
    byte_planes = []
    while len(remaining):
        has_more = remaining > 127
        byte_planes.append(
            (remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        remaining = remaining[has_more] >> 7
    return zstandard.compress(b"".join(byte_planes), 1)


def _unpack_varints(packed: bytes) -> np.ndarray:
    def decode_planes(encoded: np.ndarray) -> np.ndarray:
        first_plane = encoded[: np.count_nonzero(encoded < 128)]
        values = (first_plane & 127).astype(np.uint32)
        if len(first_plane) < len(encoded):
            values[first_plane > 127] |= decode_planes(encoded[len(first_plane) :]) << 7
        return values

    return decode_planes(np.frombuffer(zstandard.decompress(packed), np.uint8))


def _pack_words(words: Iterable[bytes]) -> bytes:
    return zstandard.compress(_WORD_SEPARATOR.join(words))


def _unpack_words(packed: bytes) -> list[bytes]:
    """Decompress a word list. An empty list unpacks to one empty word, so blocks of empty texts survive the join."""
    return zstandard.decompress(packed).split(_WORD_SEPARATOR)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def _split_into_blocks(
    docs: Iterator[tuple], pattern: str, block_chars: int
) -> Iterator[tuple]:
    """Yield blocks of (document ids, document word counts, word id per position, distinct words, sampled hashes)."""
    pretokenize = regex.compile(pattern).findall
    for first_doc in docs:
        doc_ids = []
        lengths = []
        positions = array("I")
        char_count = 0
        word_to_id = defaultdict(count().__next__)
        for doc_id, text in chain([first_doc], docs):
            words = pretokenize(text)
            doc_ids.append(doc_id)
            lengths.append(len(words))
            positions.extend(map(word_to_id.__getitem__, words))
            char_count += len(text) + _DOCUMENT_OVERHEAD_CHARS
            if char_count >= block_chars or len(word_to_id) >= _BLOCK_WORDS:
                break
        yield doc_ids, _pack_varints(lengths), *_pack_by_frequency(
            np.asarray(positions), list(word_to_id)
        )


def _pack_by_frequency(
    positions: np.ndarray, words: list[str]
) -> tuple[bytes, bytes, np.ndarray]:
    """Return packed positions, packed words and sampled hashes. Frequent words get small ids, which compress best."""
    frequencies = np.zeros(len(words), np.int64)
    np.add.at(frequencies, positions, 1)
    order = np.argsort(-frequencies, kind="stable")
    sorted_words = [words[word_id].encode() for word_id in order]
    hashes = _hash_words(sorted_words)
    remapped_ids = np.argsort(order).astype(np.uint32)[positions]
    return (
        _pack_varints(remapped_ids),
        _pack_words(sorted_words),
        hashes[hashes % _PROBE_RATE == 0],
    )


def _partition_words(blocks: Iterator[tuple], buckets: int) -> Iterator[tuple]:
    """Hash-partition each block's words, yielding one batch of words and delta-encoded word ids per bucket."""
    for block_id, packed in blocks:
        words = _unpack_words(packed)
        bucket_ids = _hash_words(words) % buckets
        order = np.argsort(bucket_ids, kind="stable")
        for word_ids in np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1):
            batch = _pack_words(map(words.__getitem__, word_ids.tolist()))
            yield int(bucket_ids[word_ids[0]]), block_id, _pack_varints(
                np.diff(word_ids, prepend=0)
            ), batch


def _encode_bucket(
    batches: Iterator[tuple], ranks: Mapping[bytes, int]
) -> Iterator[tuple]:
    """Yield each batch's per-word token counts and token ids. Results are cached so each word is encoded once."""
    encode_word = cache(lambda word: array("I", merge_pairs(word, ranks)).tobytes())
    for block_id, word_ids, words in batches:
        tokens = list(map(encode_word, _unpack_words(words)))
        token_counts = np.fromiter(map(len, tokens), np.uint32, len(tokens)) // 4
        yield block_id, word_ids, _pack_varints(token_counts), _pack_varints(
            np.frombuffer(b"".join(tokens), np.uint32)
        )


def _assemble_document_tokens(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each document's id and token ids, concatenating the tokens of its words in order."""
    for doc_ids, lengths, packed_positions, batches in blocks:
        word_order = np.argsort(
            np.concatenate(
                [np.cumsum(_unpack_varints(batch["numbers"])) for batch in batches]
            )
        )
        tokens = np.concatenate(
            [_unpack_varints(batch["tokens"]) for batch in batches]
        ).astype(np.int32)
        token_counts = np.concatenate(
            [_unpack_varints(batch["sizes"]) for batch in batches]
        ).astype(np.int64)
        word_ends = np.cumsum(token_counts)[word_order]
        word_token_counts = token_counts[word_order]
        positions = _unpack_varints(packed_positions)
        for doc_id, (start, end) in zip(
            doc_ids, pairwise(accumulate(_unpack_varints(lengths).tolist(), initial=0))
        ):
            word_ids = positions[start:end]
            doc_token_counts = word_token_counts[word_ids]
            shifts = np.repeat(
                word_ends[word_ids] - np.cumsum(doc_token_counts), doc_token_counts
            )
            yield doc_id, tokens[shifts + np.arange(len(shifts))]
