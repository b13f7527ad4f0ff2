"""Read and write WARC archives, including segmented records that span multiple files.

Reads and writes use Spark's built-in file sources, so they work on any file system and task retries do not produce
duplicate output.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, length, lit, sha2

from skyledger.functions.columns import alias_columns
from skyledger.llm.tasks import map_groups, map_rows
from skyledger.llm.warc_records import (
    BLANK_LINE,
    encode_chunked,
    sha1_base32,
    parse_header_fields,
    build_header,
    split_records,
    decode_chunked,
)
from skyledger.operators.skew import lookup_join
from skyledger.runtime import materialize, scratch_scope
from skyledger.sources.files import Folder

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id string, url string, date string, refers_to string, "
    "segments int, status string, payload binary, payload_digest string"
)
_UNKNOWN_URL = "about:blank"
_HTTP_HEADER = build_header(
    "HTTP/1.1 200 OK",
    {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row to gzipped WARC files in a new directory. Text payloads are written as UTF-8.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest id becomes a `response` and the
    others become `revisit` records that refer to it. A response is a chunked HTTP message, split into `continuation`
    records if it exceeds `segment_bytes`. Each file holds at most `file_bytes` of blocks, so a record can span files.

    Null payloads are written as empty, and payloads are never truncated. A null URL is written as `about:blank`;
    whitespace and other characters that are invalid in a URI are percent-encoded. Non-null ids are stored in a
    `Page-ID` field, and a null id sorts lowest. Record ids are derived from the id and payload, so duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    if not 0 < segment_bytes <= file_bytes or chunk_bytes < 1:
        raise ValueError("Sizes must be positive, and a file must hold a segment")
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        *alias_columns(
            id=col(id_col),
            url=col(url_col),
            payload=payload,
            content=sha2(payload, 256),
        )
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize = partial(
        _serialize_records,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )

    with scratch_scope(pages.sparkSession):
        by_content = hashed_pages.filter(
            length("payload") >= min_revisit_bytes
        ).groupBy("content")
        duplicates = by_content.agg(
            *alias_columns(original=F.max("id"), copies=count("*"))
        ).filter("copies > 1")
        joined = lookup_join(
            hashed_pages, materialize(duplicates), ["content"], "left", spread_by=["id"]
        )
        record_inputs = joined.selectExpr(
            "string(id)", "string(nullif(original, id))", "url", "payload"
        )
        # The string cast preserves the raw bytes, and the line separator adds the blank line that terminates a record.
        map_rows(record_inputs, serialize, "record binary").selectExpr(
            "string(record)"
        ).write.options(
            maxRecordsPerFile=file_bytes // segment_bytes,
            **{"zlib.compress.level": "BEST_SPEED"},
        ).text(
            output_dir, compression="gzip", lineSep=BLANK_LINE.decode()
        )
    folder = Folder(pages.sparkSession, output_dir)
    for name in folder.list():
        if name.endswith(".txt.gz"):
            folder.publish(name, name.removesuffix(".txt.gz") + ".warc.gz")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one `RECORD_SCHEMA` row per logical record.

    Segments are grouped by origin id, sorted by segment number and validated against the declared total length. Only
    segmented records are shuffled. `payload` is the dechunked body for HTTP messages and the raw block for other
    records. Revisit records have no payload; `refers_to` identifies the record that holds it.

    Corrupt records never raise. They get a null payload and a `status` other than `ok`: `damaged_record`,
    `missing_segment`, `conflicting_segments`, `wrong_total_length`, `broken_chunks` or `wrong_digest`. Segments are
    deduplicated, but unsegmented records are not. Empty files produce no rows. Gzipped files are streamed, while
    uncompressed files are loaded whole and must each be under 2 GB.
    """
    gzipped = spark.read.text(
        input_dir, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    ).select(
        "_metadata.file_path", concat(col("value").cast("binary"), lit(BLANK_LINE))
    )
    uncompressed = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    pieces = uncompressed.union(gzipped)
    segments = map_rows(
        pieces,
        _parse_segments,
        "origin string, number long, file string, head binary, block binary",
    )
    reassembled = map_groups(
        segments, ["origin"], ["number", "file"], _reassemble_segments, RECORD_SCHEMA
    )
    return map_rows(pieces, _parse_unsegmented_records, RECORD_SCHEMA).union(
        reassembled
    )


def _record_id(page_id: str | None, digest: str, segment_number: int = 1) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, digest, segment_number)))}>"


def _serialize_records(
    pages: Iterator[tuple], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple[bytes]]:
    """Yield the serialized WARC records for each page, without the terminating blank line."""
    for page_id, original_id, url, payload in pages:
        digest = sha1_base32(payload)
        is_response = original_id is None
        block = (
            _HTTP_HEADER + encode_chunked(payload, chunk_bytes)
            if is_response
            else _HTTP_HEADER
        )
        segments = [
            block[start : start + segment_bytes]
            for start in range(0, len(block), segment_bytes)
        ]
        first_segment_fields = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id and quote(page_id),
        }
        if not is_response:
            first_segment_fields["WARC-Profile"] = (
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            )
            first_segment_fields["WARC-Refers-To"] = _record_id(original_id, digest)
        for segment_number, segment in enumerate(segments, 1):
            segment_fields = (
                first_segment_fields
                if segment_number == 1
                else _continuation_fields(_record_id(page_id, digest))
            )
            fields = segment_fields | {
                "WARC-Record-ID": _record_id(page_id, digest, segment_number),
                "WARC-Date": date,
                "WARC-Target-URI": quote(url or _UNKNOWN_URL, safe=string.punctuation),
                "WARC-Segment-Number": segment_number if len(segments) > 1 else None,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(segments) > 1 else None
                ),
                "Content-Length": len(segment),
            }
            yield (build_header("WARC/1.1", fields) + segment,)


def _continuation_fields(origin_id: str) -> dict[str, str]:
    return {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}


def _iter_raw_records(
    pieces: Iterator[tuple], segmented: bool
) -> Iterator[tuple[str, bytes, bytes | None]]:
    """Yield the file, header and block of either the segmented or the unsegmented records."""
    for file, file_pieces in groupby(pieces, itemgetter(0)):
        for header, block in split_records(piece for _, piece in file_pieces):
            if (b"\r\nwarc-segment-number:" in header.lower()) == segmented:
                yield file, header, block


def _parse_unsegmented_records(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for file, header, block in _iter_raw_records(pieces, segmented=False):
        yield _build_record_row(
            file,
            parse_header_fields(header),
            1,
            "damaged_record" if block is None else "ok",
            block,
        )


def _parse_segments(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for file, header, block in _iter_raw_records(pieces, segmented=True):
        fields = parse_header_fields(header)
        yield _get_origin_id(fields), _parse_non_negative_int(
            fields["warc-segment-number"]
        ), file, header, block


def _get_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _parse_non_negative_int(text: str) -> int | None:
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _reassemble_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Reassemble one logical record from its segments, which must be sorted by segment number."""
    unique_segments, has_conflict = [], False
    for _, duplicates in groupby(segments, itemgetter(0)):
        unique_segments.append(first := next(duplicates))
        has_conflict |= any(duplicate[-1] != first[-1] for duplicate in duplicates)
    segment_numbers, files, headers, blocks = zip(*unique_segments)
    total_length = _parse_non_negative_int(
        parse_header_fields(headers[-1]).get("warc-segment-total-length", "")
    )
    if has_conflict:
        status = "conflicting_segments"
    elif None in blocks or None in segment_numbers:
        status = "damaged_record"
    elif total_length is None or segment_numbers != tuple(
        range(1, len(segment_numbers) + 1)
    ):
        status = "missing_segment"
    else:
        status = "ok" if total_length == sum(map(len, blocks)) else "wrong_total_length"
    yield _build_record_row(
        files[0],
        parse_header_fields(headers[0]),
        len(blocks),
        status,
        b"".join(blocks) if status == "ok" else None,
    )


def _build_record_row(
    file: str, fields: dict[str, str], segments: int, status: str, block: bytes | None
) -> tuple:
    """Build a `RECORD_SCHEMA` row, extracting the payload and verifying its digest."""
    payload = digest = None
    if block is not None and fields.get("warc-type") != "revisit":
        payload = _extract_payload(fields, block)
        if payload is None:
            status = "broken_chunks"
        elif not _digest_matches(
            fields.get("warc-payload-digest", ""), digest := sha1_base32(payload)
        ):
            status = "wrong_digest"
            payload = None
            digest = None
    page_id = fields.get("page-id")
    identifiers = (
        file,
        _get_origin_id(fields),
        fields.get("warc-type"),
        page_id and unquote(page_id),
    )
    capture_metadata = map(
        fields.get, ("warc-target-uri", "warc-date", "warc-refers-to")
    )
    return *identifiers, *capture_metadata, segments, status, payload, digest


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes | None:
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    http_header, _, body = block.partition(BLANK_LINE)
    return (
        decode_chunked(body)
        if parse_header_fields(http_header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
        else body
    )


def _digest_matches(declared_digest: str, digest: str) -> bool:
    """Return whether the declared SHA-1 (base32 or hex) matches `digest`. Other algorithms pass unchecked."""
    algorithm, _, value = declared_digest.upper().partition(":")
    return (
        algorithm != "SHA1"
        or value == digest
        or value == base64.b32decode(digest).hex().upper()
    )
