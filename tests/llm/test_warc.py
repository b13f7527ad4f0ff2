"""WARC read and write tests. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.queries import warc_round_trip
from skyledger.llm.warc import read_warc, write_warc
from skyledger.llm.warc_records import encode_chunked, split_records, decode_chunked
from tests.llm.corpus import collect_by_id, with_conflicting_columns

CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;note=x\r\nhello\r\nA\r\n, archives\r\n0\r\nX: y\r\n\r\n"


def record(block: bytes, *fields: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        *fields,
        "Content-Type: application/http",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_segment_records(
    record_id: str, total: int = len(CHUNKED_HTTP_RESPONSE)
) -> list[bytes]:
    """Split the HTTP response into 12 WARC segments, with boundaries inside the header and the chunk framing."""
    first_block, *continuation_blocks = (
        CHUNKED_HTTP_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_HTTP_RESPONSE), 8)
    )
    records = [
        record(
            first_block,
            "WARC-Type: response",
            f"WARC-Record-ID: {record_id}",
            "WARC-Segment-Number: 1",
        )
    ]
    for segment_number, block in enumerate(continuation_blocks, 2):
        fields = [
            "WARC-Type: continuation",
            f"warc-segment-origin-id:\r\n {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        records.append(
            record(
                block,
                *fields,
                *[f"WARC-Segment-Total-Length: {total}"]
                * (segment_number == len(continuation_blocks) + 1),
            )
        )
    return records


def create_pages_df(spark, rows, payload_type="string"):
    return spark.createDataFrame(rows, f"page_id long, url string, html {payload_type}")


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload
    assert decode_chunked(encode_chunked(payload, chunk_size)[:-4]) is None


@given(
    st.lists(st.binary(max_size=20) | st.just(record(b"inner")), max_size=4),
    st.integers(1, 50),
)
def test_splits_records_regardless_of_buffer_boundaries(blocks, buffer_size):
    archive = b"".join(map(record, blocks))
    buffers = (
        archive[start : start + buffer_size]
        for start in range(0, len(archive), buffer_size)
    )
    assert [block for _, block in split_records(buffers)] == blocks


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete_segments = build_segment_records("whole")
    gap_segments = build_segment_records("gap")
    conflict_segments = build_segment_records("clash")
    records = [
        *complete_segments,
        *complete_segments[2:5],
        *gap_segments[:3],
        *gap_segments[4:],
        *build_segment_records("headless")[1:],
        *build_segment_records("endless")[:-1],
    ]
    records += [
        *build_segment_records("length", total=5),
        *conflict_segments,
        conflict_segments[1].replace(b"200", b"404"),
    ]
    records += [
        record(CHUNKED_HTTP_RESPONSE[:-16], "WARC-Record-ID: chunks"),
        record(CHUNKED_HTTP_RESPONSE, "WARC-Record-ID: single"),
        b"stray bytes",
    ]
    records += [
        record(
            CHUNKED_HTTP_RESPONSE,
            "WARC-Record-ID: digest",
            "WARC-Payload-Digest: sha1:" + "A" * 32,
        )
    ]
    records += [
        record(CHUNKED_HTTP_RESPONSE, "WARC-Record-ID: short").replace(b"hello", b"")
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2])
        + record(CHUNKED_HTTP_RESPONSE, "WARC-Record-ID: cut")[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "empty.warc").touch()

    assert collect_by_id(
        read_warc(spark, str(tmp_path)).drop("file"), "status", "payload"
    ) == {
        **dict.fromkeys(("whole", "single"), ("ok", b"hello, archives")),
        **dict.fromkeys(("gap", "headless", "endless"), ("missing_segment", None)),
        **dict.fromkeys(("short", "cut"), ("damaged_record", None)),
        "length": ("wrong_total_length", None),
        "clash": ("conflicting_segments", None),
        "chunks": ("broken_chunks", None),
        "digest": ("wrong_digest", None),
    }


def test_arbitrary_binary_payloads_round_trip(spark, tmp_path):
    payloads = [
        random.Random(2).randbytes(1_000_000),
        b"\r\n\r\n\r\n\r",
        record(b"inner"),
        b"0\r\n\r\n",
        None,
    ]
    rows = [
        (page_id, "http://example.org/a b\r\nWARC-Type: forged", payload)
        for page_id, payload in enumerate(payloads)
    ]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [*rows, (None, None, b"anonymous")], "binary")
    )
    write_warc(
        pages_df,
        str(archive_dir),
        segment_bytes=1_000,
        chunk_bytes=333,
        file_bytes=200_000,
    )

    records_df = read_warc(spark, str(archive_dir)).select("page_id", "url", "payload")
    encoded_url = "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    expected = {
        str(page_id): (encoded_url, payload or b"")
        for page_id, payload in enumerate(payloads)
    }
    assert collect_by_id(records_df, "url", "payload") == expected | {
        None: ("about:blank", b"anonymous")
    }
    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 5 and all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(page_id, None, html) for page_id, html in enumerate(["é", "é", "a", "a"])]
    write_warc(
        create_pages_df(spark, rows), str(tmp_path / "archives"), min_revisit_bytes=2
    )
    record_types = collect_by_id(
        read_warc(spark, str(tmp_path / "archives")).select("page_id", "record_type"),
        "record_type",
    )
    assert record_types == {
        "0": "revisit",
        "1": "response",
        "2": "response",
        "3": "response",
    }


def test_revisits_refer_to_max_page_id_with_same_payload(spark, tmp_path, any_size):
    htmls = [
        None,
        "",
        "é" * 40_000,
        "<p>alone</p>",
        "é" * 40_000,
        *["<p>common</p>"] * 60,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    create_pages_df(spark, rows + rows[2:5]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = [(html or "").encode() for html in htmls]
    max_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}

    def build_expected_row(page_id: int, payload: bytes) -> tuple:
        type_and_reference = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        return (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    actual = collect_by_id(
        warc_round_trip(spark, str(tmp_path)),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == {
        page_id: build_expected_row(page_id, payload)
        for page_id, payload in enumerate(payloads)
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).isEmpty()
