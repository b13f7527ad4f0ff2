"""Byte-level encoding and parsing of WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

# Terminates both a header and a record's block.
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", re.IGNORECASE
)
_CHUNK_LINE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def sha1_base32(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed or truncated."""
    chunks, offset = [], 0
    while size_match := _CHUNK_LINE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    return None


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield the header and block of each record in one file, which may be streamed in pieces of any size.

    Blocks are delimited by Content-Length, so they can contain any bytes, including nested archives. A corrupt or
    truncated record yields a None block, and parsing resumes at the next version line. Bytes between records are
    skipped.
    """
    pieces, buffer = iter(pieces), bytearray()

    def read_more() -> bool:
        piece = next(pieces, None)
        buffer.extend(piece or b"")
        return piece is not None

    while True:
        while not (version_match := _VERSION_LINE_PATTERN.search(buffer)):
            del buffer[: -len(b"WARC/10.10\r")]
            if not read_more():
                return
        del buffer[: version_match.start()]
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_more():
                yield bytes(buffer), None
                return
        header = bytes(buffer[:header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        length = int(length_match[1]) if length_match else 0
        while len(buffer) < length + len(BLANK_LINE) and read_more():
            pass
        if length_match and buffer.startswith(BLANK_LINE, length):
            yield header, bytes(buffer[:length])
            del buffer[: length + len(BLANK_LINE)]
        else:
            yield header, None
