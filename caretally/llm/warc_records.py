"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts) -> str:
    """Return a deterministic record ID derived from the given values."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def build_http_header(payload_bytes: int, content_type: str) -> bytes:
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {payload_bytes}"
    return header.encode() + _BLANK_LINE


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = block.partition(_BLANK_LINE)
    return _fields(header.split(b"\r\n")[1:]), body


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzipped record, adding its length and block digest and omitting None fields."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    header_fields = {
        name: value
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    }
    header = b"\r\n".join(
        [
            _VERSION,
            *(f"{name}: {value}".encode() for name, value in header_fields.items()),
        ]
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its verified block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise CorruptArchiveError(f"A record begins with {version[:40]!r}")
        fields = _fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(fields["content-length"]))
        is_complete = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if (
            not is_complete
            or fields["warc-block-digest"] != f"sha1:{base32_sha1(block)}"
        ):
            raise CorruptArchiveError(
                f"Record {fields['warc-record-id']} is cut off or altered"
            )
        yield fields, block
