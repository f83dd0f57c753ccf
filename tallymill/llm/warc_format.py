"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

RECORD_SCHEMA = (
    "record_id string, type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, http_head string, fields string, payload binary, payload_bytes bigint, "
    "payload_digest string, intact boolean"
)

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"(?im)^content-length:[ \t]*([0-9]{1,18})")

# A gzip member ends with its uncompressed size as four little-endian bytes, so this limit keeps the last byte zero.
_GZIP_MEMBER_BYTES = 1 << 23


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional encoding in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Compress a record into its own gzip members so readers can seek to it. The last byte is always zero."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    starts = range(0, len(record), _GZIP_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + _GZIP_MEMBER_BYTES], level, wbits=31)
        for start in starts
    )


def _parse_headers(raw_headers: bytes) -> dict[str, list[str]]:
    headers: dict[str, list[str]] = {}
    for line in _HEADER_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip())
    return headers


def _parse_record(
    headers: dict[str, list[str]], block: bytes, is_complete: bool
) -> tuple:
    get_header = {name: values[0] for name, values in headers.items()}.get
    content_type = get_header("content-type", "")
    http_head = None
    payload = block
    if content_type.startswith("application/http"):
        raw_http_head, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_http_head.decode("latin-1")
    algorithm, _, declared_digest = (
        get_header("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if get_header("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_head or "")
        size = length_match and int(length_match[1])
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return (
        *map(
            get_header, ("warc-record-id", "warc-type", "warc-date", "warc-target-uri")
        ),
        headers.get("warc-concurrent-to", []),
        get_header("warc-refers-to"),
        http_head,
        (
            block.decode(errors="replace")
            if content_type.startswith("application/warc-fields")
            else None
        ),
        payload,
        size,
        digest,
        is_complete and declared_digest in (None, digest),
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Parse a byte stream into ``RECORD_SCHEMA`` rows, buffering one record at a time.

    Records are framed by their declared content length, so a payload may itself contain WARC records.
    Bytes between records are skipped.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find_marker(marker: bytes) -> int:
        while (position := buffer.find(marker)) < 0 and read_chunk():
            pass
        return position if position >= 0 else len(buffer)

    while True:
        del buffer[: find_marker(_VERSION_PREFIX)]
        if not buffer:
            return
        header_end = find_marker(_BLANK_LINE)
        headers = _parse_headers(buffer[:header_end])
        content_length = headers.get("content-length", [""])[0]
        start = header_end + len(_BLANK_LINE)
        end = start + (int(content_length) if content_length.isdecimal() else 0)
        while len(buffer) < end and read_chunk():
            pass
        yield _parse_record(
            headers,
            bytes(buffer[start:end]),
            content_length.isdecimal() and end <= len(buffer),
        )
        del buffer[:end]
