"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?(\r?\n)")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short, stable error code."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in values."""
    lines = ["WARC/1.1"] + [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(["\r\n".join(lines).encode(), _LINE_END * 2, block, _LINE_END * 2])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, lowercasing names and joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise FormatError("cut_off")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_next_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes] | None:
    lines = [next((line for line in stream if line.strip()), None)]
    if lines[0] is None:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise FormatError("not_a_record")
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    if not re.fullmatch("[0-9]{1,10}", length := fields.get("content-length", "")):
        raise FormatError("not_a_record")
    return fields, _read_block(stream, int(length))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped archive, raising on corruption."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while record := _read_next_record(stream):
            yield record
    except EOFError as error:
        raise FormatError("cut_off") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise FormatError("bad_compression") from error


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        start, line_end = header.end(), header[2]
        end = start + int(header[1], 16)
        if end == start:
            return b"".join(chunks)
        offset = end + len(line_end)
        if body[end:offset] != line_end:
            break
        chunks.append(body[start:end])
    raise FormatError("bad_chunks")


def extract_payload(block: bytes, content_type: str | None) -> bytes:
    """Return an HTTP message's body without chunked encoding, or a non-HTTP block unchanged."""
    if not (content_type or "").lower().startswith("application/http"):
        return block
    if not (separator := _BLANK_LINE.search(block)):
        raise FormatError("bad_http_header")
    transfer_encoding = parse_fields(block[: separator.start()]).get(
        "transfer-encoding", ""
    )
    body = block[separator.end() :]
    return (
        decode_chunked(body) if transfer_encoding.lower().endswith("chunked") else body
    )


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def parse_digest(digest: str | None) -> str | None:
    """Convert a ``sha1:``-prefixed base32 or hex digest to lowercase hex, or else return None."""
    match = re.fullmatch(
        "sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (digest or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())
