"""Parse and format WARC 1.1 records (ISO 28500): a version line, named fields, a blank line, a block and two CRLFs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, RECORD_END])


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's raw header, including the terminating blank line. Return ``None`` at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise CorruptArchiveError("the stream ends inside a record's fields")
    return b"".join(lines)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    field_parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in field_parts
        if colon
    }


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the record's content block in chunks. Its end is determined solely by ``Content-Length``."""
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record states no length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the stream ends inside a record's block")
        remaining -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body if the block is an HTTP message, otherwise the block unchanged."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    blank_line = _BLANK_LINE.search(block)
    return block[blank_line.end() :] if blank_line else b""
