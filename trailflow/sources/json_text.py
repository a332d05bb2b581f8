"""Executor-side helpers that parse or split the few JSON files that the JVM parser cannot handle."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import BinaryIO

import numpy as np

_WHITESPACE = " \t\r\n"
_TOKEN = re.compile(
    r"""[ \t\r\n]*+( [\[\]{}:,] | true | false | null
        | "(?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+"
        | -?(?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][+-]?[0-9]++)? )""",
    re.VERBOSE,
)
# Characters that can start a JSON value.
_VALUE_START_CHARS = '[{"tfn-0123456789'
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
# A Spark row cannot hold a record this large, so a file with no record boundary within this size is treated as corrupt.
_MAX_RECORD_BYTES = 1 << 30


def read_records(body: str) -> list[dict[str, str]] | None:
    """Parse each record's top-level fields, with no size or depth limit. Return ``None`` if the body is unreadable.

    Strings are returned as a double quote followed by the decoded text, numbers in plain decimal notation, and other
    values verbatim. For duplicate keys, the last value is used.
    """
    body = body.strip(_WHITESPACE)
    if _CLOSING_BRACKETS.get(body[:1]) != body[-1:]:
        return None
    record_depth = 1 if body[0] == "{" else 2
    records = []
    bracket_stack = []
    expected_chars = body[0]
    expects_key = False
    position = 0
    while (match := _TOKEN.match(body, position)) and (
        first_char := match[1][0]
    ) in expected_chars:
        position = match.end()
        if first_char == '"' and expects_key:
            expected_chars, expects_key = ":", False
            if len(bracket_stack) == record_depth:
                key = _decode_string(match[1])
        elif first_char == ":":
            expected_chars = _VALUE_START_CHARS
            if len(bracket_stack) == record_depth:
                value_start = position
        elif first_char in "[{,":
            bracket_stack += _CLOSING_BRACKETS.get(first_char, "")
            expects_key = bracket_stack[-1] == "}"
            expected_chars = (
                '"'
                if expects_key
                else _VALUE_START_CHARS if len(bracket_stack) > record_depth else "{"
            )
            expected_chars += _CLOSING_BRACKETS.get(first_char, "")
            if first_char == "{" and len(bracket_stack) == record_depth:
                records.append({})
        else:
            if first_char in "]}":
                bracket_stack.pop()
            expected_chars = "," + bracket_stack[-1] if bracket_stack else ""
            expects_key = False
            if len(bracket_stack) == record_depth:
                records[-1][key] = _to_raw_value(
                    body[value_start:position].lstrip(_WHITESPACE)
                )
    return records if position == len(body) and not bracket_stack else None


def _decode_string(literal: str) -> str:
    return json.loads(literal).encode(errors="replace").decode()


def _to_raw_value(value: str) -> str:
    if value[0] == '"':
        return '"' + _decode_string(value)
    if re.fullmatch(r"-?[0-9]+(?=[.eE])(\.[0-9]+)?([eE][+-]?0*[0-9]{1,4})?", value):
        integer_part, _, fractional_part = format(Decimal(value), "f").partition(".")
        return f"{integer_part}.{fractional_part.rstrip('0') or '0'}"
    return value


def split_array(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Stream a file containing one JSON array and split it into arrays of about ``chunk_bytes``.

    Yields ``(record_offset, chunk)``, where the offset is the number of preceding items. The file is readable if and
    only if every chunk is.
    """
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    record_offset = 0
    while block := stream.read(max(chunk_bytes, len(buffer))):
        buffer = (buffer + block).lstrip(_WHITESPACE.encode())
        if len(
            commas := _find_top_level_commas(buffer) if buffer.startswith(b"[") else ()
        ):
            yield record_offset, _invalidate_if_empty(buffer[: commas[-1]] + b"]")
            buffer = b"[" + buffer[commas[-1] + 1 :]
            record_offset = record_offset + len(commas)
        if len(buffer) > _MAX_RECORD_BYTES:
            buffer = b""
            break
    yield record_offset, _invalidate_if_empty(buffer) if record_offset else buffer


def _invalidate_if_empty(chunk: bytes) -> bytes:
    """Make an empty array unreadable: next to a split point, it means the source had an extra comma."""
    return b"" if re.fullmatch(rb"\[\s*\]\s*", chunk) else chunk


def _find_top_level_commas(text: bytes) -> np.ndarray:
    """Return the positions of commas that are outside strings and at nesting depth 1."""
    characters = np.frombuffer(
        text.replace(rb"\\", b"__").replace(rb"\"", b"__"), np.uint8
    )
    positions = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[characters])
    is_quote = characters[positions] == ord('"')
    positions = positions[~is_quote & (np.cumsum(is_quote) % 2 == 0)]
    delimiters = characters[positions]
    depth = np.cumsum(np.isin(delimiters, list(b"[{"))) - np.cumsum(
        np.isin(delimiters, list(b"]}"))
    )
    return positions[(delimiters == ord(",")) & (depth == 1)]
