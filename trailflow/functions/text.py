"""Extraction of keys and numbers from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"


def extract_place(stage_name: Column | str) -> Column:
    """Extract the trimmed place name: the text after the last colon, or the whole stage name if there is none."""
    return F.trim(F.substring_index(stage_name, ":", -1))


def normalize_key(text: Column | str) -> Column:
    """Trim and lowercase free text for use as a grouping key."""
    return F.lower(F.trim(text))


def is_integer(text: Column | str) -> Column:
    """Check whether ``text`` is an ASCII integer of any length, allowing a sign and surrounding spaces."""
    return F.regexp_like(text, F.lit(_INTEGER_PATTERN))


def parse_integer(text: Column | str) -> Column:
    """Parse an ASCII integer, allowing a sign and surrounding spaces. Invalid input returns null."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")
