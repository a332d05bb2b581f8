"""Parsing of ``H.MM`` times entered manually by marshals.

Spreadsheets treat these cells as numbers and drop trailing zeros, so ``8.5`` means 08:50.
"""

from __future__ import annotations

import calendar
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailflow.config import Event

_PADDED_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]{1,6})\s*\z"
_VALID_TIME_PATTERN = r"\A *([01]?[0-9]|2[0-3])(\.([0-5][0-9]?)?)? *\z"
# Hours and two-digit minutes, optionally separated by a colon or comma.
_ALTERNATE_TIME_PATTERN = r"\A([0-9]{1,2})[:,]?([0-9]{2})\z"
# The digits 0 to 9 in Thai script.
_THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"

_SECONDS_PER_DAY = 86_400


class ClockTime(NamedTuple):
    """Hours and minutes after midnight. ``minutes`` is null if the cell could not be parsed."""

    hours: Column
    minutes: Column

    def on_race_day(self, event: Event) -> Column:
        """Convert to a race-day timestamp in the event's time zone. Times beyond 24 hours roll over to other days."""
        seconds = self.hours * 3600 + self.minutes * 60
        time_of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
        wall_clock = F.timestamp_seconds(
            time_of_day + calendar.timegm(event.day.timetuple())
        )
        return F.timestamp_seconds(
            F.unix_seconds(F.to_utc_timestamp(wall_clock, event.zone))
            + seconds
            - time_of_day
        )


def _parse_integer(text: Column) -> Column:
    return F.regexp_extract(text, _PADDED_INTEGER_PATTERN, 1).try_cast("long")


def lenient_reading(cell: Column) -> ClockTime:
    """Parse a time, defaulting invalid hours and missing minutes to 0, so null and ``DNF`` become midnight.

    Parsing fails only when the minutes are present but non-numeric, as in ``7.x``.
    """
    parts = F.split(cell, r"\.")
    minute_digits = F.rpad(F.coalesce(F.get(parts, 1), F.lit("")), 2, "0")
    return ClockTime(
        F.coalesce(_parse_integer(F.get(parts, 0)), F.lit(0)),
        _parse_integer(minute_digits),
    )


def strict_reading(cell: Column) -> ClockTime:
    """Parse only valid times of day, from ``0`` to ``23.59``, allowing surrounding spaces."""
    parsed = lenient_reading(F.trim(cell))
    return ClockTime(
        parsed.hours, F.when(cell.rlike(_VALID_TIME_PATTERN), parsed.minutes)
    )


def normalize_time_cell(cell: Column) -> Column:
    """Trim spaces, convert Thai digits to ASCII, and normalize ``7:30``, ``7,30`` and ``730`` to ``7.30``."""
    return F.regexp_replace(
        F.translate(F.trim(cell), _THAI_DIGITS, string.digits),
        _ALTERNATE_TIME_PATTERN,
        "$1.$2",
    )
