"""Scanner timestamp parsing and local time formatting."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted scanner timestamp format: 2025-12-06T01:50:00.000Z
_SCAN_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_scan_timestamp(text: Column | str) -> Column:
    """Parse a scanner's UTC timestamp, returning null if the format or the value is invalid.

    The ``Z`` is stripped before the cast, which would otherwise spend a third of its time on the time zone lookup.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.substring(text, 1, 23).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_SCAN_TIME_PATTERN),
        F.timestamp_millis(F.timestamp_diff("MILLISECOND", _epoch_ntz(), parsed)),
    )


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit((dt - _EPOCH) // timedelta(microseconds=1)))


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``duration`` that contains ``timestamp``."""
    epoch_millis = F.unix_millis(timestamp)
    return F.timestamp_millis(
        epoch_millis - F.pmod(epoch_millis, F.lit(to_millis(duration)))
    )


def _to_local_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, zone))


def _format_wall_clock(local_seconds: Column) -> Column:
    """Format as ``2025-12-06 08:50:00``. Uses TIMESTAMP_NTZ because ``date_format`` applies the session time zone."""
    return F.timestamp_add("SECOND", local_seconds, _epoch_ntz()).cast("string")


def format_local_time(timestamp: Column | str, zone: str) -> Column:
    """Format the time of day in ``zone``, such as ``08:50:00``."""
    return F.substring(_format_wall_clock(_to_local_seconds(timestamp, zone)), -8, 8)


def format_local_iso(
    timestamp: Column | str, zone: str, *, z_suffix: bool = False
) -> Column:
    """The time in ``zone`` with its offset and without fractions, such as ``2025-12-06T08:50:00+07:00``.

    ``z_suffix`` ends the same local reading in ``Z``, for consumers that show the text without converting it.
    """
    local_seconds = _to_local_seconds(timestamp, zone)
    local_iso = F.replace(_format_wall_clock(local_seconds), F.lit(" "), F.lit("T"))
    return F.concat(
        local_iso,
        (
            F.lit("Z")
            if z_suffix
            else _format_utc_offset(local_seconds - F.unix_seconds(timestamp))
        ),
    )


def _format_utc_offset(seconds: Column) -> Column:
    minutes = F.floor(F.abs(seconds) / 60)
    return F.concat(
        F.when(seconds < 0, "-").otherwise("+"),
        F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((minutes % 60).cast("string"), 2, "0"),
    )
