"""Per-race configuration: date, time zone and manual timing sheets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

ALL_ROUTES = "ALL"

SCANNER = "scanner"
SCANNER_PRIORITY = 0


@dataclass(frozen=True)
class Sheet:
    """A worksheet of times recorded manually by the marshals of one route.

    Conflicts between sources are resolved by highest priority. Every sheet takes precedence over the scanners.
    """

    name: str
    route: str
    priority: int

    @property
    def table(self) -> str:
        """The name of the table containing this sheet's rows."""
        return f"excel_{self.name}"

    @property
    def source(self) -> str:
        """The source label used in reports for times from this sheet."""
        return f"sheet_{self.name}"


@dataclass(frozen=True)
class Event:
    """A race. Sheet times are local times on ``day`` in ``zone``, a region ID or a UTC offset like ``+07:00``."""

    day: date
    zone: str
    sheets: tuple[Sheet, ...]

    def __post_init__(self) -> None:
        priorities = [sheet.priority for sheet in self.sheets]
        if len(set(priorities)) < len(priorities) or any(
            p <= SCANNER_PRIORITY for p in priorities
        ):
            raise ValueError(
                f"sheet priorities must be distinct and above {SCANNER_PRIORITY}: {priorities}"
            )

    @property
    def midnight(self) -> datetime:
        """The start of race day as a timezone-aware datetime."""
        tz = (
            datetime.strptime(self.zone, "%z").tzinfo
            if self.zone[:1] in "+-"
            else ZoneInfo(self.zone)
        )
        return datetime.combine(self.day, time(), tz)

    @property
    def routes(self) -> tuple[str, ...]:
        """The routes that have a sheet. These are published by default."""
        return tuple(dict.fromkeys(sheet.route for sheet in self.sheets))

    def sheets_for(self, route: str) -> tuple[Sheet, ...]:
        """Return the sheets for ``route`` (case-insensitive), or all sheets for ``ALL``.

        A route with no sheet falls back to the highest-priority sheet, whose marshals record every passing runner.
        """
        if route.lower() == ALL_ROUTES.lower():
            return self.sheets
        route_sheets = tuple(
            sheet for sheet in self.sheets if sheet.route.lower() == route.lower()
        )
        return route_sheets or tuple(
            sorted(self.sheets, key=lambda sheet: sheet.priority)[-1:]
        )


# Default race configuration for the jobs. The zone is a fixed offset because a region ID would apply
# historical time zone rules when formatting timestamps from a scanner whose clock was reset to 1900.
DEFAULT_EVENT = Event(
    day=date(2025, 12, 6),
    zone="+07:00",
    sheets=(Sheet("10k", "10KM", 1), Sheet("25k", "25KM", 2)),
)
