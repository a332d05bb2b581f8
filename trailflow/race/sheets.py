"""Parse manual timing sheets and map their bibs to runners and their tags to checkpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.config import Event, Sheet
from trailflow.functions.clock import ClockTime, lenient_reading, strict_reading
from trailflow.operators.joins import broadcast_if_small, skew_join, union_all
from trailflow.race.dimensions import build_checkpoint_map, checkpoint_places
from trailflow.sources.schemas import SHEET_FIELDS, fields_to_ddl
from trailflow.sources.tables import Race
from trailflow.storage import create_small_dataframe

_ROWS_PER_BUNDLE = 256
_HOT_KEY_BUNDLES = 1000


@dataclass(frozen=True)
class MergeRules:
    """Options that control merge strictness. All three default to the lenient behaviour.

    ``own_route_only``: apply a sheet time only to the sheet's route, not to every route through that location.
    ``real_times_only``: reject cells that are not a valid time of day instead of parsing them best-effort.
    ``keep_runners_without_bib``: keep these runners' check-ins instead of emitting one placeholder row.
    """

    own_route_only: bool = False
    real_times_only: bool = False
    keep_runners_without_bib: bool = False


LENIENT = MergeRules()
STRICT = MergeRules(
    own_route_only=True, real_times_only=True, keep_runners_without_bib=True
)


def _sheet_rows(race: Race) -> DataFrame:
    """Union all available sheets, adding ``sheet``, ``time_source`` and ``priority`` to each row."""
    if not race.sheets:
        schema = f"{fields_to_ddl(SHEET_FIELDS)}, sheet string, time_source string, priority int"
        return create_small_dataframe(race.spark, [], schema)
    columns = [F.col(field.column).cast(field.type) for field in SHEET_FIELDS]

    def load_sheet(sheet: Sheet) -> DataFrame:
        labels = {
            "sheet": sheet.name,
            "time_source": sheet.source,
            "priority": sheet.priority,
        }
        return race.table(sheet.table).select(
            *columns, *[F.lit(value).alias(name) for name, value in labels.items()]
        )

    return union_all(map(load_sheet, race.sheets))


def sheet_times(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Return all sheet rows with their parsed clock time and the corresponding ``scanned_at`` timestamp."""
    clock_time = (strict_reading if rules.real_times_only else lenient_reading)(
        F.col("time_text")
    )
    return (
        _sheet_rows(race)
        .withColumns(
            {"clock_hours": clock_time.hours, "clock_minutes": clock_time.minutes}
        )
        .withColumn(
            "scanned_at",
            ClockTime(F.col("clock_hours"), F.col("clock_minutes")).on_race_day(
                race.event
            ),
        )
    )


def sheet_route(event: Event) -> Column:
    """Map the ``sheet`` column to the name of the route that the sheet belongs to."""
    routes = [
        F.when(F.col("sheet") == sheet.name, sheet.route) for sheet in event.sheets
    ]
    return F.coalesce(*routes, F.lit(None).cast("string"))


def tag_checkpoint_mapping(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Map each ``sheet`` and ``tag`` to the checkpoints it applies to, with one row per ``checkpoint_id``."""
    if not rules.own_route_only:
        return race.tag_places.join(checkpoint_places(race.stages), "place_key").select(
            "sheet", "tag", "checkpoint_id"
        )
    return (
        race.tag_places.join(
            build_checkpoint_map(race.stages, race.routes), "place_key"
        )
        .filter(F.col("checkpoint_route") == sheet_route(race.event))
        .select("sheet", "tag", "checkpoint_id")
    )


def runners_with_bib(race: Race) -> DataFrame:
    """Return ``runner_id`` and ``bib`` for runners with a bib. Bibs are not necessarily unique."""
    return race.runners.select(
        "runner_id", F.col("bib_number").cast("string").alias("bib")
    ).dropna()


def sheet_scans(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Return one check-in per timed sheet row, runner matching its bib and checkpoint matching its tag.

    Duplicate rows are collapsed into a few bundles for the roster join and exploded again afterwards.
    """
    timed_rows = sheet_times(race, rules).filter(
        F.isnotnull("clock_minutes") & F.isnotnull("bib")
    )
    bundles = timed_rows.groupBy(
        "bib", "sheet", "tag", "priority", "scanned_at"
    ).count()
    bundles = bundles.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(_ROWS_PER_BUNDLE)))
    )
    copy_indices = F.sequence(
        "first", F.least("count", F.col("first") + _ROWS_PER_BUNDLE - 1)
    )
    tag_map = tag_checkpoint_mapping(race, rules).join(
        build_checkpoint_map(race.stages, race.routes), "checkpoint_id"
    )
    return (
        skew_join(bundles, runners_with_bib(race), ["bib"], hot_rows=_HOT_KEY_BUNDLES)
        .join(broadcast_if_small(tag_map), ["sheet", "tag"])
        .withColumn("copy", F.explode(copy_indices))
        .select(
            "runner_id",
            F.col("bib").alias("bib_number"),
            "checkpoint_id",
            "sequence_order",
            "place_key",
            "scanned_at",
            F.col("checkpoint_route").alias("corrected_route"),
            "priority",
        )
    )


def with_reject_reason(race: Race) -> DataFrame:
    """Return all sheet rows, with the first applicable reject ``reason`` for rows that produce no check-in."""
    known_bibs = (
        runners_with_bib(race)
        .select("bib", F.lit(True).alias("bib_is_held"))
        .distinct()
    )
    place_lookup = (
        checkpoint_places(race.stages)
        .select("place_key", F.lit(True).alias("has_checkpoint"))
        .distinct()
    )
    tags = race.tag_places.join(place_lookup, "place_key", "left")
    reason = (
        F.when(F.isnull("clock_minutes"), "bad_minutes")
        .when(F.isnull("bib_is_held"), "unknown_bib")
        .when(F.isnull("place_key"), "unknown_tag")
        .when(F.isnull("has_checkpoint"), "no_checkpoint")
    )
    return (
        skew_join(sheet_times(race), known_bibs, ["bib"], "left")
        .join(broadcast_if_small(tags), ["sheet", "tag"], "left")
        .withColumn("reason", reason)
    )


def rejected_sheet_rows(race: Race) -> DataFrame:
    """Return the sheet rows excluded from silver, with their raw values and reject ``reason``."""
    return (
        with_reject_reason(race)
        .filter(F.isnotnull("reason"))
        .select("sheet", "bib", "time_text", "tag", "reason")
    )
