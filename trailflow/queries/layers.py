"""Jobs that build the silver and gold layers, including the intermediate silver steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event
from trailflow.functions.times import timestamp_literal
from trailflow.operators.joins import union_all
from trailflow.plans.exports import CheckinsByRoute, export_sorted
from trailflow.plans.gold import build_gold, read_gold
from trailflow.plans.incremental import IncrementalSilver
from trailflow.plans.lake import SILVER, Lake
from trailflow.plans.silver import build_silver
from trailflow.race import dimensions, sheets, timelines
from trailflow.race.merge import revised_checkins, roster_checkins, silver_checkins
from trailflow.race.scans import correct_scans
from trailflow.session import run_concurrently
from trailflow.sources.tables import Race
from trailflow.storage import join_path, unique_folder_path, write_and_read_back

# Local race-day times at which the scans received so far were loaded into silver.
UPLOAD_CUTOFFS = tuple(timedelta(hours=hour) for hour in (8, 11, 24))
# The local time at which provisional timelines were published.
PROVISIONAL_AT = timedelta(hours=12)


def checkpoint_map(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return each checkpoint with its route name and place key, the join key between routes and sheets."""
    race = Race.from_folder(spark, data_dir, event)
    return dimensions.build_checkpoint_map(race.stages, race.routes)


def runner_roster(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return each registration with its bib and route name."""
    race = Race.from_folder(spark, data_dir, event)
    return dimensions.runner_roster(race.runners, race.routes)


def corrected_scans(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Classify the scans of registered runners and reassign wrong-route scans to the checkpoint's route."""
    race = Race.from_folder(spark, data_dir, event)
    roster = dimensions.runner_roster(race.runners, race.routes)
    return correct_scans(
        race.checkins, roster, dimensions.build_checkpoint_map(race.stages, race.routes)
    )


def sheet_clock_times(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Parse the ``H.MM`` cell of each manually entered sheet row into hours, minutes and a timestamp."""
    sheet_times = sheets.sheet_times(Race.from_folder(spark, data_dir, event))
    return sheet_times.select(
        "sheet", "bib", "tag", "time_text", "clock_hours", "clock_minutes", "scanned_at"
    )


def sheet_scans(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return the check-ins derived from the sheet rows, before they are merged with the scans."""
    return sheets.sheet_scans(Race.from_folder(spark, data_dir, event))


def silver_all_routes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build ``silver/all`` from the scans and both sheets, and return its check-ins.

    The result has one row per runner and checkpoint, plus a placeholder row for each runner with no check-in or no
    bib. Sheet times take precedence over scanner times, and wrong-route scans are reassigned.
    """
    lake = Lake(spark, output or unique_folder_path(spark, "silver"))
    build_silver(lake, Race.from_folder(spark, data_dir, event))
    return lake.read(SILVER, ALL_ROUTES, "checkins")


def silver_by_route(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    routes: Sequence[str] = (),
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build ``silver/<route>`` for each route from the scans and its own sheet, and return the combined check-ins."""
    lake, routes = (
        Lake(spark, output or unique_folder_path(spark, "silver")),
        routes or event.routes,
    )
    build_silver(lake, Race.from_folder(spark, data_dir, event), routes)
    return union_all(lake.read(SILVER, route, "checkins") for route in routes)


def silver_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build ``silver/all`` under the strict rules, and return its check-ins with the source of each time.

    Sheet times apply only to their own route, invalid times are written to ``rejected_times``, and runners
    without a bib keep their scans.
    """
    lake = Lake(spark, output or unique_folder_path(spark, "silver"))
    build_silver(
        lake,
        Race.from_folder(spark, data_dir, event),
        rules=sheets.STRICT,
        with_time_source=True,
    )
    return lake.read(SILVER, ALL_ROUTES, "checkins")


def silver_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[timedelta] = UPLOAD_CUTOFFS,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build silver from the scans uploaded before the first cutoff, then upsert the later ones batch by batch.

    Returns the stored check-ins, which match a full rebuild, each with the number of the batch that loaded it.
    """
    race = Race.from_folder(spark, data_dir, event)
    table = IncrementalSilver(
        spark, join_path(output or unique_folder_path(spark, "silver"), "checkins")
    )
    before_cutoff = [
        F.col("created_at") < timestamp_literal(event.midnight + cutoff)
        for cutoff in cutoffs
    ] + [F.lit(True)]
    table.start(race.with_tables(checkins=race.checkins.filter(before_cutoff[0])))
    for index in range(1, len(before_cutoff)):
        table.add_scans(
            race,
            race.checkins.filter(before_cutoff[index] & ~before_cutoff[index - 1]),
            batch_no=index + 1,
        )
    return table.read()


def silver_route_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    route: str = "25KM",
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Write scan-only silver partitioned by route, refresh one route with its sheet, and return the full table."""
    race = Race.from_folder(spark, data_dir, event)
    table = CheckinsByRoute(
        spark, join_path(output or unique_folder_path(spark, "silver"), "checkins")
    )
    table.replace_all(silver_checkins(race.with_sheets([])))
    table.replace_route(
        silver_checkins(race.with_sheets(race.event.sheets_for(route)), route=route),
        route,
    )
    return table.read()


def silver_sorted_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Export all silver check-ins with row numbers, globally sorted by bib (as a string) and then course order."""
    checkins = silver_checkins(Race.from_folder(spark, data_dir, event))
    return export_sorted(
        checkins, join_path(output or unique_folder_path(spark, "export"), "checkins")
    )


def gold_timelines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    routes: Sequence[str] = (),
    single_file: bool = False,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build silver and then ``gold/<route>`` for each route, and return the published timelines, one per bib."""
    lake, routes = (
        Lake(spark, output or unique_folder_path(spark, "gold")),
        routes or event.routes,
    )
    build_silver(lake, Race.from_folder(spark, data_dir, event), routes)
    run_concurrently(
        spark,
        lambda route: build_gold(lake, route, event, single_file=single_file),
        routes,
    )
    return union_all(read_gold(lake, route) for route in routes)


def gold_all_routes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build ``silver/all`` and ``gold/all``, and return the timelines, including those of routes with no sheet."""
    lake = Lake(spark, output or unique_folder_path(spark, "gold"))
    build_silver(lake, Race.from_folder(spark, data_dir, event))
    build_gold(lake, ALL_ROUTES, event)
    return read_gold(lake, ALL_ROUTES)


def runner_timelines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zone: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Write one JSON timeline per runner, so shared bibs are not merged and runners without scans are included."""
    race = Race.from_folder(spark, data_dir, event)
    timelines_df = timelines.runner_timelines(roster_checkins(race), zone or event.zone)
    return write_and_read_back(
        timelines_df,
        join_path(output or unique_folder_path(spark, "gold"), "runner_timelines"),
        "json",
    )


def timeline_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    provisional_at: timedelta = PROVISIONAL_AT,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Find and republish the timelines changed by late-arriving scans and sheets since provisional publication."""
    race = Race.from_folder(spark, data_dir, event)
    changes = timelines.changed_timelines(
        revised_checkins(race, event.midnight + provisional_at), event.zone
    )
    path = join_path(output or unique_folder_path(spark, "gold"), "changed_timelines")
    return write_and_read_back(changes, path, "json").drop("checkpoints")
