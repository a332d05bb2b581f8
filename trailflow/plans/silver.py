"""Silver layer: the roster, checkpoint map and corrected, merged check-ins, per route or across all routes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event
from trailflow.operators.ranking import first_per_key
from trailflow.plans.lake import BRONZE, SILVER, Lake
from trailflow.race.dimensions import build_checkpoint_map, runner_roster
from trailflow.race.merge import (
    Run,
    apply_bib_rule,
    build_checkins_by_run,
    filter_by_route,
)
from trailflow.race.sheets import LENIENT, MergeRules, sheet_times
from trailflow.session import run_concurrently
from trailflow.sources.tables import Race
from trailflow.storage import materialize

_DIMENSION_KEYS = {"runners": "runner_id", "routes": "route_id", "stages": "stage_id"}

log = logging.getLogger(__name__)


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key, by upload time, then source file, then record number. Drops null keys."""
    newest_first = [
        F.desc(name) for name in ("uploaded_at", "source_file", "record_no")
    ]
    return first_per_key(df.filter(F.isnotnull(key)), [key], newest_first)


def load_bronze(
    lake: Lake,
    routes: Sequence[str],
    tag_places_df: DataFrame,
    event: Event = DEFAULT_EVENT,
) -> Race:
    """Load a ``Race`` from the bronze tables of the given routes, which must have been ingested in the same run.

    Runners, routes and stages updated by later files are deduplicated to their latest record.
    """
    route_by_table = {
        table: route for route in routes for table in lake.require(BRONZE, route).counts
    }

    def load_table(table: str) -> DataFrame:
        df = lake.read(BRONZE, route_by_table[table], table).drop("rescued")
        if table in _DIMENSION_KEYS and "record_no" in df.columns:
            return materialize(get_latest_records(df, _DIMENSION_KEYS[table]), table)
        return df

    return Race.from_frames(
        run_concurrently(lake.spark, load_table, route_by_table)
        | {"tag_places": tag_places_df},
        event,
    )


def select_routes(
    routes_df: DataFrame, route_args: Sequence[str], declared_routes: Sequence[str] = ()
) -> dict[str, str | None]:
    """Resolve each argument to a route name case-insensitively, taking the first in sort order if several match.

    Names in ``declared_routes`` resolve even if they are absent from ``routes_df``. ``ALL`` resolves to ``None``
    (no route filter). Unknown names also resolve to ``None`` and log a warning.
    """
    name_lookup = {name.lower(): name for name in declared_routes} | {
        ALL_ROUTES.lower(): None
    }
    if unresolved_args := [
        route_arg.lower()
        for route_arg in route_args
        if route_arg.lower() not in name_lookup
    ]:
        names_df = routes_df.groupBy(F.lower("route_name").alias("spelling")).agg(
            F.min("route_name")
        )
        name_lookup |= dict(
            names_df.filter(F.col("spelling").isin(unresolved_args)).collect()
        )
    for route_arg in unresolved_args:
        if route_arg not in name_lookup:
            log.warning(
                "no route is named %s, so its silver keeps the rows of all routes",
                route_arg,
            )
    return {route_arg: name_lookup.get(route_arg.lower()) for route_arg in route_args}


def build_silver(
    lake: Lake,
    race: Race,
    routes: Sequence[str] = (ALL_ROUTES,),
    rules: MergeRules = LENIENT,
    *,
    with_time_source: bool = False,
    listed_routes_only: bool = False,
) -> dict[str, dict[str, int]]:
    """Overwrite ``runners``, ``checkpoints`` and ``checkins`` under each ``silver/<route>``, and return row counts.

    Each run reads only its route's sheets but the scans of all runners, because a scan can reassign a runner to the
    route. ``corrections`` counts the route's reassigned and manually recorded check-ins, computed in the same pass.
    If the rules reject invalid times, those sheet rows are quarantined in a fourth table, ``rejected_times``.

    Routes are resolved by :func:`select_routes`. Routes declared by the event's sheets always resolve, unless
    ``listed_routes_only`` is set.
    """
    route_names = select_routes(
        race.routes, routes, () if listed_routes_only else race.event.routes
    )
    runs = {
        route: Run(name or ALL_ROUTES, race.event.sheets_for(route))
        for route, name in route_names.items()
    }
    checkins_by_route = build_checkins_by_run(race, rules, runs)

    def write_route(route: str) -> dict[str, int]:
        (route_name, sheets), observation = runs[route], Observation()
        checkins_df = checkins_by_route[route].observe(
            observation, F.count_if("corrected").alias("rows")
        )
        checkins_df = apply_bib_rule(checkins_df, race, rules, route_name)
        tables = {
            "checkins": (
                checkins_df if with_time_source else checkins_df.drop("time_source")
            ),
            "runners": filter_by_route(
                runner_roster(race.runners, race.routes), "route", route_name
            ),
            "checkpoints": filter_by_route(
                build_checkpoint_map(race.stages, race.routes),
                "checkpoint_route",
                route_name,
            ),
        }
        if rules.real_times_only:
            rejected_df = sheet_times(race.with_sheets(sheets), rules).filter(
                F.isnull("clock_minutes")
            )
            tables["rejected_times"] = rejected_df.select(
                "sheet", "bib", "time_text", "tag"
            )

        lake.begin(SILVER, route)
        counts = run_concurrently(
            lake.spark,
            lambda table: lake.write(tables[table], SILVER, route, table),
            tables,
        )
        counts["corrections"] = observation.get["rows"]
        lake.finish(
            SILVER,
            route,
            counts,
            route_names[route],
            schemas={table: df.schema for table, df in tables.items()},
        )
        return counts

    return run_concurrently(lake.spark, write_route, runs)
