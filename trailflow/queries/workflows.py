"""The end-to-end medallion workflow, plus drills that exercise restart and step-by-step execution on real data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailflow import cli
from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event
from trailflow.operators.joins import union_all
from trailflow.plans.bronze import archived_uploads, parsed_tables
from trailflow.plans.gold import read_gold
from trailflow.plans.lake import BRONZE, GOLD, SILVER, Lake
from trailflow.plans.workflow import Workflow, build_inventory, summarise_route_outcomes
from trailflow.storage import unique_folder_path, create_small_dataframe

# CLI calls covering missing upstream layers, default arguments, mixed case, an unknown step and a rerun.
DRILL_CALLS = (
    "silver 10km",
    "",
    "BRONZE 10km",
    "gold 10km",
    "silver 10KM",
    "gold 10km",
    "publish 10km",
    "bronze 10km",
)
# Covers all routes at once, the two routes with a spreadsheet, one without, and a typo.
ROUTE_ARGUMENTS = ("all", "10km", "25km", "1_5km", "10kn")

log = logging.getLogger(__name__)


def medallion_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    routes: Sequence[str] = (),
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Process the uploaded JSON files and workbooks through bronze, silver and gold, and return the timelines."""
    lake, routes = (
        Lake(spark, output or unique_folder_path(spark, "medallion")),
        routes or event.routes,
    )
    Workflow(lake, data_dir, archived_uploads, event).run(routes)
    return union_all(read_gold(lake, route) for route in routes)


def route_dispatch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = ROUTE_ARGUMENTS,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Build bronze and silver per route argument and gold once for all routes, and return row counts per argument.

    Arguments are matched to route names case-insensitively. An unmatched argument triggers a warning, applies no route
    filter and produces no timelines.
    """
    lake = Lake(spark, output or unique_folder_path(spark, "routes"))
    workflow = Workflow(lake, data_dir, parsed_tables, event, listed_routes_only=True)
    for layer, routes in (
        (BRONZE, [ALL_ROUTES, *arguments]),
        (SILVER, [ALL_ROUTES, *arguments]),
        (GOLD, [ALL_ROUTES]),
    ):
        workflow.run_layer(layer, routes)
    return summarise_route_outcomes(lake, arguments)


class _InjectedFailure(Exception):
    """Raised to simulate a failure during the restart drill."""


class _FaultInjectingLake(Lake):
    """A lake that fails when writing the last route's silver ``checkins``; its other silver tables are still written."""

    def write(self, rows: DataFrame, layer: str, route: str, table: str) -> int:
        if self.folder(layer, route, table) == self.folder(
            SILVER, DEFAULT_EVENT.routes[-1], "checkins"
        ):
            raise _InjectedFailure(f"stopped inside {layer} {route}")
        return super().write(rows, layer, route, table)


def medallion_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run on the parsed tables, inject a failure in silver, resume from bronze, and return row counts per table.

    The counts match those of an uninterrupted run.
    """
    base_path = output or unique_folder_path(spark, "restart")
    routes = DEFAULT_EVENT.routes
    try:
        Workflow(_FaultInjectingLake(spark, base_path), data_dir, parsed_tables).run(
            routes
        )
    except _InjectedFailure as exc:
        log.info("%s; resuming", exc)
    lake = Lake(spark, base_path)
    Workflow(lake, data_dir, parsed_tables).run(routes, resume=True)
    return build_inventory(lake, routes)


def step_entry_point(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a sequence of CLI calls against an empty lake and return each call's exit code and output row count."""
    lake = Lake(spark, output or unique_folder_path(spark, "steps"))
    outcomes = []
    for call_no, call in enumerate(DRILL_CALLS, start=1):
        options = cli.parse_arguments(
            [
                *call.split(),
                "--base",
                lake.base,
                "--source",
                data_dir,
                "--layout",
                "tables",
            ]
        )
        exit_code = cli.run(spark, options)
        row_count = (
            None
            if exit_code
            else _read_main_table(lake, options.step, options.route).count()
        )
        outcomes.append((call_no, options.step, options.route, exit_code, row_count))
    return create_small_dataframe(
        spark,
        outcomes,
        "call_no int, step string, route string, exit_code int, row_count long",
    )


def _read_main_table(lake: Lake, layer: str, route: str) -> DataFrame:
    return (
        read_gold(lake, route) if layer == GOLD else lake.read(layer, route, "checkins")
    )
