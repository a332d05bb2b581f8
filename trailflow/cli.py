"""Command-line interface for running one layer or the full workflow for selected routes."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event, Sheet
from trailflow.plans.bronze import LAYOUTS
from trailflow.plans.lake import BRONZE, LAYERS, SILVER, Lake, MissingLayerError
from trailflow.plans.workflow import Workflow
from trailflow.quality.corrections import correction_report
from trailflow.race.sheets import LENIENT, STRICT
from trailflow.session import PROFILES, build_session

WORKFLOW = "workflow"

log = logging.getLogger(__name__)


def add_event_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by :func:`build_event`."""
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=DEFAULT_EVENT.day,
        help="race day, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--zone",
        default=DEFAULT_EVENT.zone,
        help="region or offset of the sheets and the timelines",
    )
    parser.add_argument(
        "--sheet",
        action="append",
        type=_parse_key_value,
        metavar="NAME=ROUTE",
        help="a hand-kept sheet and its route; repeat it in rising priority (default: 10k=10KM, then 25k=25KM)",
    )


def build_event(args: argparse.Namespace) -> Event:
    """Build the event configuration from the parsed arguments."""
    sheets = tuple(
        Sheet(*sheet, priority)
        for priority, sheet in enumerate(args.sheet or (), start=1)
    )
    return Event(args.day, args.zone, sheets or DEFAULT_EVENT.sheets)


def add_session_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by :func:`create_session`."""
    add = parser.add_argument
    add(
        "--profile",
        choices=PROFILES,
        help="session profile (default: local if APP_ENV=local, else cluster)",
    )
    add(
        "--conf",
        action="append",
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def create_session(args: argparse.Namespace) -> SparkSession:
    """Configure logging to stderr and create a Spark session from the parsed arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trailflow").setLevel(logging.INFO)
    return build_session(args.profile, settings=dict(args.conf or ()))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, lowercasing the step and route."""
    parser = argparse.ArgumentParser(
        prog="trailflow", description="Take race timing data from bronze to gold."
    )
    add = parser.add_argument
    add(
        "step",
        nargs="?",
        default=BRONZE,
        type=str.lower,
        help=f"{', '.join(LAYERS)}, or {WORKFLOW} for all three",
    )
    add(
        "route",
        nargs="?",
        default=ALL_ROUTES,
        type=str.lower,
        help="a route, several joined by commas, or ALL",
    )
    add(
        "--base", required=True, help="folder or URI under which the layers are written"
    )
    add(
        "--source",
        help="folder or URI of the sources and tag_places (default: the base)",
    )
    add(
        "--layout",
        choices=LAYOUTS,
        default="files",
        help="raw files, tables of uploads, or parsed tables",
    )
    add(
        "--strict",
        action="store_true",
        help="silver: own-route sheet times only, no unreal times, keep all scans",
    )
    add(
        "--preview",
        type=int,
        metavar="ROWS",
        help="silver: afterwards, show this many of the run's corrections",
    )
    add("--single-file", action="store_true", help="gold: write one file per route")
    add(
        "--z-suffix",
        action="store_true",
        help="gold: end local times in Z instead of their true offset",
    )
    add(
        "--resume",
        action="store_true",
        help=f"{WORKFLOW}: skip the steps that are complete and up to date",
    )
    add("--job-id", help="bronze: stamp every row with this id")
    add_event_options(parser)
    add_session_options(parser)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the requested step in an existing session. Return 0, or log the step, route and error and return 1."""
    workflow = Workflow(
        Lake(spark, args.base),
        args.source or args.base,
        layout=LAYOUTS[args.layout],
        event=build_event(args),
        rules=STRICT if args.strict else LENIENT,
        job_id=args.job_id,
        single_file=args.single_file,
        z_suffix=args.z_suffix,
        listed_routes_only=True,
    )
    routes = args.route.split(",")
    try:
        if args.step == WORKFLOW:
            workflow.run(routes, resume=args.resume)
        else:
            workflow.run_layer(args.step, routes)
        if args.preview and args.step in (SILVER, WORKFLOW):
            for route in routes:
                correction_report(workflow.landed_race(route), workflow.rules).show(
                    args.preview, truncate=False
                )
    except Exception as exc:
        is_unexpected = not isinstance(exc, (MissingLayerError, ValueError))
        log.error(
            "step %s failed for route %s: %s",
            args.step,
            args.route,
            exc,
            exc_info=is_unexpected,
        )
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Create a Spark session, run the requested step, stop the session and return the exit code."""
    args = parse_arguments(argv)
    with create_session(args) as spark:
        return run(spark, args)
