"""``python -m trailflow.streaming``: run one live job on the files that arrive in an inbox."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from trailflow.cli import (
    add_event_options,
    add_session_options,
    build_event,
    create_session,
)
from trailflow.sources.tables import Race
from trailflow.streaming.job import LiveJob
from trailflow.streaming.layers import (
    LiveBronzeCheckins,
    LivePriorityMerge,
    LiveTimelines,
)
from trailflow.streaming.operations import (
    CheckpointLoad,
    DeviceSessions,
    WrongRouteAlerts,
)
from trailflow.streaming.progress import LiveLeaders, OverdueRunners

LIVE_JOBS: dict[str, type[LiveJob]] = {
    "bronze_checkins": LiveBronzeCheckins,
    "priority_merge": LivePriorityMerge,
    "timelines": LiveTimelines,
    "wrong_route_alerts": WrongRouteAlerts,
    "checkpoint_load": CheckpointLoad,
    "device_sessions": DeviceSessions,
    "leaders": LiveLeaders,
    "overdue_runners": OverdueRunners,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="trailflow-live", description="Keep one live view of a race current."
    )
    add = parser.add_argument
    add("job", choices=LIVE_JOBS)
    add(
        "--data",
        required=True,
        help="folder or URI with the roster and the course as <table>.parquet",
    )
    add(
        "--inbox",
        required=True,
        help="folder or URI under which Parquet files arrive, in one subfolder per table",
    )
    add(
        "--output",
        required=True,
        help="folder or URI of the job's tables and checkpoint; a job resumes from it",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "30 seconds"',
    )
    mode_group.add_argument(
        "--final",
        action="store_true",
        help="no more files will come: let open deadlines expire",
    )
    add_event_options(parser)
    add_session_options(parser)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process available files and stop, or keep running at the trigger interval. Sheets are expected in the inbox."""
    event = build_event(args)
    race = replace(Race.from_folder(spark, args.data, event), sheets=event.sheets)
    job = LIVE_JOBS[args.job](race, args.output)
    streams = job.open_inbox(args.inbox)
    if args.every:
        job.follow(streams, args.every)
    else:
        job.start(streams, availableNow=True).awaitTermination()
    if args.final:
        job.close()


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session, run the requested job and stop the session."""
    args = parse_arguments(argv)
    with create_session(args) as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
