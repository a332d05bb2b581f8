"""``python -m trailflow.queries``: list the jobs, or run one over a folder of tables and show or save its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trailflow.cli import (
    add_event_options,
    add_session_options,
    build_event,
    create_session,
)
from trailflow.config import DEFAULT_EVENT
from trailflow.queries import (
    audits,
    ingestion,
    layers,
    learning,
    live,
    people,
    results,
    workflows,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

COMMAND = "trailflow-job"
JOBS: Jobs = {
    name: member
    for module in (
        ingestion,
        layers,
        workflows,
        audits,
        results,
        people,
        learning,
        live,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, command: str = COMMAND
) -> argparse.Namespace:
    """Parse and validate command-line arguments. ``--help`` includes a summary of each job."""
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=command,
        description="Run one job over a folder of tables.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=jobs, metavar="job", help="one of the jobs below")
    add_arg(
        "--data",
        required=True,
        help="folder or URI that holds the input tables as <table>.parquet",
    )
    add_arg(
        "--output",
        help="folder or URI for the tables of a job that writes some (default: a new scratch folder)",
    )
    add_arg(
        "--save",
        help="write the result to this new folder or URI instead of showing it",
    )
    add_arg(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="file format for --save",
    )
    add_arg("--rows", type=int, default=20, help="how many rows to show")
    add_event_options(parser)
    add_session_options(parser)
    options = parser.parse_args(argv)
    job_params = inspect.signature(jobs[options.job]).parameters
    if build_event(options) != DEFAULT_EVENT and "event" not in job_params:
        parser.error(f"{options.job} takes no --day, --zone or --sheet")
    if options.output and "output" not in job_params:
        parser.error(
            f"{options.job} writes no tables of its own; use --save to keep its result"
        )
    return options


def run(spark: SparkSession, options: argparse.Namespace, jobs: Jobs = JOBS) -> None:
    """Run the selected job in an existing Spark session and show or save its result."""
    job = jobs[options.job]
    job_kwargs = {"output": options.output, "event": build_event(options)}
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        options.data,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if options.save:
        result.write.format(options.format).option("header", True).save(options.save)
    else:
        result.printSchema()
        result.show(options.rows, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, command: str = COMMAND
) -> None:
    """Start a Spark session, run the selected job and stop the session."""
    options = parse_arguments(argv, jobs, command)
    with create_session(options) as spark:
        run(spark, options, jobs)


if __name__ == "__main__":
    main()
