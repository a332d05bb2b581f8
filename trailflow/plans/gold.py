"""Gold layer: one nested timeline per bib, written as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.config import DEFAULT_EVENT, Event
from trailflow.plans.lake import GOLD, SILVER, Lake
from trailflow.race.timelines import TIMELINE_SCHEMA, bib_timelines
from trailflow.storage import write_and_count


def build_gold(
    lake: Lake,
    route: str,
    event: Event = DEFAULT_EVENT,
    *,
    single_file: bool = False,
    z_suffix: bool = False,
) -> dict[str, int]:
    """Overwrite ``gold/<route>`` from the route's silver check-ins, and return the number of timelines.

    Each record contains ``bib`` (or ``runner_id`` for a runner without one) and ``checkpoints``. It also includes
    ``route`` unless silver is filtered to a single route. ``single_file`` repartitions the output into one partition,
    so use it only when the route's timelines are small enough for one machine to write.
    """
    route_name = lake.require(SILVER, route).route_name
    timelines_df = bib_timelines(
        lake.read(SILVER, route, "checkins"), event.zone, z_suffix=z_suffix
    )
    if route_name is not None:
        timelines_df = timelines_df.drop("route")
    if single_file:
        timelines_df = timelines_df.repartition(1)

    lake.begin(GOLD, route)
    counts = {
        "timelines": write_and_count(timelines_df, lake.folder(GOLD, route), "json")
    }
    lake.finish(GOLD, route, counts, route_name)
    return counts


def read_gold(lake: Lake, route: str, *, with_runner_id: bool = False) -> DataFrame:
    """Read a route's published timelines, with columns ``route``, ``bib`` and ``checkpoints``.

    ``with_runner_id`` adds ``runner_id`` to identify timelines without a bib, which only the strict rules publish.
    """
    route_name = lake.require(GOLD, route).route_name
    schema = (
        f"{TIMELINE_SCHEMA}, runner_id string" if with_runner_id else TIMELINE_SCHEMA
    )
    timelines_df = lake.spark.read.schema(schema).json(lake.folder(GOLD, route))
    return (
        timelines_df
        if route_name is None
        else timelines_df.withColumn("route", F.lit(route_name))
    )
