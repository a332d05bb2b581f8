"""Per-runner split times, stage rankings and overtakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import format_local_time, millis_between
from trailflow.operators.inversions import count_inversions
from trailflow.operators.joins import broadcast_if_small
from trailflow.operators.ranking import with_rank
from trailflow.race.dimensions import course_stages
from trailflow.race.merge import roster_checkins
from trailflow.race.passages import (
    LEG_KEY,
    RUN_KEY,
    course_order_window,
    completed_legs,
    compute_net_times,
    build_passages,
    with_next_passage,
)
from trailflow.race.sheets import sheet_route
from trailflow.sources.tables import Race
from trailflow.storage import materialize

# Checkpoint tags used in the manual timing sheets.
SHEET_TAGS = ("CP1", "CP2", "CP3", "CP4", "CP5", "CP6")


def compute_leg_splits(race: Race) -> DataFrame:
    """Return the duration of each completed leg, and the pace where the leg distance is known."""
    pace = F.when(F.col("leg_km") > 0, F.col("leg_ms") / 60_000 / F.col("leg_km"))
    return completed_legs(race).select(
        "runner_id", *LEG_KEY, "leg_ms", pace.alias("pace_min_per_km")
    )


def compute_stage_positions(race: Race) -> DataFrame:
    """Rank runners by net time at each stage after the start, with places gained since their previous passage."""
    net_times_df = materialize(
        compute_net_times(build_passages(race)).select(
            *RUN_KEY, "stage_id", "position", "elapsed_ms"
        ),
        "net-times",
    )
    places_gained = F.lag("standing").over(course_order_window()) - F.col("standing")
    return with_rank(net_times_df, ["stage_id"], "elapsed_ms", "standing").select(
        "runner_id",
        "stage_id",
        "elapsed_ms",
        "standing",
        places_gained.alias("places_gained"),
    )


def count_leg_overtakes(race: Race) -> DataFrame:
    """Count exactly how many others each runner overtook, and was overtaken by, on each completed leg."""
    legs_df = completed_legs(race).select(
        "runner_id",
        *LEG_KEY,
        F.unix_millis("entered_at").alias("entered"),
        F.unix_millis("left_at").alias("left"),
    )
    return count_inversions(
        legs_df, ["from_stage_id"], "runner_id", "entered", "left"
    ).select(
        "runner_id",
        *LEG_KEY,
        F.col("passed").alias("overtook"),
        F.col("passed_by").alias("overtaken_by"),
    )


def interpolate_missing_passages(race: Race) -> DataFrame:
    """Estimate times for stages without a scan, interpolating by distance between the previous and next passages."""
    gaps_df = (
        with_next_passage(build_passages(race))
        .filter(
            (F.col("next_position") > F.col("position") + 1)
            & (F.col("next_passed_at") > F.col("passed_at"))
        )
        .withColumn(
            "position",
            F.explode(F.sequence(F.col("position") + 1, F.col("next_position") - 1)),
        )
        .withColumnsRenamed({"stage_id": "before_stage_id", "distance_km": "before_km"})
    )
    stages_df = course_stages(race.stages).select(
        "route_id", "position", "stage_id", "distance_km"
    )
    before_km = F.col("before_km")
    stage_km = F.col("distance_km")
    after_km = F.col("next_distance_km")
    distance_fraction = (stage_km - before_km) / (after_km - before_km)
    return (
        gaps_df.join(broadcast_if_small(stages_df), ["route_id", "position"])
        .filter((before_km < stage_km) & (stage_km < after_km))
        .select(
            "runner_id",
            "stage_id",
            "before_stage_id",
            F.col("next_stage_id").alias("after_stage_id"),
            F.col("passed_at").alias("before_at"),
            (millis_between("passed_at", "next_passed_at") * distance_fraction).alias(
                "estimated_ms_after"
            ),
        )
    )


def build_split_matrix(race: Race, tags: Sequence[str] = SHEET_TAGS) -> DataFrame:
    """Pivot merged local times into one row per runner and one column per tag, for routes with a timing sheet."""
    places_df = race.tag_places.select(
        sheet_route(race.event).alias("route"), "place_key", "tag"
    )
    is_eligible = F.isnotnull("bib_number") & (
        F.col("corrected_route") == F.col("route")
    )
    min_time_exprs = [
        F.min(F.when(is_eligible & (F.col("tag") == tag), F.col("scanned_at"))).alias(
            tag.lower()
        )
        for tag in tags
    ]
    return (
        roster_checkins(race)
        .filter(F.col("route").isin(*race.event.routes))
        .join(broadcast_if_small(places_df), ["route", "place_key"], "left")
        .groupBy("runner_id", "bib_number", "route")
        .agg(*min_time_exprs)
        .withColumns(
            {
                tag.lower(): format_local_time(tag.lower(), race.event.zone)
                for tag in tags
            }
        )
    )
