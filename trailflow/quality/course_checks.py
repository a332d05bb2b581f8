"""Checks that flag route and timing anomalies for referees to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.times import millis_between
from trailflow.operators.joins import broadcast_if_small, skew_join
from trailflow.operators.ranking import exact_median
from trailflow.race.dimensions import filter_checkpoints
from trailflow.race.merge import merge_times
from trailflow.race.passages import (
    LEG_KEY,
    RUN_KEY,
    course_order_window,
    completed_legs,
    earliest_stage_scans,
    compute_net_times,
    build_passages,
)
from trailflow.sources.tables import Race
from trailflow.storage import materialize


def _ordered_checkpoints(race: Race) -> DataFrame:
    return broadcast_if_small(
        filter_checkpoints(race.stages)
        .select("checkpoint_id", "route_id", "sequence_order")
        .dropna()
    )


def _registered_route_times(race: Race) -> DataFrame:
    """Return timestamped silver check-ins at the ordered checkpoints of each runner's registered route."""
    checkpoints = _ordered_checkpoints(race)
    runners_with_bib = race.runners.filter(F.isnotnull("bib_number")).select(
        *RUN_KEY, "bib_number"
    )
    return (
        merge_times(
            race.with_tables(
                checkins=race.checkins.join(checkpoints, "checkpoint_id", "left_semi")
            )
        )
        .filter(F.isnotnull("scanned_at"))
        .join(checkpoints, "checkpoint_id")
        .join(runners_with_bib, list(RUN_KEY))
    )


def find_missed_checkpoints(race: Race) -> DataFrame:
    """Find checkpoints on each runner's route that have no time although a later one does, with the next timed one."""
    timed_checkpoints = F.sort_array(
        F.collect_list(F.struct("sequence_order", "checkpoint_id"))
    )
    runs = (
        _registered_route_times(race)
        .repartition(*RUN_KEY)
        .groupBy(*RUN_KEY, "bib_number")
        .agg(
            timed_checkpoints.alias("timed"), F.max("sequence_order").alias("furthest")
        )
    )
    later_checkpoints = F.filter(
        "timed",
        lambda checkpoint: checkpoint["sequence_order"] > F.col("sequence_order"),
    )
    return (
        runs.join(_ordered_checkpoints(race), "route_id")
        .filter(F.col("sequence_order") < F.col("furthest"))
        .filter(~F.array_contains("timed.checkpoint_id", F.col("checkpoint_id")))
        .select(
            "runner_id",
            "checkpoint_id",
            "bib_number",
            "sequence_order",
            F.get(later_checkpoints, 0)["checkpoint_id"].alias("next_checkpoint_id"),
        )
    )


def find_backward_times(race: Race) -> DataFrame:
    """Find silver times that are earlier than the runner's time at the previous checkpoint."""
    route_window = Window.partitionBy(*RUN_KEY).orderBy(
        "sequence_order", "checkpoint_id"
    )
    return (
        _registered_route_times(race)
        .select(
            "runner_id",
            "checkpoint_id",
            "scanned_at",
            F.lag("checkpoint_id").over(route_window).alias("previous_checkpoint_id"),
            F.lag("scanned_at").over(route_window).alias("previous_at"),
        )
        .withColumn("backward_ms", millis_between("scanned_at", "previous_at"))
        .filter(F.col("backward_ms") > 0)
    )


def find_route_switchers(race: Race, min_stages: int = 2) -> DataFrame:
    """Find runners whose route with the most scanned stages is not their registered route, excluding ties."""
    stage_routes = race.stages.select(
        "stage_id", F.col("route_id").alias("ran_route_id")
    ).dropna()
    registrations = race.runners.select(
        "runner_id", F.col("route_id").alias("registered_route_id")
    )
    per_route = (
        earliest_stage_scans(race.checkins)
        .join(broadcast_if_small(stage_routes), "stage_id")
        .repartition("runner_id")
        .groupBy("runner_id", "ran_route_id")
        .agg(F.count("*").alias("stages_on_ran"))
        .join(registrations, "runner_id")
    )
    runner_window = Window.partitionBy("runner_id")
    rank_window = runner_window.orderBy(F.desc("stages_on_ran"))
    is_registered_route = F.equal_null("ran_route_id", "registered_route_id")
    next_highest_count = F.lead("stages_on_ran", 1, 0).over(rank_window)
    is_unique_max = (F.row_number().over(rank_window) == 1) & (
        F.col("stages_on_ran") > next_highest_count
    )
    return (
        per_route.select(
            "runner_id",
            "registered_route_id",
            "ran_route_id",
            "stages_on_ran",
            F.sum(F.when(is_registered_route, F.col("stages_on_ran")).otherwise(0))
            .over(runner_window)
            .alias("stages_on_registered"),
            is_unique_max.alias("sole_top"),
        )
        .filter(
            F.col("sole_top")
            & (F.col("stages_on_ran") >= min_stages)
            & ~is_registered_route
        )
        .drop("sole_top")
    )


def find_implausible_legs(race: Race, max_ratio: float = 0.5) -> DataFrame:
    """Find legs completed in less than ``max_ratio`` times the exact median duration for that leg."""
    legs = materialize(
        completed_legs(race).select("runner_id", *LEG_KEY, "leg_ms"), "legs"
    )
    medians = exact_median(legs, ["from_stage_id"], "leg_ms").withColumnRenamed(
        "median", "median_ms"
    )
    return (
        skew_join(legs, materialize(medians, "leg-medians"), ["from_stage_id"])
        .filter(F.col("leg_ms") < max_ratio * F.col("median_ms"))
        .select(
            *legs.columns,
            "median_ms",
            (F.col("leg_ms") / F.col("median_ms")).alias("time_ratio"),
        )
    )


def find_cutoff_breaches(race: Race, seconds_per_km: float = 900) -> DataFrame:
    """Find passages whose net time exceeds the stage's cut-off (its distance times the slowest allowed pace).

    Net time is measured from the runner's own start. ``over_ms`` is the excess, ``first_breach`` flags the runner's
    first breach in course order, and ``went_on`` indicates whether they subsequently passed a later stage.
    """
    later_stages_window = course_order_window().rowsBetween(
        1, Window.unboundedFollowing
    )
    has_continued = F.coalesce(
        F.max("passed_at").over(later_stages_window) > F.col("passed_at"), F.lit(False)
    )
    limit_seconds = F.when(
        F.col("distance_km") > 0,
        F.round(F.col("distance_km") * seconds_per_km).try_cast("long"),
    )
    first_breach = (F.row_number().over(course_order_window()) == 1).alias(
        "first_breach"
    )
    return (
        compute_net_times(build_passages(race, "bib_number"))
        .withColumns({"went_on": has_continued, "limit_seconds": limit_seconds})
        .withColumn(
            "over_ms",
            F.col("elapsed_ms") - F.try_multiply("limit_seconds", F.lit(1000)),
        )
        .filter(F.col("over_ms") > 0)
        .select(
            "runner_id",
            "stage_id",
            "bib_number",
            "passed_at",
            "limit_seconds",
            "over_ms",
            first_breach,
            "went_on",
        )
    )
