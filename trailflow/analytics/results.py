"""Finisher rankings, runner status and participation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.numbers import age_group
from trailflow.operators.joins import broadcast_if_small, skew_join
from trailflow.operators.ranking import build_rank_table
from trailflow.race.dimensions import FINISH, with_route_name
from trailflow.race.passages import get_finishers, stage_scans
from trailflow.sources.tables import Race
from trailflow.storage import materialize


def compute_route_results(race: Race) -> DataFrame:
    """Return each finisher's net time, overall and gender rank on their route, and gap to the winner."""
    finishers_df = materialize(get_finishers(race, "bib_number", "gender"), "finishers")
    # Wrap gender in a struct to make the join key null-safe, so one join looks up both ranks for every finisher.
    keyed_df = finishers_df.withColumn("category", F.struct("gender"))
    route_ranks_df = build_rank_table(
        keyed_df, ["route_id"], "elapsed_seconds"
    ).withColumnRenamed("rank", "route_rank")
    gender_ranks_df = build_rank_table(
        keyed_df, ["route_id", "category"], "elapsed_seconds"
    ).drop("least")
    ranks_df = gender_ranks_df.join(route_ranks_df, ["route_id", "elapsed_seconds"])
    return skew_join(
        keyed_df, ranks_df, ["route_id", "category", "elapsed_seconds"]
    ).select(
        *finishers_df.columns,
        "route_rank",
        F.when(F.isnotnull("gender"), F.col("rank")).alias("gender_rank"),
        (F.col("elapsed_seconds") - F.col("least")).alias("behind_seconds"),
    )


def compute_age_group_podiums(race: Race, top_n: int = 3) -> DataFrame:
    """Return the fastest finishers per route, gender and age group; ties share a rank.

    Spark applies the rank limit within each partition before the shuffle, so no task processes a whole group.
    """
    group_cols = ("route_id", "gender", "age_group")
    podium_rank = F.rank().over(
        Window.partitionBy(*group_cols).orderBy("elapsed_seconds")
    )
    return (
        get_finishers(race, "gender", "age")
        .withColumn("age_group", age_group(F.col("age")))
        .dropna(subset=group_cols)
        .withColumn("podium_rank", podium_rank)
        .filter(F.col("podium_rank") <= top_n)
        .select(
            "runner_id",
            *group_cols,
            "elapsed_seconds",
            F.col("podium_rank").cast("long"),
        )
    )


def _aggregate_scans_by_runner(race: Race) -> DataFrame:
    """Aggregate valid scans at known stages per runner ID into ``stages_seen``, ``finished`` and the latest scan."""
    stages_df = race.stages.select(
        "stage_id", F.equal_null("stage_type", F.lit(FINISH)).alias("is_finish")
    )
    latest_scan_sort_key = F.struct(-F.unix_micros("seen_at"), "stage_id")
    return (
        stage_scans(race.checkins)
        .groupBy("runner_id", "stage_id")
        .agg(F.max("scanned_at").alias("seen_at"))
        .filter(F.isnotnull("seen_at"))
        .join(broadcast_if_small(stages_df), "stage_id")
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("stages_seen"),
            F.max("is_finish").alias("finished"),
            F.max("seen_at").alias("last_seen_at"),
            F.min(latest_scan_sort_key)["stage_id"].alias("last_stage_id"),
        )
    )


def get_latest_runner_status(race: Race) -> DataFrame:
    """Return each runner's status (``finished``, ``out`` or ``not_seen``) and latest scan stage and time."""
    status = (
        F.when(F.col("finished"), "finished")
        .when(F.isnotnull("finished"), "out")
        .otherwise("not_seen")
    )
    return race.runners.join(
        _aggregate_scans_by_runner(race), "runner_id", "left"
    ).select(
        "runner_id",
        "bib_number",
        status.alias("race_status"),
        "last_stage_id",
        "last_seen_at",
        F.coalesce("stages_seen", F.lit(0)).alias("stages_seen"),
    )


def build_participation_cube(race: Race) -> DataFrame:
    """Count registered, seen and finished runners by route, gender and age group, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the aggregated dimensions: 4 for route, 2 for gender, 1 for age group.
    """
    dimensions = ("route", "gender", "age_group")
    runners_df = with_route_name(race.runners, race.routes, "route").withColumn(
        "age_group", age_group(F.col("age"))
    )
    base_counts_df = (
        runners_df.join(_aggregate_scans_by_runner(race), "runner_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("registered"),
            F.count("finished").alias("seen"),
            F.count_if("finished").alias("finished"),
        )
    )
    measures = ("registered", "seen", "finished")
    return (
        base_counts_df.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select("rolled_up", *dimensions, *measures)
    )
