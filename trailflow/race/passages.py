"""Track runners' progress along their registered course using scanner data only.

A *passage* is a registered runner's earliest valid scan at a stage of their course. A *leg* connects consecutive
stages and is complete when both have passages, the second strictly later. Scans are first aggregated by runner and
stage, which limits each runner to one row per stage and keeps per-runner window partitions small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailflow.functions.times import millis_between, parse_scan_timestamp
from trailflow.operators.joins import broadcast_if_small
from trailflow.race.dimensions import FINISH, START, course_stages
from trailflow.sources.tables import Race

RUN_KEY = ("runner_id", "route_id")
LEG_KEY = ("from_stage_id", "to_stage_id")


def course_order_window() -> WindowSpec:
    """Return a per-runner window in course order. It reuses the passage join's partitioning, so it adds no shuffle."""
    return Window.partitionBy(*RUN_KEY).orderBy("position")


def stage_scans(checkins: DataFrame) -> DataFrame:
    """Add ``stage_id`` and parse ``scanned_at`` as a timestamp (null if invalid)."""
    return checkins.withColumns(
        {
            "stage_id": F.col("checkpoint_id"),
            "scanned_at": parse_scan_timestamp("scanned_at"),
        }
    )


def earliest_stage_scans(checkins: DataFrame) -> DataFrame:
    """Return the earliest valid scan time as ``passed_at`` for each ``runner_id`` and ``stage_id`` that has one."""
    earliest = (
        stage_scans(checkins)
        .groupBy("runner_id", "stage_id")
        .agg(F.min("scanned_at").alias("passed_at"))
    )
    return earliest.filter(F.isnotnull("passed_at"))


def build_passages(race: Race, *runner_columns: str) -> DataFrame:
    """Build one row per passage, with ``passed_at``, the :func:`course_stages` columns and ``runner_columns``."""
    return (
        earliest_stage_scans(race.checkins)
        .join(broadcast_if_small(course_stages(race.stages)), "stage_id")
        .join(race.runners.select(*RUN_KEY, *runner_columns), list(RUN_KEY))
    )


def with_next_passage(passages: DataFrame) -> DataFrame:
    """Add the stage, position, distance and time of the runner's next passage as ``next_*`` columns."""
    columns = ("stage_id", "position", "distance_km", "passed_at")
    return passages.withColumns(
        {f"next_{name}": F.lead(name).over(course_order_window()) for name in columns}
    )


def legs_from_passages(passages: DataFrame) -> DataFrame:
    """Derive completed legs from passages, with ``entered_at``, ``left_at``, ``leg_ms`` and ``leg_km``."""
    is_completed = (F.col("next_position") == F.col("position") + 1) & (
        F.col("next_passed_at") > F.col("passed_at")
    )
    return (
        with_next_passage(passages)
        .filter(is_completed)
        .select(
            *RUN_KEY,
            "position",
            "last_position",
            F.col("stage_id").alias("from_stage_id"),
            F.col("next_stage_id").alias("to_stage_id"),
            F.col("passed_at").alias("entered_at"),
            F.col("next_passed_at").alias("left_at"),
            millis_between("passed_at", "next_passed_at").alias("leg_ms"),
            (F.col("next_distance_km") - F.col("distance_km")).alias("leg_km"),
        )
    )


def completed_legs(race: Race) -> DataFrame:
    """Return one row per runner and completed leg. A missing passage excludes both legs adjacent to that stage."""
    return legs_from_passages(build_passages(race))


def compute_net_times(passages: DataFrame) -> DataFrame:
    """Add ``elapsed_ms`` since the runner's passage at the first stage, keeping only strictly later passages."""
    started_at = F.min(F.when(F.col("position") == 1, F.col("passed_at"))).over(
        Window.partitionBy(*RUN_KEY)
    )
    return passages.withColumn(
        "elapsed_ms", millis_between(started_at, "passed_at")
    ).filter(F.col("elapsed_ms") > 0)


def get_finishers(race: Race, *runner_columns: str) -> DataFrame:
    """Return runners whose first finish scan is later than their first start scan, both on their registered route.

    ``elapsed_seconds`` is the time between the two, rounded down.
    """
    endpoints = race.stages.filter(F.col("stage_type").isin(START, FINISH)).select(
        "stage_id", "route_id", "stage_type"
    )
    min_times = [
        F.min(F.when(F.col("stage_type") == kind, F.col("scanned_at"))).alias(kind)
        for kind in (START, FINISH)
    ]
    endpoint_scans = race.checkins.join(
        broadcast_if_small(endpoints), F.col("checkpoint_id") == F.col("stage_id")
    )
    return (
        stage_scans(endpoint_scans)
        .groupBy(*RUN_KEY)
        .agg(*min_times)
        .filter(F.col(FINISH) > F.col(START))
        .join(race.runners.select(*RUN_KEY, *runner_columns), list(RUN_KEY))
        .select(
            *RUN_KEY,
            *runner_columns,
            F.floor(millis_between(START, FINISH) / 1000).alias("elapsed_seconds"),
        )
    )
