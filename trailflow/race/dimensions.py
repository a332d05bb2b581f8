"""Runner, checkpoint and course stage dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.numbers import finite_or_null
from trailflow.functions.text import extract_place
from trailflow.operators.joins import broadcast_if_small

# Values of stage_type, compared by exact match.
START = "start"
CHECKPOINT = "checkpoint"
FINISH = "finish"


def with_route_name(df: DataFrame, routes: DataFrame, output_col: str) -> DataFrame:
    """Add the route name for each ``route_id`` as ``output_col``; null if the route is unknown or has no name."""
    route_names = routes.select("route_id", F.col("route_name").alias(output_col))
    return df.join(broadcast_if_small(route_names), "route_id", "left")


def filter_checkpoints(stages: DataFrame) -> DataFrame:
    """Filter stages to checkpoints and derive ``place_key``, the join key shared across routes and spreadsheets."""
    return stages.filter(F.col("stage_type") == CHECKPOINT).select(
        F.col("stage_id").alias("checkpoint_id"),
        "route_id",
        "sequence_order",
        F.col("stage_name").alias("checkpoint_name"),
        extract_place("stage_name").alias("place_key"),
    )


def checkpoint_places(stages: DataFrame) -> DataFrame:
    """Return ``checkpoint_id`` and ``place_key`` for checkpoints with a non-null place key."""
    return (
        filter_checkpoints(stages)
        .select("checkpoint_id", "place_key")
        .filter(F.isnotnull("place_key"))
    )


def build_checkpoint_map(stages: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the silver checkpoint table: each checkpoint with its route name, sequence order and place key."""
    return with_route_name(
        filter_checkpoints(stages), routes, "checkpoint_route"
    ).select(
        "checkpoint_id",
        "checkpoint_route",
        "sequence_order",
        "checkpoint_name",
        "place_key",
    )


def runner_roster(runners: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the silver runner table: each registration with its route name and its bib number cast to string."""
    return with_route_name(runners, routes, "route").select(
        "runner_id", F.col("bib_number").cast("string"), "route"
    )


def course_stages(stages: DataFrame) -> DataFrame:
    """Return the stages on each route's course with their 1-based ``position`` and the course's ``last_position``.

    Ties in ``sequence_order`` are broken by ``stage_id``. Non-finite distances become null.
    """
    route_window = Window.partitionBy("route_id")
    return stages.dropna(subset=["route_id", "sequence_order"]).select(
        "stage_id",
        "route_id",
        "sequence_order",
        finite_or_null(F.col("distance_km")).alias("distance_km"),
        F.row_number()
        .over(route_window.orderBy("sequence_order", "stage_id"))
        .alias("position"),
        F.count("*").over(route_window).alias("last_position"),
    )
