"""Batch queries for race results, split times and runner flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailflow.analytics import companions, flow, results, splits
from trailflow.config import DEFAULT_EVENT, Event
from trailflow.sources.tables import Race


def route_results(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute each finisher's net time, route rank, gender rank and gap to the winner."""
    return results.compute_route_results(Race.from_folder(spark, data_dir, event))


def age_group_podiums(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return the finishers ranked in the top three per route, gender and age group."""
    return results.compute_age_group_podiums(Race.from_folder(spark, data_dir, event))


def runner_last_seen(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return each runner's status (finished, on course or never scanned) and last known stage for safety tracking."""
    return results.get_latest_runner_status(Race.from_folder(spark, data_dir, event))


def participation_cube(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Build a cube of registration, turnout and finisher counts by route, gender and age group."""
    return results.build_participation_cube(Race.from_folder(spark, data_dir, event))


def leg_splits(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute each runner's time and pace between consecutive stages of their course."""
    return splits.compute_leg_splits(Race.from_folder(spark, data_dir, event))


def stage_positions(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute each runner's rank at every stage and the change in rank since their previous recorded stage."""
    return splits.compute_stage_positions(Race.from_folder(spark, data_dir, event))


def leg_overtakes(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Count, per runner and leg, how many runners they overtook and how many overtook them."""
    return splits.count_leg_overtakes(Race.from_folder(spark, data_dir, event))


def split_matrix(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Pivot each runner's merged local times at the six tagged checkpoints into a wide table for race officials."""
    return splits.build_split_matrix(Race.from_folder(spark, data_dir, event))


def estimated_passages(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Interpolate passage times for stages where a runner's scan is missing."""
    return splits.interpolate_missing_passages(Race.from_folder(spark, data_dir, event))


def course_funnel(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Count the runners who reached and who stopped at each stage of each route, with the stage's read rate."""
    return flow.compute_course_funnel(Race.from_folder(spark, data_dir, event))


def place_throughput(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Count race-day arrivals per place in 15-minute tumbling windows, across all routes."""
    return flow.compute_place_throughput(Race.from_folder(spark, data_dir, event))


def approx_place_visitors(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute approximate distinct tag counts per place and hour, with totals per place, per hour and overall."""
    return flow.count_place_visitors(Race.from_folder(spark, data_dir, event))


def leg_occupancy(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute the peak number of concurrent runners on each leg and the time of the peak."""
    return flow.compute_leg_occupancy(Race.from_folder(spark, data_dir, event))


def approx_leg_percentiles(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Compute approximate percentiles of the times on each leg, for cut-offs and pace charts."""
    return flow.compute_leg_percentiles(Race.from_folder(spark, data_dir, event))


def companion_pairs(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find pairs of runners scanned by the same device at most five seconds apart at three or more stages."""
    return companions.find_companion_pairs(Race.from_folder(spark, data_dir, event))


def running_groups(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find groups that ran together, defined as the connected components of the companion pair graph."""
    return companions.find_running_groups(Race.from_folder(spark, data_dir, event))
