"""Aggregate metrics on runner flow along the course, for planning staffing, supplies and cut-offs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.sketches import hll_sketch
from trailflow.functions.times import (
    timestamp_literal,
    to_millis,
    millis_between,
    window_start,
)
from trailflow.operators.intervals import peak_overlap
from trailflow.operators.joins import broadcast_if_small, union_all
from trailflow.race.dimensions import checkpoint_places, course_stages
from trailflow.race.merge import of_known_runners
from trailflow.race.passages import (
    LEG_KEY,
    completed_legs,
    build_passages,
    with_next_passage,
)
from trailflow.race.scans import parse_scans
from trailflow.sources.tables import Race

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_course_funnel(race: Race) -> DataFrame:
    """Count the runners per course stage who registered, were scanned there, got at least that far or stopped there."""
    stage_counts_df = (
        with_next_passage(build_passages(race))
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("passed"),
            F.count_if(F.isnull("next_position")).alias("stopped_here"),
        )
    )
    registered_df = race.runners.groupBy("route_id").agg(
        F.count("*").alias("registered")
    )
    reverse_course_window = Window.partitionBy("route_id").orderBy(F.desc("position"))
    return (
        course_stages(race.stages)
        .join(stage_counts_df, "stage_id", "left")
        .join(registered_df, "route_id", "left")
        .fillna(0, ["registered", "passed", "stopped_here"])
        .withColumn("reached", F.sum("stopped_here").over(reverse_course_window))
        .select(
            "stage_id",
            "route_id",
            "sequence_order",
            "registered",
            "passed",
            "reached",
            "stopped_here",
        )
        .withColumn("read_rate", F.try_divide("passed", "reached"))
    )


def _join_scans_to_places(race: Race) -> DataFrame:
    scans_df = race.checkins.filter(F.isnotnull("runner_id"))
    return parse_scans(
        scans_df.join(
            broadcast_if_small(checkpoint_places(race.stages)), "checkpoint_id"
        )
    )


def compute_place_throughput(
    race: Race, slot_duration: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count known runners' first arrivals per place and race-day time slot, with zero fill and a running total."""
    day_start = timestamp_literal(race.event.midnight)
    day_ms = to_millis(timedelta(days=1))
    slot_ms = to_millis(slot_duration)
    offset_ms = F.col("into_day")
    arrivals_df = (
        _join_scans_to_places(race)
        .withColumn("into_day", millis_between(day_start, "scanned_at"))
        .groupBy("runner_id", "place_key")
        .agg(
            F.min(F.when((offset_ms >= 0) & (offset_ms < day_ms), offset_ms)).alias(
                "into_day"
            )
        )
        .filter(offset_ms.isNotNull())
        .transform(of_known_runners, race)
        .select(
            "place_key",
            F.floor(offset_ms / slot_ms).alias("slot"),
            F.lit(1).alias("arrivals"),
        )
    )
    slot_indices = F.sequence(F.lit(0).cast("long"), F.lit((day_ms - 1) // slot_ms))
    time_spine_df = checkpoint_places(race.stages).select(
        "place_key", F.explode(slot_indices).alias("slot")
    )
    slot_start = F.timestamp_millis(F.unix_millis(day_start) + F.col("slot") * slot_ms)
    return (
        union_all([arrivals_df, time_spine_df])
        .groupBy("place_key", slot_start.alias("slot_start"))
        .agg(F.count("arrivals").alias("arrivals"))
        .withColumn(
            "arrivals_so_far",
            F.sum("arrivals").over(
                Window.partitionBy("place_key").orderBy("slot_start")
            ),
        )
    )


def count_place_visitors(race: Race) -> DataFrame:
    """Count scans and approximate distinct runner IDs per place and UTC hour; a null place or hour marks a total.

    Totals merge the HyperLogLog sketches from the finest grain, so scans are read and hashed only once.
    """
    hourly_df = (
        _join_scans_to_places(race)
        .groupBy(
            "place_key",
            window_start("scanned_at", timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            F.count("scanned_at").alias("scan_rows"),
            hll_sketch("runner_id").alias("tags"),
        )
        .filter(F.col("scan_rows") > 0)
    )
    return hourly_df.cube("place_key", "hour_start").agg(
        F.sum("scan_rows").alias("scan_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("approx_runners"),
    )


def compute_leg_occupancy(race: Race) -> DataFrame:
    """Return the number of runners who completed each leg, their peak concurrency and when it first occurred."""
    peaks_df = peak_overlap(completed_legs(race), LEG_KEY, "entered_at", "left_at")
    return peaks_df.withColumnsRenamed(
        {"interval_count": "runner_count", "peak": "peak_runners"}
    )


def compute_leg_percentiles(
    race: Race, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return each leg's completion count and approximate time percentiles, which are always observed values."""
    estimates = F.percentile_approx(
        "leg_ms", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        completed_legs(race)
        .groupBy(*LEG_KEY)
        .agg(
            F.count("*").alias("runner_count"),
            *[
                estimates[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percentiles)
            ],
        )
    )
