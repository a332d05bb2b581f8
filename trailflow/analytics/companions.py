"""Detect runners who are repeatedly scanned together, such as friends, pacers or one person with two bibs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.components import connected_components
from trailflow.operators.joins import broadcast_if_small
from trailflow.operators.proximity import (
    ProximityConfig,
    find_close_links,
    find_close_pairs,
)
from trailflow.race.merge import of_known_runners
from trailflow.race.scans import earliest_checkpoint_scans
from trailflow.sources.tables import Race
from trailflow.storage import materialize

COMPANION_THRESHOLDS = ProximityConfig(within_ms=5000, min_sites=3)


def get_first_scans(race: Race) -> DataFrame:
    """Materialize the earliest valid scan per known runner and known stage, in the proximity search's input schema."""
    stage_ids_df = broadcast_if_small(
        race.stages.select(F.col("stage_id").alias("checkpoint_id"))
    )
    scans_df = of_known_runners(
        earliest_checkpoint_scans(race.checkins).join(stage_ids_df, "checkpoint_id"),
        race,
    )
    observations_df = scans_df.select(
        "runner_id", "checkpoint_id", "device_id", F.unix_millis("scanned_at")
    )
    return materialize(
        observations_df.toDF("member", "site", "sensor", "ms"), "sightings"
    )


def find_companion_pairs(
    race: Race, config: ProximityConfig = COMPANION_THRESHOLDS
) -> DataFrame:
    """Find pairs of runners scanned by the same device within seconds of each other at several stages."""
    pairs_df = find_close_pairs(get_first_scans(race), config)
    return pairs_df.toDF(
        "runner_a", "runner_b", "stages_together", "stages_shared", "max_gap_ms"
    )


def find_running_groups(
    race: Race, config: ProximityConfig = COMPANION_THRESHOLDS
) -> DataFrame:
    """Group runners by connected component of the companion graph, omitting those without a companion."""
    components_df = connected_components(
        find_close_links(get_first_scans(race), config)
    )
    return components_df.toDF("runner_id", "group_id", "group_size")
