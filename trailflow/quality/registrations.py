"""Detect bib conflicts and duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.text import normalize_key
from trailflow.operators.components import connected_components
from trailflow.operators.joins import prefilter, skew_join
from trailflow.sources.tables import Race
from trailflow.storage import materialize


def find_bib_conflicts(race: Race) -> DataFrame:
    """Find bibs assigned to multiple runners, with the runner IDs, route count and number of runners scanned."""
    runner_bibs = race.runners.select("runner_id", "bib_number", "route_id").filter(
        F.isnotnull("bib_number")
    )
    duplicate_bibs = (
        runner_bibs.groupBy("bib_number").count().filter(F.col("count") > 1)
    )
    conflicts = materialize(
        skew_join(runner_bibs, duplicate_bibs, ["bib_number"], "left_semi"),
        "bib-holders",
    )
    conflict_scans = prefilter(
        race.checkins.select("runner_id"), conflicts, ["runner_id"]
    )
    return (
        conflicts.join(
            conflict_scans.distinct().withColumn("scanned", F.lit(True)),
            "runner_id",
            "left",
        )
        .groupBy("bib_number")
        .agg(
            F.sort_array(F.collect_list("runner_id")).alias("runner_ids"),
            F.size(F.collect_set("route_id")).cast("long").alias("route_count"),
            F.count("scanned").alias("scanned_runners"),
        )
    )


def cluster_registrations(runners: DataFrame) -> DataFrame:
    """Assign each runner to a cluster of registrations connected by shared bibs or email addresses.

    Runners sharing an identifier are each linked to the lowest ``runner_id`` among them, so the edge count grows
    linearly rather than quadratically with the number of runners.
    """
    match_keys = F.create_map(
        F.lit("bib"), F.col("bib_number"), F.lit("email"), normalize_key("email")
    )
    runner_keys = runners.select(
        "runner_id", F.explode(match_keys).alias("kind", "mark")
    ).filter(F.col("mark") != "")
    shared_keys = runner_keys.groupBy("kind", "mark").count().filter(F.col("count") > 1)
    matches = materialize(
        skew_join(
            runner_keys, materialize(shared_keys, "shared-marks"), ["kind", "mark"]
        ),
        "sharers",
    )
    min_runner_ids = matches.groupBy("kind", "mark").agg(
        F.min("runner_id").alias("first_holder")
    )
    edges = skew_join(matches, min_runner_ids, ["kind", "mark"]).select(
        "runner_id", "first_holder"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "runner_id")
    return runners.join(clusters, "runner_id", "left").select(
        "runner_id",
        F.coalesce("component", "runner_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
