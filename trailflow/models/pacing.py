"""Cluster runners by pacing style: how their total time is distributed across the legs of a route."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import to_millis
from trailflow.operators.joins import broadcast_if_small
from trailflow.race.passages import RUN_KEY, completed_legs
from trailflow.session import run_concurrently
from trailflow.sources.tables import Race
from trailflow.storage import materialize


def compute_leg_shares(
    race: Race, route_name: str, max_leg_duration: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Compute each leg's share of total time for runners who completed every leg within ``max_leg_duration``."""
    stages = race.stages.join(
        race.routes.filter(F.col("route_name") == route_name), "route_id", "left_semi"
    )
    checkpoints = broadcast_if_small(
        stages.select(F.col("stage_id").alias("checkpoint_id"))
    )
    legs = completed_legs(
        race.with_tables(
            stages=stages, checkins=race.checkins.join(checkpoints, "checkpoint_id")
        )
    )
    return (
        legs.filter(F.col("leg_ms") <= to_millis(max_leg_duration))
        .groupBy(*RUN_KEY, "last_position")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "leg_ms"))).alias("legs"),
            F.sum("leg_ms").alias("total_ms"),
        )
        .filter(F.size("legs") == F.col("last_position") - 1)
        .select(
            "runner_id",
            F.transform("legs", lambda leg: leg["leg_ms"] / F.col("total_ms")).alias(
                "leg_shares"
            ),
        )
    )


def cluster_by_pacing(
    race: Race, route_name: str, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Add a zero-based k-means ``cluster_id`` to the rows of :func:`compute_leg_shares`. Fast starters get low ids.

    K-means can converge to a poor local optimum, especially if initialised on a run with a clock error, so the best
    of ``num_inits`` initialisations is kept. Routes that share a name may have different leg counts; shorter
    feature vectors are zero-padded.
    """
    shares = materialize(compute_leg_shares(race, route_name), "leg-shares")
    max_legs = shares.agg(F.max(F.size("leg_shares"))).first()[0]
    if max_legs is None:
        return shares.withColumn("cluster_id", F.lit(0))
    padding = F.array_repeat(F.lit(0.0), max_legs - F.size("leg_shares"))
    features_df = shares.withColumn(
        "features", array_to_vector(F.concat("leg_shares", padding))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-4).fit(features_df)

    model = min(
        run_concurrently(race.spark, fit, range(num_inits)).values(),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][: (max_legs + 1) // 2].sum(),
    )
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        "runner_id", "leg_shares", cluster_id.cast("int").alias("cluster_id")
    )
