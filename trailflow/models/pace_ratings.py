"""Runner pace ratings, adjusted for the difficulty of the legs each runner completed.

Log leg time is modelled as a leg term plus a runner term (two-way fixed effects), fitted by alternating means.
For runners who completed the same set of legs, their count and summed times are sufficient statistics. One
aggregation therefore reduces the runs to leg sets, the fit iterates over each route's aggregates, and a final pass
rates the runners. The runs are scanned twice regardless of the number of iterations.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.joins import skew_join
from trailflow.race.passages import RUN_KEY, completed_legs
from trailflow.sources.tables import Race
from trailflow.storage import materialize


def compute_pace_ratings(race: Race, iterations: int = 10) -> DataFrame:
    """Compute a ``pace_factor`` for every runner with a completed leg. Values below 1 are faster than the field."""
    timed_leg = F.struct("position", F.log(F.col("leg_ms") / 1000).alias("log_time"))
    runs = (
        completed_legs(race)
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(F.collect_list(timed_leg)).alias("timed"),
            F.avg(timed_leg["log_time"]).alias("own_mean"),
        )
    )
    runs = materialize(runs, "runs").withColumn("legs", F.col("timed.position"))

    def fit_route(leg_sums: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "route_id": leg_sums["route_id"][:1],
                "terms": [fit_leg_terms(leg_sums, iterations)],
            }
        )

    leg_terms = (
        _aggregate_leg_sums(runs)
        .groupBy("route_id")
        .applyInPandas(fit_route, "route_id string, terms map<int, double>")
    )
    leg_count = F.size("legs").cast("long")
    difficulty = (
        F.aggregate("legs", F.lit(0.0), lambda acc, leg: acc + F.col("terms")[leg])
        / leg_count
    )
    return skew_join(runs, materialize(leg_terms, "leg-terms"), ["route_id"]).select(
        *RUN_KEY,
        leg_count.alias("leg_count"),
        F.exp(F.col("own_mean") - difficulty).alias("pace_factor"),
    )


def _aggregate_leg_sums(runs: DataFrame) -> DataFrame:
    """Compute weighted sums per route and leg pair (``position``, ``other``) over the runners who completed both.

    Each runner is weighted by the inverse of their leg count. A route with n legs yields at most n^2 rows.
    """
    leg_set_sums = (
        runs.select("route_id", "legs", "own_mean", F.inline("timed"))
        .groupBy("route_id", "legs", "position")
        .agg(
            F.count("*").alias("runners"),
            F.sum("log_time").alias("log_time"),
            F.sum("own_mean").alias("own_mean"),
        )
    )
    weighted_sums = [
        F.sum(F.col(name) / F.size("legs")).alias(name)
        for name in ("runners", "log_time", "own_mean")
    ]
    return (
        leg_set_sums.withColumn("other", F.explode("legs"))
        .groupBy("route_id", "position", "other")
        .agg(*weighted_sums)
    )


def fit_leg_terms(leg_sums: pd.DataFrame, iterations: int) -> dict[int, float]:
    """Fit the leg terms of one route by alternating means, with runner terms initialised to 0."""
    by_leg = leg_sums.groupby("position")
    runner_counts = by_leg["runners"].sum()
    log_time_sums = by_leg["log_time"].sum()
    leg_terms = log_time_sums / runner_counts
    for _ in range(iterations - 1):
        runner_terms = leg_sums["own_mean"] - leg_sums["runners"] * leg_sums[
            "other"
        ].map(leg_terms)
        leg_terms = (
            log_time_sums - runner_terms.groupby(leg_sums["position"]).sum()
        ) / runner_counts
    return leg_terms.to_dict()
