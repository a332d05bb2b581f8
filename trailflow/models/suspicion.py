"""Rank runners by anomaly score so that referees can prioritise their reviews.

Each run is described by a few anomaly signals, whose empirical distributions are estimated per route. A run's score
is the sum of its signals' upper-tail surprisals (ECOD; Li et al., IEEE TKDE 2022). The method needs no labels or
weights, and identifies the signal that contributes most to each runner's score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.analytics.companions import COMPANION_THRESHOLDS, get_first_scans
from trailflow.operators.components import connected_components
from trailflow.operators.joins import broadcast_if_small, lookup_join, skew_join
from trailflow.operators.proximity import (
    ProximityConfig,
    find_close_links,
    find_close_pairs,
)
from trailflow.operators.ranking import with_rank
from trailflow.race.dimensions import (
    build_checkpoint_map,
    course_stages,
    with_route_name,
)
from trailflow.race.scans import is_wrong_route, with_checkpoint
from trailflow.sources.tables import Race
from trailflow.storage import materialize

SIGNALS = (
    "fast_leg",
    "missed_stages",
    "backward_times",
    "wrong_route_scans",
    "shadowing",
    "lockstep",
)

_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.02
_SCORE_STEPS = 1000
# Leg z-scores below the threshold are treated as noise. The impossible speed is a multiple of the field's speed.
_Z_SCORE_THRESHOLD = 3
_IMPOSSIBLE_SPEED = 3
# Two bibs carried by one person are scanned less than this interval apart.
_LOCKSTEP_WINDOW_MS = 500
_LOCKSTEP_PROXIMITY = ProximityConfig(
    within_ms=_LOCKSTEP_WINDOW_MS - 1, min_sites=COMPANION_THRESHOLDS.min_sites
)


def compute_suspicion_scores(race: Race) -> DataFrame:
    """Return every scanned runner's signals, ``score``, top signal (``main_sign``) and per-route ``review_rank``.

    ``fast_leg``: z-score, if at least 3, by which the runner's best segment between two passages beats the time
    expected from the field and their other segments. A segment spanning missed stages is compared with the sum of
    its legs.
    ``missed_stages``: number of course stages with no scan before the furthest stage reached.
    ``backward_times``: number of passages that are not later than the previous one.
    ``wrong_route_scans``: number of checkpoints on other routes where the runner was scanned.
    ``shadowing``: reciprocal of the number of other runners in their pack of companions, or 0 if there are none.
    It is highest for an isolated pair of bibs.
    ``lockstep``: how closely one other bib's scan times match throughout, from 0 (half a second apart) to 1
    (simultaneous). It detects one person carrying two bibs even within a large pack.
    """
    signals = materialize(_compute_signals(race), "signs")
    surprisals = {signal: F.col(f"{signal}_surprise") for signal in SIGNALS}
    total_surprisal = sum(surprisals.values())
    top_signal = F.greatest(
        *[
            F.struct(surprisals[signal].alias("surprise"), F.lit(signal).alias("sign"))
            for signal in SIGNALS
        ]
    )
    scored = _with_surprisal(signals).select(
        *signals.columns,
        F.when(total_surprisal > 0, top_signal["sign"]).alias("main_sign"),
        (-F.round(total_surprisal * _SCORE_STEPS)).cast("long").alias("steps_down"),
    )
    return (
        with_rank(materialize(scored, "scores"), ["peers"], "steps_down", "review_rank")
        .withColumn("score", -F.col("steps_down") / _SCORE_STEPS)
        .select(
            "runner_id",
            "bib_number",
            "peers.route",
            *SIGNALS,
            "score",
            "main_sign",
            "review_rank",
        )
    )


def _compute_signals(race: Race) -> DataFrame:
    """Compute all signals, with one row per scanned runner.

    ``peers`` wraps the route in a struct so that a null route still works as a grouping and join key.
    """
    first_scans = get_first_scans(race)
    runs = _with_fast_leg(materialize(_summarise_runs(race, first_scans), "runs"))
    packs = connected_components(
        find_close_links(first_scans, COMPANION_THRESHOLDS)
    ).withColumnRenamed("node", "runner_id")
    packs = materialize(packs, "packs")
    pack_scans = first_scans.join(
        packs, F.col("member") == F.col("runner_id"), "left_semi"
    )
    signal_cols = [F.greatest(signal, F.lit(0)).alias(signal) for signal in SIGNALS]
    return (
        runs.join(packs, "runner_id", "left")
        .join(_compute_lockstep(pack_scans), "runner_id", "left")
        .withColumn("shadowing", 1 / (F.col("size") - 1))
        .select(
            "runner_id", "bib_number", F.struct("route").alias("peers"), *signal_cols
        )
    )


def _compute_lockstep(scans: DataFrame) -> DataFrame:
    """Compute ``lockstep`` for each runner scanned together with the same other bib at all stages, or all but one.

    The stage count is that of the bib scanned at fewer stages, and the pair must be together at three or more.
    """
    scans = materialize(scans, "pack-sightings")
    stage_counts = scans.groupBy("member").count()
    pairs = (
        find_close_pairs(scans, _LOCKSTEP_PROXIMITY)
        .filter(
            F.col("sites_together") >= F.col("sites_shared") - 1
        )  # Drop coincidental pairs before the joins.
        .join(stage_counts.toDF("a", "stages_a"), "a")
        .join(stage_counts.toDF("b", "stages_b"), "b")
        .filter(F.col("sites_together") >= F.least("stages_a", "stages_b") - 1)
    )
    pairs_by_runner = pairs.withColumn(
        "runner_id", F.explode(F.array("a", "b"))
    ).groupBy("runner_id")
    return pairs_by_runner.agg(
        F.round(1 - F.min("max_gap_ms") / _LOCKSTEP_WINDOW_MS, 3).alias("lockstep")
    )


def _summarise_runs(race: Race, first_scans: DataFrame) -> DataFrame:
    """Aggregate each scanned runner's count-based signals and the ``log_times`` between their passages.

    ``log_times`` is keyed by each segment's starting course position, and ``lengths`` holds each segment's leg count.
    """
    runner_cols = ("runner_id", "route_id", "bib_number", "route")
    course = course_stages(race.stages).select(
        F.col("stage_id").alias("checkpoint_id"), "route_id", "position"
    )
    enriched_scans = (
        first_scans.select(
            F.col("member").alias("runner_id"),
            F.col("site").alias("checkpoint_id"),
            "ms",
        )
        .transform(
            lookup_join,
            with_route_name(race.runners, race.routes, "route").select(*runner_cols),
            ["runner_id"],
        )
        .transform(with_checkpoint, build_checkpoint_map(race.stages, race.routes))
        .join(broadcast_if_small(course), ["checkpoint_id", "route_id"], "left")
    )
    runner_window = Window.partitionBy("runner_id").orderBy(
        "position"
    )  # Off-course scans (null position) sort first.
    step_ms = F.when(
        F.isnotnull("position"), F.lead("ms").over(runner_window) - F.col("ms")
    )
    leg_count = F.lead("position").over(runner_window) - F.col("position")

    def collect_by_segment(value: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(F.col("step_ms") > 0, F.struct("position", value)))
        )

    return (
        enriched_scans.withColumns({"step_ms": step_ms, "legs": leg_count})
        .groupBy(*runner_cols)
        .agg(
            (F.max("position") - F.count("position")).alias("missed_stages"),
            F.count_if(F.col("step_ms") <= 0).alias("backward_times"),
            F.count_if(is_wrong_route()).alias("wrong_route_scans"),
            collect_by_segment(F.log("step_ms")).alias("log_times"),
            collect_by_segment(F.col("legs")).alias("lengths"),
        )
    )


def _with_fast_leg(runs: DataFrame) -> DataFrame:
    """Add the ``fast_leg`` signal.

    Leg times are normalised by the field's median and then by the runner's own, so consistently fast runners are
    not flagged.
    """

    def get_segment_stats(stat_col: str, start: Column) -> Column:
        return F.transform(
            F.sequence(start, start + F.col("lengths")[start] - 1),
            lambda leg: F.col(stat_col)[leg],
        )

    def log_ratio(start: Column, log_time: Column) -> Column:
        return log_time - F.log(
            F.aggregate(
                get_segment_stats("usual", start),
                F.lit(0.0),
                lambda acc, x: acc + F.exp(x),
            )
        )

    runs = _with_leg_statistic(runs, "log_times", F.median("value"), "usual")
    log_ratios = F.map_filter(
        F.transform_values("log_times", log_ratio), lambda _, ratio: ratio.isNotNull()
    )
    sorted_ratios = F.sort_array(F.map_values("against_field"))
    middle_values = [
        F.get(sorted_ratios, F.shiftright(F.size("against_field") - offset, 1))
        for offset in (0, 1)
    ]
    runs = (
        runs.withColumn("against_field", log_ratios)
        .withColumn(
            "own",
            F.greatest(sum(middle_values) / 2, F.lit(-math.log(_IMPOSSIBLE_SPEED))),
        )
        .withColumn(
            "gains",
            F.transform_values("against_field", lambda _, ratio: F.col("own") - ratio),
        )
    )
    quartiles = F.percentile("value", [0.25, 0.75])
    robust_stddev = F.greatest(
        (quartiles[1] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
    )
    z_scores = F.transform_values(
        "gains",
        lambda start, gain: gain / F.array_max(get_segment_stats("spread", start)),
    )
    outliers = F.filter(
        F.map_values(z_scores), lambda z_score: z_score >= _Z_SCORE_THRESHOLD
    )
    runs = _with_leg_statistic(runs, "gains", robust_stddev, "spread")
    return runs.withColumn("fast_leg", F.round(F.array_max(outliers), 1))


def _with_leg_statistic(
    runs: DataFrame, map_col: str, agg_expr: Column, output_col: str
) -> DataFrame:
    """Add a map from each leg of the route to ``agg_expr`` over all runs' ``value`` for that leg in ``map_col``.

    Values are logarithms rounded to three decimals, which limits each quantile to a few thousand distinct values.
    """
    route_stats = (
        runs.select("route_id", "lengths", F.explode(map_col).alias("leg", "value"))
        .filter(F.col("lengths")[F.col("leg")] == 1)
        .withColumn("value", F.rint(F.col("value") * 1000) / 1000)
        .groupBy("route_id", "leg")
        .agg(agg_expr.alias(output_col))
        .groupBy("route_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("leg", output_col))).alias(
                output_col
            )
        )
    )
    return skew_join(
        runs, materialize(route_stats, "leg-statistics"), ["route_id"], "left"
    )


def _with_surprisal(signals: DataFrame) -> DataFrame:
    """Add ``<signal>_surprise``: the negative log of the fraction of the route's runs with at least that value."""
    signal_window = Window.partitionBy("peers", "sign")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("value")))
    surprisals = materialize(
        signals.unpivot("peers", list(SIGNALS), "sign", "value")
        .groupBy("peers", "sign", "value")
        .count()
        .select(
            "sign",
            "peers",
            "value",
            F.log(F.sum("count").over(signal_window) / tail_count).alias("surprise"),
        ),
        "surprises",
    )
    for signal in SIGNALS:
        lookup_df = (
            surprisals.filter(F.col("sign") == signal)
            .drop("sign")
            .toDF("peers", signal, f"{signal}_surprise")
        )
        signals = skew_join(signals, lookup_df, ["peers", signal])
    return signals
