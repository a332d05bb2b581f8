"""Forecast a runner's finish time and dropout risk from their registration and first leg.

Runners are assigned to folds by a hash of their id. Each fold is scored with a model and route baselines fitted on
the other folds only, so all predictions are out-of-fold and the reported metrics are free of leakage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.functions.numbers import VALID_AGE_RANGE, clip, strictly_between
from trailflow.functions.times import millis_between
from trailflow.models.metrics import area_under_roc, median_relative_error
from trailflow.operators.joins import broadcast_if_small, union_all
from trailflow.race.dimensions import course_stages
from trailflow.race.passages import RUN_KEY
from trailflow.race.scans import parse_scans
from trailflow.session import run_concurrently
from trailflow.sources.tables import Race
from trailflow.storage import materialize

NUM_FOLDS = 3

# Clipping bounds for the log ratio to the baseline time. Beyond them, a clock error is likelier than a real outlier.
_PACE_LIMIT = 0.6
_FINISH_LIMIT = 1.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """Out-of-fold scores for all runners and their evaluation metrics. A metric is ``None`` if it is undefined."""

    scores: DataFrame
    quality: dict[str, float | None]


def forecast_finish_times(race: Race, folds: int = NUM_FOLDS) -> Forecast:
    """Return ``predicted_ms`` for every runner who completed the first leg, with ``actual_ms`` for finishers.

    A linear model trained on finishers predicts the log ratio of a runner's time to the route's baseline time.
    ``quality`` holds the median relative error of the model (``error``) and of the baseline (``baseline_error``).
    """
    label = clip(F.log("actual_ms") - F.col("usual_total"), _FINISH_LIMIT)
    scored = (
        _cross_fit(
            race, folds, label, lambda: LinearRegression(solver="normal", regParam=1e-4)
        )
        .withColumn("usual_ms", F.exp("usual_total"))
        .withColumn(
            "predicted_ms",
            F.col("usual_ms") * F.exp(clip(F.col("score"), _FINISH_LIMIT)),
        )
    )
    metrics = scored.agg(
        median_relative_error("predicted_ms", "actual_ms").alias("error"),
        median_relative_error("usual_ms", "actual_ms").alias("baseline_error"),
    )
    return _report_forecast(
        "finish time",
        scored.select("runner_id", "actual_ms", "predicted_ms"),
        metrics.first().asDict(),
    )


def forecast_dropouts(race: Race, folds: int = NUM_FOLDS) -> Forecast:
    """Return the dropout ``risk`` and the ``dropped_out`` label for every runner who completed the first leg.

    The model is a logistic regression, and ``quality`` holds its ``area_under_roc``.
    """
    label = F.col("dropped_out").cast("double")
    scored = _cross_fit(
        race,
        folds,
        label,
        lambda: LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
    )
    scores = scored.select(
        "runner_id", "dropped_out", (1 / (1 + F.exp(-F.col("score")))).alias("risk")
    )
    return _report_forecast(
        "dropout",
        scores,
        {"area_under_roc": area_under_roc(scores, "risk", "dropped_out")},
    )


def _report_forecast(
    name: str, scores: DataFrame, metrics: dict[str, float | None]
) -> Forecast:
    log.info("%s forecast, held out: %s", name, metrics)
    return Forecast(scores, metrics)


def _get_starters(race: Race, folds: int) -> DataFrame:
    """Return the runners who completed the first leg of their course, with their outcome and ``fold``.

    Only three stages of each course are needed, so a single aggregation over their scans yields one row per run.
    """
    positions = {
        "started_at": F.lit(1),
        "split_at": F.lit(2),
        "finished_at": F.col("last_position"),
    }
    stages = course_stages(race.stages).filter(
        F.col("position").isin(*positions.values())
    )
    stage_checkins = race.checkins.join(
        broadcast_if_small(stages), F.col("checkpoint_id") == F.col("stage_id")
    )
    time_aggs = [
        F.min(F.when(F.col("position") == pos, F.col("scanned_at"))).alias(name)
        for name, pos in positions.items()
    ]
    total_ms = millis_between("started_at", "finished_at")
    return (
        parse_scans(stage_checkins)
        .groupBy(*RUN_KEY)
        .agg(*time_aggs, F.max("last_position").alias("last_position"))
        .select(
            *RUN_KEY,
            "last_position",
            millis_between("started_at", "split_at").alias("first_leg_ms"),
            F.when(total_ms > 0, total_ms).alias("actual_ms"),
            F.isnull("finished_at").alias("dropped_out"),
            F.pmod(F.xxhash64("runner_id"), F.lit(folds)).cast("int").alias("fold"),
        )
        .filter(F.col("first_leg_ms") > 0)
        .join(race.runners.select(*RUN_KEY, "age", "gender"), list(RUN_KEY))
    )


def _compute_baseline_times(starters: DataFrame, folds: int) -> DataFrame:
    """Compute the median log first-leg and total times per route and ``held_out`` fold, using the other folds.

    Log times are rounded to two decimals, which limits each median to a few thousand distinct values.
    """
    time_cols = {"usual_first": "first_leg_ms", "usual_total": "actual_ms"}
    return (
        starters.groupBy(
            "route_id",
            "fold",
            *[F.round(F.log(ms), 2).alias(name) for name, ms in time_cols.items()],
        )
        .count()
        .withColumn(
            "held_out",
            F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold"))),
        )
        .groupBy("route_id", "held_out")
        .agg(
            *[F.percentile(name, 0.5, F.col("count")).alias(name) for name in time_cols]
        )
    )


def _with_baseline_times(starters: DataFrame, baseline_times: DataFrame) -> DataFrame:
    """Join the route baselines, imputing any that are missing.

    If no runner in the other folds ran the route, the first-leg baseline falls back to the runner's own time. If
    none finished it, the total assumes that every leg takes the first-leg baseline.
    """
    baseline_first = F.coalesce("usual_first", F.log("first_leg_ms"))
    baseline_total = F.coalesce(
        "usual_total", baseline_first + F.log(F.col("last_position") - 1)
    )
    joined = starters.join(broadcast_if_small(baseline_times), "route_id", "left")
    return joined.withColumns(
        {"usual_first": baseline_first, "usual_total": baseline_total}
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. All features are non-null and robust to invalid values."""
    pace = clip(F.log("first_leg_ms") - F.col("usual_first"), _PACE_LIMIT)
    age = F.when(
        strictly_between(F.col("age"), *VALID_AGE_RANGE), (F.col("age") - 40) / 20
    ).otherwise(0.0)
    return {
        "pace": pace,
        "pace_squared": pace * pace,
        "scaled_age": age,
        "age_squared": age * age,
        "female": F.equal_null("gender", F.lit("F")).cast("double"),
        "male": F.equal_null("gender", F.lit("M")).cast("double"),
        "route_length": F.col("usual_total"),
    }


def _cross_fit(
    race: Race, folds: int, label: Column, estimator_factory: Callable[[], Estimator]
) -> DataFrame:
    """Return all starters with a linear model's out-of-fold ``score``, or 0 if their fold has no training data.

    The fitted coefficients are applied as a native column expression, so scoring stays in whole-stage codegen.
    """
    starters = materialize(_get_starters(race, folds), "starters")
    baseline_times = materialize(
        _compute_baseline_times(starters, folds), "usual-times"
    )
    features = _feature_columns()

    def score_fold(fold: int) -> DataFrame:
        df = _with_baseline_times(
            starters, baseline_times.filter(F.col("held_out") == fold)
        )
        df = df.withColumns({**features, "label": label})
        train_df = df.filter((F.col("fold") != fold) & F.isnotnull("label"))
        score = F.lit(0.0)
        if not train_df.isEmpty():
            model = estimator_factory().fit(
                VectorAssembler(
                    inputCols=list(features), outputCol="features"
                ).transform(train_df)
            )
            terms = (
                F.col(name) * float(weight)
                for name, weight in zip(features, model.coefficients.toArray())
            )
            score = sum(terms, F.lit(model.intercept))
        return df.filter(F.col("fold") == fold).select(
            *starters.columns, "usual_total", score.alias("score")
        )

    return union_all(run_concurrently(race.spark, score_fold, range(folds)).values())
