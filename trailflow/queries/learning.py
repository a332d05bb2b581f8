"""Machine learning jobs that produce ratings, forecasts and rankings from race data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailflow.config import DEFAULT_EVENT, Event
from trailflow.models import pacing
from trailflow.models.forecasts import forecast_dropouts, forecast_finish_times
from trailflow.models.pace_ratings import compute_pace_ratings
from trailflow.models.suspicion import compute_suspicion_scores
from trailflow.sources.tables import Race


def runner_pace_ratings(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Rate each runner's pace, adjusted for leg difficulty so that partial runs are comparable."""
    return compute_pace_ratings(Race.from_folder(spark, data_dir, event))


def finish_time_forecast(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Predict each runner's finish time after their first leg, and log the holdout error and its baseline."""
    return forecast_finish_times(Race.from_folder(spark, data_dir, event)).scores


def dropout_risk(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Predict each runner's dropout risk after their first leg, and log the holdout ROC AUC."""
    return forecast_dropouts(Race.from_folder(spark, data_dir, event)).scores


def pacing_clusters(
    spark: SparkSession,
    data_dir: str,
    route: str = "25KM",
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Cluster a route's complete runs into four pacing styles by the share of time spent on each leg."""
    return pacing.cluster_by_pacing(Race.from_folder(spark, data_dir, event), route)


def suspicious_runner_scores(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Rank scanned runners for referee review.

    Scores reflect anomalous splits, missed stages, wrong-route scans and bibs repeatedly scanned together.
    """
    return compute_suspicion_scores(Race.from_folder(spark, data_dir, event))
