"""Streaming jobs, each run on stored race data replayed in micro-batches by :func:`trailflow.streaming.replay.replay`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailflow.config import DEFAULT_EVENT, Event
from trailflow.sources.tables import Race
from trailflow.storage import unique_folder_path
from trailflow.streaming.job import LiveJob
from trailflow.streaming.layers import (
    LiveBronzeCheckins,
    LivePriorityMerge,
    LiveTimelines,
)
from trailflow.streaming.operations import (
    CheckpointLoad,
    DeviceSessions,
    WrongRouteAlerts,
)
from trailflow.streaming.progress import LiveLeaders, OverdueRunners
from trailflow.streaming.replay import replay


def _replay_job(
    job: type[LiveJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    event: Event,
) -> DataFrame:
    return replay(
        job(
            Race.from_folder(spark, data_dir, event),
            output or unique_folder_path(spark, "live"),
        ),
        data_dir,
    )


def stream_bronze_checkins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Ingest scan files into bronze as they are uploaded, deduplicating records from resent files."""
    return _replay_job(LiveBronzeCheckins, spark, data_dir, output, event)


def stream_priority_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Merge live scans and spreadsheet rows, keeping the highest-priority time per runner and checkpoint."""
    return _replay_job(LivePriorityMerge, spark, data_dir, output, event)


def stream_live_timelines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Update each bib's timeline from incoming scans and publish the changed timelines after each micro-batch."""
    return _replay_job(LiveTimelines, spark, data_dir, output, event)


def stream_wrong_route_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Emit a deduplicated alert for the marshals when a runner is scanned at another route's checkpoint."""
    return _replay_job(WrongRouteAlerts, spark, data_dir, output, event)


def stream_checkpoint_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Count scans per checkpoint in 15-minute windows sliding every 5 minutes, counting late uploads separately."""
    return _replay_job(CheckpointLoad, spark, data_dir, output, event)


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Sessionize scans per device with a 10-minute inactivity gap."""
    return _replay_job(DeviceSessions, spark, data_dir, output, event)


def stream_live_leaders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Maintain a leaderboard of the ten fastest runners per stage, updating it as late scans arrive."""
    return _replay_job(LiveLeaders, spark, data_dir, output, event)


def stream_overdue_runners(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Emit an alert whenever a runner passes a stage and is not scanned at a later stage within two hours."""
    return _replay_job(OverdueRunners, spark, data_dir, output, event)
