"""Streaming views for race control: wrong-route alerts, checkpoint load, and scanner sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import to_millis, window_start
from trailflow.operators.intervals import aggregate_event_spans, merge_spans
from trailflow.operators.joins import broadcast_if_small, lookup_join
from trailflow.race.dimensions import (
    build_checkpoint_map,
    filter_checkpoints,
    runner_roster,
)
from trailflow.race.merge import CHECKIN_KEY
from trailflow.race.scans import is_wrong_route, parse_scans
from trailflow.sources.tables import Race
from trailflow.streaming.job import LiveJob, Streams, deduplicate_stream


def _deduplicate_valid_scans(checkins: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate scans on ``checkin_id`` and ``columns``, keeping only those with a valid ``scanned_at``."""
    scans = deduplicate_stream(
        parse_scans(checkins),
        ("checkin_id", *columns),
        [F.min("scanned_at").alias("scanned_at")],
    )
    return scans.drop("arrived_at").filter(F.isnotnull("scanned_at"))


class WrongRouteAlerts(LiveJob):
    """Appends one alert per runner and checkpoint, in the first batch that shows the runner on the wrong route.

    Spark's keyed state deduplicates on runner and checkpoint, so stored alerts never need to be read back.
    """

    def __init__(self, race: Race, folder: str) -> None:
        super().__init__(race, folder)
        schema = (
            "runner_id string, checkpoint_id string, bib_number string, registered_route string, "
            "scanned_route string, checkpoint_name string, checkin_id long"
        )
        self.alerts = self._log("alerts", schema)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _prepare(self, streams: Streams) -> DataFrame:
        checkpoints = broadcast_if_small(
            filter_checkpoints(self.race.stages).select("checkpoint_id")
        )
        scans = (
            streams["checkins"]
            .filter(F.isnotnull("runner_id"))
            .join(checkpoints, "checkpoint_id")
        )
        return deduplicate_stream(
            scans, CHECKIN_KEY, [F.min("checkin_id").alias("checkin_id")]
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        race = self.race.for_runners(batch_df)
        wrong_route_scans = (
            batch_df.join(
                broadcast_if_small(build_checkpoint_map(race.stages, race.routes)),
                "checkpoint_id",
            )
            .transform(
                lookup_join, runner_roster(race.runners, race.routes), ["runner_id"]
            )
            .filter(is_wrong_route())
            .withColumnsRenamed(
                {"route": "registered_route", "checkpoint_route": "scanned_route"}
            )
        )
        self.alerts.append(wrong_route_scans, batch_id)


class CheckpointLoad(LiveJob):
    """Counts on-time and late scans per checkpoint in sliding event-time windows.

    A scan is late if it reached the server more than ``late_after`` after its scan time. Late scans are still
    counted, and are also appended to ``late_scans``. ``length`` must be a multiple of ``step``.
    """

    _WINDOW = ("checkpoint_id", "window_start")
    _COUNTS = ("on_time_scans", "late_scans")

    def __init__(
        self,
        race: Race,
        folder: str,
        length: timedelta = timedelta(minutes=15),
        step: timedelta = timedelta(minutes=5),
        late_after: timedelta = timedelta(minutes=30),
    ) -> None:
        if length % step:
            raise ValueError("the window length must be a multiple of its step")
        super().__init__(race, folder)
        self.length = length
        self.step = step
        self.late_after = late_after
        window_schema = "checkpoint_id string, window_start timestamp, on_time_scans long, late_scans long"
        scan_schema = "checkin_id long, checkpoint_id string, scanned_at timestamp, created_at timestamp"
        self.windows = self._table("windows", window_schema, self._WINDOW)
        self.late_scans = self._log("late_scans", f"{scan_schema}, runner_id string")

    def result(self) -> DataFrame:
        return self.windows.read()

    def _prepare(self, streams: Streams) -> DataFrame:
        checkpoints = broadcast_if_small(
            filter_checkpoints(self.race.stages).select("checkpoint_id")
        )
        return _deduplicate_valid_scans(
            streams["checkins"].join(checkpoints, "checkpoint_id"),
            *CHECKIN_KEY,
            "created_at",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.unix_micros("created_at") - F.unix_micros(
            "scanned_at"
        ) > 1000 * to_millis(self.late_after)
        self.late_scans.append(batch_df.filter(is_late), batch_id)

        window = F.window(
            "slot",
            f"{to_millis(self.length)} milliseconds",
            f"{to_millis(self.step)} milliseconds",
        )
        batch_counts = (
            batch_df.groupBy(
                "checkpoint_id", window_start("scanned_at", self.step).alias("slot")
            )
            .agg(
                F.count_if(~is_late).alias("on_time_scans"),
                F.count_if(is_late).alias("late_scans"),
            )
            .select(
                "checkpoint_id",
                window["start"].alias("window_start"),
                *self._COUNTS,
                F.lit(True).alias("touched"),
            )
        )
        totals = (
            batch_counts.unionByName(self.windows.read(), allowMissingColumns=True)
            .groupBy(*self._WINDOW)
            .agg(
                *[F.sum(name).alias(name) for name in self._COUNTS],
                F.max("touched").alias("touched"),
            )
        )
        self.windows.upsert(totals.filter("touched"), batch_id)


class DeviceSessions(LiveJob):
    """Sessionizes scans by device. A session ends after at least ``session_gap`` of inactivity.

    Each batch is merged with the stored sessions of its devices, so late scans can extend or merge sessions.
    """

    def __init__(
        self, race: Race, folder: str, session_gap: timedelta = timedelta(minutes=10)
    ) -> None:
        super().__init__(race, folder)
        self.max_gap_ms = to_millis(session_gap) - 1
        schema = (
            "device_id long, first_at timestamp, last_at timestamp, scan_count long"
        )
        self.sessions = self._table("sessions", schema, ["device_id"])

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _prepare(self, streams: Streams) -> DataFrame:
        return _deduplicate_valid_scans(
            streams["checkins"].filter(F.isnotnull("device_id")), "device_id"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored = self.sessions.read(
            matching=batch_df.select("device_id")
        ).withColumnRenamed("scan_count", "event_count")
        spans = aggregate_event_spans(
            batch_df, ["device_id"], "scanned_at", self.max_gap_ms
        ).unionByName(stored)
        merged = merge_spans(spans, ["device_id"], self.max_gap_ms)
        self.sessions.upsert(
            merged.withColumnRenamed("event_count", "scan_count"), batch_id
        )
