"""Streaming views of runner progress: stage leaderboards and overdue alerts.

Spark's state holds one row per runner and route, with the earliest time at each course position. The row size is
fixed regardless of how often a tag is scanned, and each batch contains the full run of every runner it updates.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.times import to_millis, millis_between
from trailflow.operators.joins import broadcast_if_small
from trailflow.race.dimensions import course_stages
from trailflow.race.passages import RUN_KEY, stage_scans
from trailflow.sources.tables import Race
from trailflow.storage import (
    cached,
    join_path,
    materialize,
    read_text,
    create_small_dataframe,
    write_text,
)
from trailflow.streaming.job import LiveJob, Streams

# Statuses of a monitored passage. Only OVERDUE and WITHDRAWN mean that an alert was raised.
PENDING = "pending"
CLEARED = "cleared"
OVERDUE = "overdue"
WITHDRAWN = "withdrawn"


class _RunProgressJob(LiveJob):
    """Base class for jobs whose batches have one row per run.

    Each row holds ``times``, indexed by course position, and ``last_heard``, the run's latest upload time. Uploads
    that match no run are grouped into one row with a null runner, because they still advance the watermark.
    """

    @cached_property
    def _course(self) -> DataFrame:
        course = course_stages(self.race.stages).select(
            "stage_id", "route_id", "position", "last_position"
        )
        return materialize(course, "course")

    @cached_property
    def _positions(self) -> range:
        return range(1, (self._course.agg(F.max("position")).first()[0] or 1) + 1)

    def _prepare(self, streams: Streams) -> DataFrame:
        min_times = [
            F.min(F.when(F.col("position") == position, F.col("scanned_at")))
            for position in self._positions
        ]
        return (
            stage_scans(streams["checkins"])
            .join(broadcast_if_small(self._course), "stage_id", "left")
            .withColumn(
                "runner_id", F.when(F.isnotnull("position"), F.col("runner_id"))
            )
            .groupBy(*RUN_KEY)
            .agg(
                F.array(*min_times).alias("times"),
                F.max("created_at").alias("last_heard"),
            )
        )

    def _on_own_route(self, runs: DataFrame) -> DataFrame:
        return runs.join(
            self.race.for_runners(runs).runners.select(*RUN_KEY, "bib_number"),
            list(RUN_KEY),
        )

    def _passages(self, runs: DataFrame) -> DataFrame:
        return (
            runs.select("*", F.posexplode("times").alias("index", "passed_at"))
            .filter(F.isnotnull("passed_at"))
            .withColumn("position", F.col("index") + 1)
            .join(broadcast_if_small(self._course), ["route_id", "position"])
        )


class LiveLeaders(_RunProgressJob):
    """Publishes the top runners by net time for every stage after each batch.

    Normally only the previous leaders and the batch's runners need to be ranked. If a late scan worsens a leader's
    time, any other runner could move up, so only the affected stages are recomputed from all stored runs.
    """

    def __init__(self, race: Race, folder: str, places: int = 10) -> None:
        super().__init__(race, folder)
        self.places = places
        run_schema = "runner_id string, route_id string, bib_number string, times array<timestamp>"
        leader_schema = "stage_id string, leader_no int, runner_id string, bib_number string, elapsed_ms long"
        self.runs = self._table("runs", run_schema, RUN_KEY)
        self.leaders = self._table("leaders", leader_schema, keys=[])

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _contenders(self, runs: DataFrame) -> DataFrame:
        net_times = self._passages(runs).withColumn(
            "elapsed_ms", millis_between(F.col("times")[0], "passed_at")
        )
        return net_times.filter(F.col("elapsed_ms") > 0).select(
            "stage_id", "runner_id", "bib_number", "elapsed_ms"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.upsert(self._on_own_route(batch_df), batch_id)
        updated_runs = self.runs.changes(batch_id)
        new_candidates = self._contenders(updated_runs)
        prev_leaders = self.leaders.read().drop("leader_no")

        candidates = new_candidates.unionByName(
            prev_leaders.join(updated_runs, "runner_id", "left_anti")
        )
        stale_stage_ids = self._stages_with_setbacks(prev_leaders, updated_runs)
        if stale_stage_ids:
            routes = self._course.filter(
                F.col("stage_id").isin(stale_stage_ids)
            ).select("route_id")
            recomputed = self._contenders(self.runs.read(matching=routes)).filter(
                F.col("stage_id").isin(stale_stage_ids)
            )
            candidates = candidates.filter(
                ~F.col("stage_id").isin(stale_stage_ids)
            ).unionByName(recomputed)

        rank = F.row_number().over(
            Window.partitionBy("stage_id").orderBy("elapsed_ms", "runner_id")
        )
        self.leaders.upsert(
            candidates.withColumn("leader_no", rank).filter(
                F.col("leader_no") <= self.places
            ),
            batch_id,
        )

    def _stages_with_setbacks(
        self, prev_leaders: DataFrame, updated_runs: DataFrame
    ) -> list[str]:
        """Return the IDs of stages where a leader's net time has increased or is no longer valid."""
        new_elapsed_ms = millis_between(
            F.col("times")[0], F.element_at("times", F.col("position"))
        )
        is_no_slower = F.coalesce(
            (new_elapsed_ms > 0) & (new_elapsed_ms <= F.col("elapsed_ms")), F.lit(False)
        )
        leader_runs = updated_runs.join(
            broadcast_if_small(prev_leaders.join(self._course, "stage_id")),
            list(RUN_KEY),
        )
        return [
            row.stage_id
            for row in leader_runs.filter(~is_no_slower)
            .select("stage_id")
            .distinct()
            .collect()
        ]


class OverdueRunners(_RunProgressJob):
    """Raises an alert when a runner is not scanned at a later stage within ``timeout`` of a passage.

    The ``watch`` table holds every passage that was not cleared immediately. A passage is ``pending`` until the
    runner is scanned in time (``cleared``) or its deadline expires (``overdue``). An alert invalidated by a
    late-arriving scan becomes ``withdrawn``.

    The job keeps its own watermark: the latest upload time of any kind, so a replay raises alerts at the same points
    as the live job. :meth:`review` advances it while the stream is idle. It is persisted in the ``clock`` file and
    never decreases. Open ``deadlines`` are stored in a separate table sorted by time, so a batch reads only its own
    runners and those whose deadlines have expired.
    """

    _PASSAGE = ("runner_id", "stage_id")
    _TIMES_SCHEMA = (
        "runner_id string, stage_id string, passed_at timestamp, next_seen_at timestamp"
    )
    # Reserve IDs between consecutive micro-batches for writes made by ``review``.
    _NUMBERS_PER_BATCH = 1_000_000

    def __init__(
        self, race: Race, folder: str, timeout: timedelta = timedelta(hours=2)
    ) -> None:
        super().__init__(race, folder)
        self.patience_ms = to_millis(timeout)
        self.watch = self._table(
            "watch",
            f"{self._TIMES_SCHEMA}, status string",
            self._PASSAGE,
            sorted_by_key=True,
        )
        keys = ("deadline_ms", "runner_id")
        self.deadlines = self._table(
            "deadlines", "deadline_ms long, runner_id string", keys, sorted_by_key=True
        )
        self._clock_path = join_path(folder, "clock")
        self._lock = Lock()

    def result(self) -> DataFrame:
        return self.watch.read().filter(F.col("status") == OVERDUE).drop("status")

    def review(self, now: datetime) -> None:
        """Advance the watermark to ``now`` and raise alerts for expired deadlines."""
        with self._lock:
            if (last_batch_id := self.watch.last_batch()) is None:
                return
            watermark_ms, due_runners = self._falling_due(int(1000 * now.timestamp()))
            if not due_runners.isEmpty():
                empty_df = create_small_dataframe(
                    self.race.spark, [], self._TIMES_SCHEMA
                )
                self.watch.upsert(
                    self._news(empty_df, due_runners, watermark_ms), last_batch_id + 1
                )
            write_text(self.race.spark, self._clock_path, str(watermark_ms))

    def close(self) -> None:
        """Mark all pending passages as overdue."""
        with self._lock:
            if (last_batch_id := self.watch.last_batch()) is not None:
                pending = self.watch.read().filter(F.col("status") == PENDING)
                self.watch.upsert(
                    pending.withColumn("status", F.lit(OVERDUE)), last_batch_id + 1
                )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write deadlines first and the watermark last, so an interruption in between cannot skip a deadline."""
        latest_upload_ms = batch_df.agg(F.max(F.unix_millis("last_heard"))).first()[0]
        with self._lock, cached(self._open_passages(batch_df)) as passages:
            watermark_ms, due_runners = self._falling_due(latest_upload_ms or 0)
            pending = passages.filter(
                F.isnull("next_seen_at") & (self._deadline_ms() >= watermark_ms)
            )
            self.deadlines.upsert(
                pending.withColumn("deadline_ms", self._deadline_ms()), batch_id
            )
            runners = passages.select("runner_id").union(due_runners)
            self.watch.upsert(
                self._news(passages, runners, watermark_ms),
                batch_id * self._NUMBERS_PER_BATCH,
            )
            write_text(self.race.spark, self._clock_path, str(watermark_ms))

    def _falling_due(self, observed_ms: int) -> tuple[int, DataFrame]:
        """Return the new watermark and the runners whose deadlines have expired since the previous one."""
        prev_watermark_ms = int(read_text(self.race.spark, self._clock_path) or 0)
        watermark_ms = max(prev_watermark_ms, observed_ms)
        deadline_ms = F.col("deadline_ms")
        expired = self.deadlines.history().filter(
            (deadline_ms >= prev_watermark_ms) & (deadline_ms < watermark_ms)
        )
        return watermark_ms, expired.select("runner_id")

    def _open_passages(self, runs: DataFrame) -> DataFrame:
        """Return passages before the final course position, each with the runner's next scan time at a later stage."""
        later_stage_times = F.slice("times", F.col("position") + 1, F.size("times"))
        next_seen_at = F.array_min(
            F.filter(later_stage_times, lambda seen_at: seen_at > F.col("passed_at"))
        )
        return (
            self._passages(self._on_own_route(runs))
            .filter(F.col("position") < F.col("last_position"))
            .select(*self._PASSAGE, "passed_at", next_seen_at.alias("next_seen_at"))
        )

    def _news(
        self, passages: DataFrame, runners: DataFrame, watermark_ms: int
    ) -> DataFrame:
        """Return ``watch`` rows for ``runners`` whose times or status change given ``passages`` and the watermark."""
        stored = {
            name: F.col(f"stored_{name}") for name in ("passed_at", "next_seen_at")
        }
        times_changed = F.col("is_stored") & (
            F.array(*stored) != F.array(*stored.values())
        )
        return (
            self.watch.paired_with(passages, runners)
            .withColumns(
                {
                    name: F.when(F.col("is_offered"), F.col(name)).otherwise(
                        stored[name]
                    )
                    for name in stored
                }
            )
            .withColumn("status", self._status(watermark_ms))
            .filter(
                times_changed
                | (F.col("status") != F.coalesce("stored_status", F.lit(CLEARED)))
            )
        )

    def _deadline_ms(self) -> Column:
        return F.unix_millis("passed_at") + self.patience_ms

    def _status(self, watermark_ms: int) -> Column:
        next_seen_ms = F.unix_millis("next_seen_at")
        was_alerted = F.col("stored_status").isin(OVERDUE, WITHDRAWN)
        return (
            F.when(
                next_seen_ms <= self._deadline_ms(),
                F.when(was_alerted, WITHDRAWN).otherwise(CLEARED),
            )
            .when(
                was_alerted
                | next_seen_ms.isNotNull()
                | (self._deadline_ms() < watermark_ms),
                OVERDUE,
            )
            .otherwise(PENDING)
        )
