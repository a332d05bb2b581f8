"""Streaming jobs that maintain the bronze, silver and gold layers during a race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.joins import union_all
from trailflow.race.merge import (
    CHECKIN_KEY,
    resolve_checkins,
    merge_times,
    of_known_runners,
)
from trailflow.race.timelines import TIMELINE_KEY, TIMELINE_SCHEMA, bib_timelines
from trailflow.sources.json_documents import filter_exports_by_table, json_records
from trailflow.sources.tables import Race
from trailflow.storage import cached
from trailflow.streaming.job import LiveJob, Streams, deduplicate_stream


class LiveBronzeCheckins(LiveJob):
    """Deduplicates scans from uploaded JSON files and appends them to a Parquet table."""

    _RECORD = ("checkin_id", "runner_id", "checkpoint_id", "scanned_at")
    _caches_batches = False

    def __init__(self, race: Race, folder: str) -> None:
        super().__init__(race, folder)
        schema = (
            "checkin_id long, runner_id string, checkpoint_id string, scanned_text string, "
            "source_file string, ingested_at timestamp"
        )
        self.checkins = self._log("checkins", schema)

    @property
    def streamed_tables(self) -> Sequence[str]:
        return ("json_exports",)

    def result(self) -> DataFrame:
        return self.checkins.read()

    def _prepare(self, streams: Streams) -> DataFrame:
        records = json_records(
            filter_exports_by_table(streams["json_exports"], "checkins"),
            "checkins",
            self._RECORD,
        )
        deduplicated = deduplicate_stream(
            records, self._RECORD, also=[F.min("source_file").alias("source_file")]
        )
        return deduplicated.withColumnsRenamed(
            {"scanned_at": "scanned_text", "arrived_at": "ingested_at"}
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.checkins.append(batch_df, batch_id)


class LivePriorityMerge(LiveJob):
    """Upserts the highest-priority time per runner and checkpoint from scans and sheets, using the silver rules.

    The table resolves key conflicts itself, so the cost of a batch does not depend on the amount of stored data.
    """

    _caches_batches = False

    def __init__(self, race: Race, folder: str) -> None:
        super().__init__(race, folder)
        schema = "runner_id string, checkpoint_id string, time_source string, scanned_at timestamp, priority int"
        priority_order = (F.desc("priority"), F.asc_nulls_last("scanned_at"))
        self.checkins = self._table(
            "checkins", schema, CHECKIN_KEY, prefer=priority_order
        )

    @property
    def streamed_tables(self) -> Sequence[str]:
        return ("checkins", *(sheet.table for sheet in self.race.sheets))

    def result(self) -> DataFrame:
        return self.checkins.read().drop("priority")

    def _prepare(self, streams: Streams) -> DataFrame:
        sources = {
            **streams,
            "checkins": streams["checkins"].select(*CHECKIN_KEY, "scanned_at"),
        }
        return union_all(
            sources[name].withColumn("table", F.lit(name))
            for name in self.streamed_tables
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        race = self.race.with_tables(
            **{
                name: batch_df.filter(F.col("table") == name)
                for name in self.streamed_tables
            }
        )
        with cached(merge_times(race).select(*self.checkins.columns)) as merged:
            self.checkins.upsert(of_known_runners(merged, self.race), batch_id)


class LiveTimelines(LiveJob):
    """Incrementally updates the bib timelines of all routes from scanner reads.

    Each batch writes its changed timelines as JSON Lines to a new ``timelines/changes-*`` directory.
    """

    _TIMELINE = ("bib_number", "corrected_route")
    _caches_batches = False

    def __init__(self, race: Race, folder: str) -> None:
        super().__init__(race, folder)
        schema = (
            "runner_id string, checkpoint_id string, corrected_route string, bib_number string, "
            "sequence_order long, scanned_at timestamp, batch_no long"
        )
        keys = (*self._TIMELINE, *CHECKIN_KEY)
        self.scans = self._table(
            "scans", schema, keys, prefer=("scanned_at", "batch_no"), sorted_by_key=True
        )
        self.timelines = self._table(
            "timelines", TIMELINE_SCHEMA, TIMELINE_KEY, file_format="json"
        )

    def result(self) -> DataFrame:
        return self.timelines.read()

    def _prepare(self, streams: Streams) -> DataFrame:
        return streams["checkins"].select(*CHECKIN_KEY, "scanned_at")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        resolved = resolve_checkins(
            self.race.for_runners(batch_df)
            .with_tables(checkins=batch_df)
            .with_sheets([])
        )
        valid_scans = resolved.dropna(subset=["scanned_at", *self._TIMELINE])
        self.scans.upsert(
            valid_scans.withColumn("batch_no", F.lit(batch_id).cast("long")), batch_id
        )

        affected_scans = self.scans.read(
            self.scans.changes(batch_id).select(*self._TIMELINE), clustered=True
        )
        timelines = bib_timelines(
            affected_scans,
            self.race.event.zone,
            also=[F.max("batch_no").alias("changed_in")],
        )
        self.timelines.upsert(
            timelines.filter(F.col("changed_in") == batch_id), batch_id
        )
