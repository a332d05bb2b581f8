"""Incremental tables that upsert late-arriving data without a full rebuild.

The tables are clustered by runner, so a small batch reads little more than the existing rows for its own runners.
Each batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.config import SCANNER
from trailflow.operators.lookups import materialize_batch
from trailflow.operators.upsert import UpsertTable
from trailflow.plans.silver import get_latest_records
from trailflow.race.merge import (
    CHECKIN_KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    resolve_checkins,
    silver_checkins,
)
from trailflow.sources.json_documents import json_records
from trailflow.sources.tables import Race
from trailflow.storage import materialize

# Sentinel time_source values: the placeholder row for a runner with no check-ins, and a soft-deleted placeholder.
_EMPTY, _RETIRED = "empty", "retired"


def _get_last_batch(table: UpsertTable) -> int:
    last_batch = table.last_batch()
    if last_batch is None:
        raise RuntimeError(f"no table has been started at {table.path}")
    return last_batch


class StoredRoster:
    """Runner registrations with late entries and updates applied. Runners are never deleted."""

    COLUMNS = ("runner_id", "bib_number", "route_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "runner_id string, bib_number string, route_id string, original struct<bib: string, route: string>"
        self.table = UpsertTable(
            spark, path, schema, keys=["runner_id"], sorted_by_key=True
        )

    def start(self, runners: DataFrame) -> None:
        """Write the initial roster, unless one already exists."""
        original = F.struct(
            F.col("bib_number").alias("bib"), F.col("route_id").alias("route")
        )
        self.table.upsert(runners.withColumn("original", original), batch_no=0)

    def apply(self, runner_files_df: DataFrame) -> None:
        """Upsert the latest record for each runner from the given JSON files."""
        batch_no = _get_last_batch(self.table) + 1
        latest_df = get_latest_records(
            json_records(runner_files_df, "runners", self.COLUMNS), "runner_id"
        )
        latest_df = materialize(latest_df.select(*self.COLUMNS), "amendments")
        is_same = F.equal_null("bib_number", "stored_bib_number") & F.equal_null(
            "route_id", "stored_route_id"
        )
        changes_df = self.table.paired_with(
            latest_df, latest_df.select("runner_id")
        ).filter(~(F.col("is_stored") & is_same))
        self.table.upsert(
            changes_df.withColumnRenamed("stored_original", "original"), batch_no
        )

    def read(self) -> DataFrame:
        """Return the current roster.

        ``change_kind`` is ``inserted``, ``updated`` or ``unchanged``, relative to the initial roster.
        """
        is_same = F.equal_null("bib_number", "original.bib") & F.equal_null(
            "route_id", "original.route"
        )
        change_kind = (
            F.when(F.isnull("original"), "inserted")
            .when(is_same, "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(*self.COLUMNS, change_kind.alias("change_kind"))


class IncrementalSilver:
    """Silver check-ins for all routes. After each batch, the table matches a full rebuild from all scans so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SILVER_SCHEMA}, time_source string, batch_no int"
        self.table = UpsertTable(spark, path, schema, CHECKIN_KEY, sorted_by_key=True)

    def start(self, race: Race, batch_no: int = 1) -> None:
        """Run the initial load from all runners, sheets and scans currently in ``race``."""
        df = (
            silver_checkins(race)
            .fillna({"time_source": _EMPTY})
            .withColumn("batch_no", F.lit(batch_no))
        )
        self.table.upsert(df, batch_no)

    def add_scans(self, race: Race, scans_df: DataFrame, batch_no: int) -> None:
        """Upsert newly uploaded scans. ``race`` provides the roster and the course; its own scans are ignored.

        A scan replaces a later or null scanner time but never a sheet time, and soft-deletes its runner's placeholder
        row. The placeholder has the same key as a scan with no checkpoint, and keeps its ``batch_no`` if such a scan
        also has no timestamp.
        """
        if batch_no <= _get_last_batch(self.table):
            return
        incoming_df = resolve_checkins(
            race.for_runners(scans_df).with_tables(checkins=scans_df).with_sheets([])
        )
        incoming_df = incoming_df.filter(F.isnotnull("bib_number")).select(
            *SILVER_COLUMNS
        )
        incoming_df, has_few_runners = materialize_batch(
            incoming_df, "arrived-scans", "runner_id"
        )

        stored_source = F.col("stored_time_source")
        is_incoming = F.col("is_offered")
        is_time_unchanged = F.equal_null(
            F.least("scanned_at", "stored_scanned_at"), "stored_scanned_at"
        )
        is_first_scan = is_incoming & (
            ~F.col("is_stored") | (stored_source == _RETIRED)
        )
        is_earlier_scan = (stored_source == SCANNER) & ~is_time_unchanged
        changes_df = (
            self.table.paired_with(
                incoming_df, incoming_df.select("runner_id"), list_keys=has_few_runners
            )
            .filter(is_first_scan | is_earlier_scan | (stored_source == _EMPTY))
            .withColumn("time_source", F.when(is_incoming, SCANNER).otherwise(_RETIRED))
            .withColumn(
                "batch_no",
                F.coalesce(
                    F.when(is_time_unchanged, F.col("stored_batch_no")), F.lit(batch_no)
                ),
            )
        )
        self.table.upsert(changes_df, batch_no)

    def read(self) -> DataFrame:
        """Return the silver check-ins. ``batch_no`` is the batch in which each row's current values first appeared."""
        return (
            self.table.read()
            .filter(F.col("time_source") != _RETIRED)
            .select(*SILVER_COLUMNS, "batch_no")
        )
