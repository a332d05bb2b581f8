"""Reports on silver-layer corrections and source row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.config import SCANNER
from trailflow.operators.joins import lookup_join, union_all
from trailflow.race.dimensions import build_checkpoint_map, runner_roster
from trailflow.race.merge import (
    CHECKIN_KEY,
    correction_note,
    correction_reason,
    resolve_checkins,
    merge_times,
    of_known_runners,
    is_sheet_time,
)
from trailflow.race.scans import deduplicate_scans, scan_status, with_checkpoint
from trailflow.race.sheets import LENIENT, MergeRules, with_reject_reason
from trailflow.sources.tables import Race
from trailflow.storage import create_small_dataframe


def _get_corrections(race: Race, rules: MergeRules) -> DataFrame:
    """Return corrected check-ins, each attributed to its checkpoint's route even if that route is unknown."""
    corrected = (
        resolve_checkins(race, rules)
        .withColumn("reason", correction_reason())
        .filter(F.isnotnull("reason"))
    )
    return corrected.withColumns(
        {
            "corrected_route": F.col("checkpoint_route"),
            "correction_note": correction_note(),
        }
    )


def correction_report(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Return retained check-ins that were reassigned to another route or came from a sheet, with correction notes."""
    return _get_corrections(race, rules).select(
        *CHECKIN_KEY, "bib_number", "correction_note", "corrected_route"
    )


def correction_summary(race: Race, rules: MergeRules = LENIENT) -> DataFrame:
    """Count corrections and distinct runners by route and reason."""
    return (
        _get_corrections(race, rules)
        .groupBy("corrected_route", "reason")
        .agg(
            F.count("*").alias("correction_count"),
            F.count_distinct("runner_id").alias("runner_count"),
        )
    )


def scan_status_matrix(race: Race) -> DataFrame:
    """Count distinct scans and runners by registered route, scanned route and status.

    ``scan_share`` is each row's fraction of all scans for its registered route.
    """
    per_runner = (
        with_checkpoint(
            deduplicate_scans(race.checkins, *CHECKIN_KEY),
            build_checkpoint_map(race.stages, race.routes),
        )
        .groupBy("runner_id", "checkpoint_route", "at_checkpoint")
        .count()
    )
    route_total = F.sum("scan_count").over(Window.partitionBy("registered_route"))
    return (
        lookup_join(per_runner, runner_roster(race.runners, race.routes), ["runner_id"])
        .groupBy(
            F.col("route").alias("registered_route"),
            F.col("checkpoint_route").alias("scanned_route"),
            scan_status().alias("scan_status"),
        )
        .agg(F.sum("count").alias("scan_count"), F.count("*").alias("runner_count"))
        .withColumn("scan_share", F.col("scan_count") / route_total)
    )


def merge_audit(race: Race) -> DataFrame:
    """Return the selected source, candidate counts and any superseded scan time for each runner and checkpoint."""
    sheet_candidate_count = sum(
        (F.col(f"{sheet.source}_candidates") for sheet in race.sheets),
        F.lit(0).cast("long"),
    )
    return of_known_runners(merge_times(race), race).select(
        *CHECKIN_KEY,
        "time_source",
        "scanned_at",
        f"{SCANNER}_candidates",
        sheet_candidate_count.alias("sheet_candidates"),
        F.when(is_sheet_time(), F.col(f"{SCANNER}_at")).alias("displaced_at"),
    )


def source_reconciliation(race: Race) -> DataFrame:
    """Reconcile each source's row count with silver, covering dropped, fanned-out, superseded, lost and output rows.

    Scanner and sheet counts share the same columns and are unioned with a zero row per source, so every source appears.
    """
    sources = [SCANNER, *(sheet.source for sheet in race.event.sheets)]
    roster = race.runners.select(
        "runner_id", F.isnotnull("bib_number").alias("has_bib")
    )
    outcomes = (
        merge_times(race)
        .join(roster, "runner_id", "left")
        .groupBy("has_bib", F.col("time_source").alias("winner"))
        .agg(
            F.count("*").alias("kept"),
            *[F.sum(f"{source}_candidates").alias(source) for source in sources],
        )
        .unpivot(["has_bib", "winner", "kept"], sources, "time_source", "offered")
    )
    is_known_runner = F.isnotnull("has_bib")
    is_scanner = F.col("time_source") == SCANNER
    selected_count = F.when(F.col("winner") == F.col("time_source"), F.col("kept"))
    merge_counts = outcomes.select(
        "time_source",
        F.when(is_scanner, F.col("offered")).alias("rows_in"),
        F.when(is_scanner & ~is_known_runner, F.col("offered")).alias("rows_dropped"),
        F.when(is_known_runner, F.col("offered")).alias("candidates"),
        F.when(~F.col("has_bib"), selected_count).alias("lost_null_bib"),
        F.when(F.col("has_bib"), selected_count).alias("rows_out"),
    )
    sheet_counts = (
        with_reject_reason(race)
        .groupBy("time_source")
        .agg(F.count("*").alias("rows_in"), F.count("reason").alias("rows_dropped"))
    )
    all_sources = create_small_dataframe(
        race.spark, [(source,) for source in sources], "time_source string"
    )
    totals = (
        union_all([merge_counts, sheet_counts, all_sources])
        .fillna(0)
        .groupBy("time_source")
        .agg(*[F.sum(name).alias(name) for name in merge_counts.columns[1:]])
    )
    superseded = F.col("candidates") - F.col("lost_null_bib") - F.col("rows_out")
    return totals.withColumn("superseded", superseded).select(
        "time_source",
        "rows_in",
        "rows_dropped",
        "candidates",
        "superseded",
        "lost_null_bib",
        "rows_out",
    )
