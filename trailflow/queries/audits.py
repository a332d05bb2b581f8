"""Audit jobs for the input tables, the scanners and the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailflow.config import DEFAULT_EVENT, Event
from trailflow.quality import (
    corrections,
    course_checks,
    registrations,
    scanners,
    sheet_checks,
    tables,
)
from trailflow.quality.bib_suggestions import suggest_bibs
from trailflow.race.sheets import rejected_sheet_rows
from trailflow.sources.tables import Race, read_table
from trailflow.storage import join_path, unique_folder_path, write_and_read_back


def correction_report(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """List retained check-ins that were reassigned to another route or came from a sheet, with correction notes."""
    return corrections.correction_report(Race.from_folder(spark, data_dir, event))


def correction_summary(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Count corrections by route and reason, separating wrong-route scans from sheet imports."""
    return corrections.correction_summary(Race.from_folder(spark, data_dir, event))


def scan_status_matrix(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Count scans by registered route, scanned route and status to show which routes get confused."""
    return corrections.scan_status_matrix(Race.from_folder(spark, data_dir, event))


def merged_scans_audit(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Report the source selected by the merge and any superseded scan time for each runner and checkpoint."""
    return corrections.merge_audit(Race.from_folder(spark, data_dir, event))


def source_reconciliation(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Reconcile row counts between bronze and silver for each source."""
    return corrections.source_reconciliation(Race.from_folder(spark, data_dir, event))


def sheet_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Write the sheet rows that silver rejects to the ``quarantine`` table, with reasons, for marshals to repair."""
    rejected = rejected_sheet_rows(Race.from_folder(spark, data_dir, event))
    return write_and_read_back(
        rejected, join_path(output or unique_folder_path(spark, "sheets"), "quarantine")
    )


def sheet_repairs(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Propose fixes for unambiguous data entry errors in sheets, such as bib ``1234.0``, tag ``cp 1`` or ``7:30``."""
    return sheet_checks.propose_repairs(Race.from_folder(spark, data_dir, event))


def sheet_conflicts(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find bibs with conflicting sheet times at the same place, and report which time silver keeps."""
    return sheet_checks.find_conflicting_times(Race.from_folder(spark, data_dir, event))


def sheet_bib_suggestions(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """For each unknown sheet bib, suggest a runner with a similar bib scanned at that place around that time."""
    return suggest_bibs(Race.from_folder(spark, data_dir, event))


def sheet_scanner_gaps(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Summarize the gaps between sheet times and the scanner times they supersede, per checkpoint."""
    return scanners.compute_sheet_scanner_gaps(Race.from_folder(spark, data_dir, event))


def device_clock_offsets(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Estimate each scanner's clock offset from the sheet times and flag clocks that need resetting."""
    return scanners.estimate_clock_offsets(Race.from_folder(spark, data_dir, event))


def clock_adjusted_scans(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return scans from scanners with clock skew, with corrected timestamps."""
    return scanners.correct_clock_skew(Race.from_folder(spark, data_dir, event))


def device_upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scanner's upload lag and its counts of invalid, late and future-dated scans."""
    return scanners.compute_upload_lag(read_table(spark, data_dir, "checkins"))


def scan_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each runner's scans at a stage into bursts; a gap of over 30 seconds starts a new burst."""
    return scanners.find_scan_bursts(read_table(spark, data_dir, "checkins"))


def orphan_references(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find orphaned foreign keys in scans, runners and stages, with a row count for each value."""
    return tables.find_orphaned_foreign_keys(Race.from_folder(spark, data_dir, event))


def approx_hot_scan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: runner, checkpoint and device IDs that each account for about 1% or more of all scans."""
    return tables.find_frequent_values(
        read_table(spark, data_dir, "checkins"),
        ("runner_id", "checkpoint_id", "device_id"),
    )


def approx_bronze_profile(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Profile the string columns of runners, scans and sheets: nulls, blanks, lengths and approximate cardinality."""
    race = Race.from_folder(spark, data_dir, event)
    table_names = ("runners", "checkins", *(sheet.table for sheet in race.sheets))
    return tables.profile_text_columns({name: race.table(name) for name in table_names})


def bib_conflicts(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find bibs assigned to multiple runners, which cause duplicated sheet times and merged timelines."""
    return registrations.find_bib_conflicts(Race.from_folder(spark, data_dir, event))


def registration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate registrations that are transitively linked by shared bibs or email addresses."""
    return registrations.cluster_registrations(read_table(spark, data_dir, "runners"))


def missed_checkpoints(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find checkpoints where a runner has no scanner or sheet time despite reaching a later one."""
    return course_checks.find_missed_checkpoints(
        Race.from_folder(spark, data_dir, event)
    )


def backward_times(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find silver times that are out of order along the course, typically due to clock skew or unparseable cells."""
    return course_checks.find_backward_times(Race.from_folder(spark, data_dir, event))


def route_switchers(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find runners who ran a route other than their registered one, ignoring isolated wrong-route scans."""
    return course_checks.find_route_switchers(Race.from_folder(spark, data_dir, event))


def implausible_legs(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Find legs completed in less than half the median time, which suggests a shortcut or clock skew."""
    return course_checks.find_implausible_legs(Race.from_folder(spark, data_dir, event))


def cutoff_breaches(
    spark: SparkSession,
    data_dir: str,
    seconds_per_km: float = 900,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Find runners who passed a stage after its cut-off, flagging their first breach and whether they continued."""
    return course_checks.find_cutoff_breaches(
        Race.from_folder(spark, data_dir, event), seconds_per_km
    )
