"""Jobs that ingest and validate uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event
from trailflow.functions.times import parse_scan_timestamp
from trailflow.plans.bronze import archived_uploads
from trailflow.plans.incremental import StoredRoster
from trailflow.plans.lake import BRONZE, Lake
from trailflow.plans.workflow import Workflow, list_ingested_files, get_rescued_values
from trailflow.quality.uploads import (
    profile_json_fields,
    validate_files,
    get_quarantined_files,
)
from trailflow.race.history import (
    REGISTRATION_COLUMNS,
    build_registration_history,
    with_scan_counts,
)
from trailflow.sources.json_documents import filter_exports_by_table, json_records
from trailflow.sources.tables import read_table, read_uploads
from trailflow.sources.workbooks import parse_workbook_rows
from trailflow.storage import (
    join_path,
    unique_folder_path,
    write_and_read_back,
    write_table,
)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Ingest the uploaded JSON collections and each route's workbook sheet into ``bronze/<route>/<table>``.

    Returns the row count and timestamp per source file and table, read from the bronze tables.
    """
    lake = Lake(spark, output or unique_folder_path(spark, "bronze"))
    Workflow(lake, data_dir, archived_uploads, event).run_layer(BRONZE, event.routes)
    return list_ingested_files(lake, event.routes)


def bronze_rescued_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Ingest all uploads into ``bronze/all`` and return the rescued values.

    These are JSON fields and sheet cells that are not in the schema, and fields with a type mismatch.
    """
    lake = Lake(spark, output or unique_folder_path(spark, "bronze"))
    Workflow(lake, data_dir, archived_uploads, event).run_layer(BRONZE, [ALL_ROUTES])
    return get_rescued_values(lake, ALL_ROUTES)


def json_checkins_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable JSON exports into typed scan records with their source file and record number."""
    exports = filter_exports_by_table(
        read_uploads(spark, data_dir, "json_exports"), "checkins"
    )
    return json_records(
        exports, "checkins", ("checkin_id", "runner_id", "checkpoint_id", "scanned_at")
    ).select(
        "source_file",
        "record_no",
        "checkin_id",
        "runner_id",
        "checkpoint_id",
        F.col("scanned_at").alias("scanned_text"),
        parse_scan_timestamp("scanned_at").alias("scanned_at"),
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of each JSON collection by type and frequency to reveal schema drift."""
    return profile_json_fields(read_uploads(spark, data_dir, "json_exports"))


def workbook_sheet_rows(
    spark: SparkSession, data_dir: str, *, event: Event = DEFAULT_EVENT
) -> DataFrame:
    """Return the bib, time and tag of each non-empty row in the event's sheets across all readable workbooks."""
    sheet_names = [sheet.name for sheet in event.sheets]
    return parse_workbook_rows(
        read_uploads(spark, data_dir, "workbooks"), sheet_names
    ).drop("uploaded_at", "rescued")


def source_file_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    event: Event = DEFAULT_EVENT,
) -> DataFrame:
    """Return a validation result per upload, and write empty, unreadable or duplicate files to ``quarantine``."""
    output = output or unique_folder_path(spark, "uploads")
    uploads = read_uploads(spark, data_dir, "json_exports"), read_uploads(
        spark, data_dir, "workbooks"
    )
    results = write_and_read_back(
        validate_files(*uploads, [sheet.name for sheet in event.sheets]),
        join_path(output, "verdicts"),
    )
    write_table(
        get_quarantined_files(results, *uploads), join_path(output, "quarantine")
    )
    return results


def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late entries and amended registrations from the JSON exports into the stored roster and return it."""
    roster = StoredRoster(
        spark, join_path(output or unique_folder_path(spark, "roster"), "roster")
    )
    roster.start(read_table(spark, data_dir, "runners"))
    roster.apply(
        filter_exports_by_table(
            read_uploads(spark, data_dir, "json_exports"), "runners"
        )
    )
    return roster.read()


def roster_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 registration history and return it with the scan count for each version."""
    exports = filter_exports_by_table(
        read_uploads(spark, data_dir, "json_exports"), "runners"
    )
    amendments = json_records(exports, "runners", REGISTRATION_COLUMNS)
    versions = build_registration_history(
        read_table(spark, data_dir, "runners"), amendments
    )
    history = write_and_read_back(
        versions,
        join_path(output or unique_folder_path(spark, "roster"), "roster_history"),
    )
    return with_scan_counts(history, read_table(spark, data_dir, "checkins"))
