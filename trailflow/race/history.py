"""Registration history as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.joins import skew_join, union_all
from trailflow.operators.ranking import first_per_key
from trailflow.race.scans import deduplicate_scans

REGISTRATION_COLUMNS = ("runner_id", "bib_number", "route_id")

_VERSION_KEY = ["runner_id", "version_no"]


def build_registration_history(runners: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build SCD Type 2 registration versions, each valid from the upload that changed the bib or route until the next.

    ``runners`` supplies the initial versions, whose ``valid_from`` is null (unbounded). ``amendments`` holds JSON
    records, which are deduplicated by runner and upload time, keeping the last record.
    """
    latest_first = [F.desc("source_file"), F.desc("record_no")]
    amendments = first_per_key(
        amendments.filter(F.isnotnull("runner_id")),
        ["runner_id", "uploaded_at"],
        latest_first,
    )
    amendments = amendments.select(
        *REGISTRATION_COLUMNS, F.col("uploaded_at").alias("valid_from"), "source_file"
    )
    window = Window.partitionBy("runner_id").orderBy("valid_from")
    tracked_cols = F.struct("bib_number", "route_id")
    return (
        union_all([runners.select(*REGISTRATION_COLUMNS), amendments])
        .withColumn(
            "is_change", ~tracked_cols.eqNullSafe(F.lag(tracked_cols).over(window))
        )
        .filter("is_change")
        .withColumn("version_no", F.row_number().over(window).cast("long"))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .select(
            *_VERSION_KEY,
            "bib_number",
            "route_id",
            "valid_from",
            "valid_to",
            "source_file",
        )
    )


def with_scan_counts(versions: DataFrame, checkins: DataFrame) -> DataFrame:
    """Add ``scan_count``: the runner's distinct scans with a valid timestamp in each version's validity interval."""
    scans = deduplicate_scans(checkins, "runner_id", "scanned_at").dropna()
    intervals = versions.select(*_VERSION_KEY, "valid_from", "valid_to")
    is_out_of_range = (F.col("scanned_at") < F.col("valid_from")) | (
        F.col("scanned_at") >= F.col("valid_to")
    )
    matched_scans = skew_join(scans, intervals, ["runner_id"]).filter(
        ~F.coalesce(is_out_of_range, F.lit(False))
    )
    scan_counts = matched_scans.groupBy(_VERSION_KEY).agg(
        F.count("*").alias("scan_count")
    )
    return versions.join(scan_counts, _VERSION_KEY, "left").fillna({"scan_count": 0})
