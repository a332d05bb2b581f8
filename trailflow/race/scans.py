"""Parse scanner reads and correct the route when a runner is scanned at another route's checkpoint.

Routes share locations, so a marshal can easily record a runner at the wrong route's stage. Some runners also switch
routes on race day. In both cases the scan is authoritative and the check-in is reassigned to the checkpoint's route.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import parse_scan_timestamp
from trailflow.operators.joins import broadcast_if_small, skew_join

# Scan status values.
CORRECT_ROUTE = "CorrectRoute"
WRONG_ROUTE = "WrongRouteAutoCorrect"
CHECKPOINT_NOT_FOUND = "CheckpointNotFound"


def parse_scans(checkins: DataFrame) -> DataFrame:
    """Parse ``scanned_at`` as a timestamp; invalid values become null."""
    return checkins.withColumn("scanned_at", parse_scan_timestamp("scanned_at"))


def deduplicate_scans(checkins: DataFrame, *columns: str) -> DataFrame:
    """Select ``checkin_id`` and ``columns`` from the parsed scans, dropping duplicates from repeated exports."""
    return parse_scans(checkins).select("checkin_id", *columns).distinct()


def earliest_checkpoint_scans(checkins: DataFrame) -> DataFrame:
    """Return the earliest valid ``scanned_at`` and its ``device_id`` per ``runner_id`` and ``checkpoint_id``.

    Ties are broken by the smallest ``checkin_id``. The timestamp and ID are packed into one decimal because a struct
    would force a sort-based aggregation.
    """
    ordering_key = F.unix_millis("scanned_at").cast("decimal(15,0)") * F.lit(
        Decimal(1 << 64)
    ) + F.col("checkin_id")
    return (
        parse_scans(checkins)
        .groupBy("runner_id", "checkpoint_id")
        .agg(
            F.min("scanned_at").alias("scanned_at"),
            F.min_by("device_id", ordering_key).alias("device_id"),
        )
        .filter(F.isnotnull("scanned_at"))
    )


def is_wrong_route() -> Column:
    """Return whether ``route`` and ``checkpoint_route`` are both non-null and differ. The result is never null."""
    return F.coalesce(F.col("checkpoint_route") != F.col("route"), F.lit(False))


def corrected_route() -> Column:
    """Return the checkpoint's route, falling back to the runner's registered route."""
    return F.coalesce("checkpoint_route", "route")


def wrong_route_note() -> Column:
    """Return the audit note for a reassigned scan; null for other scans or if the checkpoint has no name."""
    parts = {
        "CORRECTED:registered=": "route",
        ",scanned=": "checkpoint_route",
        ",checkpoint=": "checkpoint_name",
    }
    return F.when(
        is_wrong_route(),
        F.concat(*[F.concat(F.lit(label), column) for label, column in parts.items()]),
    )


def scan_status() -> Column:
    """Return the scan status. Requires the runner's ``route`` and the columns added by :func:`with_checkpoint`."""
    return (
        F.when(~F.col("at_checkpoint"), CHECKPOINT_NOT_FOUND)
        .when(is_wrong_route(), WRONG_ROUTE)
        .otherwise(CORRECT_ROUTE)
    )


def with_checkpoint(scans: DataFrame, checkpoint_map: DataFrame) -> DataFrame:
    """Left join the checkpoint map and add ``at_checkpoint``, which is false for unmatched scans."""
    lookup = broadcast_if_small(checkpoint_map.withColumn("at_checkpoint", F.lit(True)))
    return scans.join(lookup, "checkpoint_id", "left").withColumn(
        "at_checkpoint", F.isnotnull("at_checkpoint")
    )


def correct_scans(
    checkins: DataFrame, roster: DataFrame, checkpoint_map: DataFrame
) -> DataFrame:
    """Return every scan of a registered runner with its status, corrected route, and an audit note if reassigned."""
    scans = parse_scans(
        checkins.select("checkin_id", "runner_id", "checkpoint_id", "scanned_at")
    )
    return with_checkpoint(
        skew_join(scans, roster, ["runner_id"]), checkpoint_map
    ).select(
        "checkin_id",
        "runner_id",
        "bib_number",
        "checkpoint_id",
        "scanned_at",
        scan_status().alias("scan_status"),
        is_wrong_route().alias("was_corrected"),
        corrected_route().alias("corrected_route"),
        wrong_route_note().alias("correction_note"),
    )
