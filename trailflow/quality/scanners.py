"""Scanner health checks: repeated reads, upload lag and clock skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import to_millis, millis_between
from trailflow.operators.intervals import sessionize
from trailflow.operators.joins import (
    broadcast_if_small,
    prefilter,
    skew_join,
    union_all,
)
from trailflow.operators.ranking import exact_median, first_per_key
from trailflow.race.merge import CHECKIN_KEY, merge_candidates, sheet_candidates
from trailflow.race.scans import deduplicate_scans, earliest_checkpoint_scans
from trailflow.race.sheets import tag_checkpoint_mapping
from trailflow.sources.tables import Race
from trailflow.storage import materialize

CLOCK_TOLERANCE = timedelta(seconds=90)

_MICROSECOND_BUCKET_BITS = 22


def find_scan_bursts(
    checkins: DataFrame, max_gap: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Sessionize each runner's scans at a stage into bursts, with at most ``max_gap`` between consecutive scans."""
    scans = deduplicate_scans(
        checkins.dropna(subset=CHECKIN_KEY), *CHECKIN_KEY, "scanned_at"
    )
    return sessionize(
        scans, CHECKIN_KEY, "scanned_at", to_millis(max_gap)
    ).withColumnRenamed("event_count", "scan_count")


def compute_upload_lag(
    checkins: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute scan counts, invalid timestamp counts and upload lag statistics per device."""
    scans = deduplicate_scans(
        checkins.filter(F.isnotnull("device_id")),
        "device_id",
        "scanned_at",
        "created_at",
    )
    lag = F.unix_micros("created_at") - F.unix_micros("scanned_at")
    lags = materialize(scans.select("device_id", lag.alias("lag_us")), "upload-lags")
    totals = lags.groupBy("device_id").agg(
        F.count("*").alias("scan_count"),
        F.count_if(F.isnull("lag_us")).alias("invalid_count"),
        (F.max("lag_us") / 1000).alias("max_lag_ms"),
        F.count_if(F.col("lag_us") > 1000 * to_millis(late_threshold)).alias(
            "late_count"
        ),
        F.count_if(F.col("lag_us") < 0).alias("future_count"),
    )
    medians = exact_median(
        lags, ["device_id"], "lag_us", bucket_bits=_MICROSECOND_BUCKET_BITS
    )
    return totals.join(medians, "device_id", "left").select(
        "device_id",
        "scan_count",
        "invalid_count",
        (F.col("median") / 1000).alias("median_lag_ms"),
        "max_lag_ms",
        "late_count",
        "future_count",
    )


def _compare_scans_to_sheets(race: Race) -> DataFrame:
    """Where a sheet time supersedes valid scans, return the earliest scan's device and its offset, ``ahead_ms``."""
    sheet_times = merge_candidates(sheet_candidates(race), race).select(
        *CHECKIN_KEY, F.col("scanned_at").alias("sheet_at")
    )
    sheet_times = materialize(sheet_times, "sheet-times")
    mapped_scans = race.checkins.join(
        broadcast_if_small(tag_checkpoint_mapping(race)), "checkpoint_id", "left_semi"
    )
    pairs = earliest_checkpoint_scans(
        prefilter(mapped_scans, sheet_times, CHECKIN_KEY)
    ).join(sheet_times, list(CHECKIN_KEY))
    offset_ms = millis_between("sheet_at", "scanned_at")
    return materialize(
        pairs.select("checkpoint_id", "device_id", offset_ms.alias("ahead_ms")),
        "sheet-gaps",
    )


def compute_sheet_scanner_gaps(
    race: Race, dispute_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarize the gaps (sheet time minus superseded scanner time) per checkpoint."""
    gaps = _compare_scans_to_sheets(race).select(
        "checkpoint_id", (-F.col("ahead_ms")).alias("gap_ms")
    )
    gap_stats = gaps.groupBy("checkpoint_id").agg(
        F.max(F.abs("gap_ms")).alias("max_abs_gap_ms"),
        F.count_if(F.abs("gap_ms") > to_millis(dispute_threshold)).alias(
            "disputed_count"
        ),
    )
    medians = exact_median(gaps, ["checkpoint_id"], "gap_ms").select(
        "checkpoint_id",
        F.col("value_count").alias("pair_count"),
        F.col("median").alias("median_gap_ms"),
    )
    return medians.join(gap_stats, "checkpoint_id")


def estimate_clock_offsets(
    race: Race, min_observations: int = 5, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Estimate each scanner's clock offset as the median of scan time minus sheet time for the same passages."""
    return (
        exact_median(_compare_scans_to_sheets(race), ["device_id"], "ahead_ms")
        .filter(F.col("value_count") >= min_observations)
        .select(
            "device_id",
            F.col("value_count").alias("observation_count"),
            F.col("median").alias("offset_ms"),
            (F.abs("median") > to_millis(tolerance)).alias("needs_reset"),
        )
    )


def correct_clock_skew(
    race: Race,
    tolerance: timedelta = CLOCK_TOLERANCE,
    max_upload_lag: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return valid scans from scanners with clock skew, with ``adjusted_at`` set to the scan time minus ``offset_ms``.

    ``evidence`` is ``sheets`` if the scanner's median offset from the sheet times exceeds ``tolerance``. Otherwise it
    is ``server`` if the median scan is more than ``tolerance`` after its upload or more than ``max_upload_lag`` before
    it. A moderately slow clock is indistinguishable from upload lag, so only the sheets can reveal it.

    Marshals truncate seconds and uploads have some latency, so offsets are measured against a baseline: the median
    offset of the scanners within tolerance.
    """
    scans = deduplicate_scans(
        race.checkins, *CHECKIN_KEY, "device_id", "scanned_at", "created_at"
    )
    scans = materialize(
        scans.dropna(subset=["device_id", "scanned_at"]), "device-scans"
    )
    server_offsets = scans.select(
        "device_id", millis_between("created_at", "scanned_at").alias("lead_ms")
    )
    raw_offset = F.col("lead_ms")
    tolerance_ms = to_millis(tolerance)

    def detect_skew(evidence: str, offsets: DataFrame, is_skewed: Column) -> DataFrame:
        offsets = materialize(offsets.toDF("device_id", "lead_ms"), "clock-leads")
        baseline_ms = (
            offsets.filter(F.abs(raw_offset) <= tolerance_ms)
            .agg(F.median(raw_offset))
            .first()[0]
            or 0.0
        )
        skewed = offsets.filter(is_skewed).withColumns(
            {"offset_ms": raw_offset - baseline_ms, "evidence": F.lit(evidence)}
        )
        return skewed.drop("lead_ms")

    sheet_skew = detect_skew(
        "sheets",
        estimate_clock_offsets(race).select("device_id", "offset_ms"),
        F.abs(raw_offset) > tolerance_ms,
    )
    medians = exact_median(server_offsets, ["device_id"], "lead_ms").select(
        "device_id", "median"
    )
    server_skew = detect_skew(
        "server",
        medians,
        (raw_offset > tolerance_ms) | (raw_offset < -to_millis(max_upload_lag)),
    )
    skewed_clocks = first_per_key(
        union_all([sheet_skew, server_skew]),
        ["device_id"],
        [F.col("evidence") != "sheets"],
    )
    adjusted_at = F.timestamp_micros(
        F.unix_micros("scanned_at") - (F.col("offset_ms") * 1000).cast("long")
    )
    return skew_join(scans, skewed_clocks, ["device_id"]).select(
        "checkin_id",
        *CHECKIN_KEY,
        "device_id",
        "scanned_at",
        "offset_ms",
        adjusted_at.alias("adjusted_at"),
        "evidence",
    )
