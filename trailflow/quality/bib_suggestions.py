"""Suggest corrections for sheet bibs that match no registered runner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.times import parse_scan_timestamp
from trailflow.operators.joins import broadcast_if_small, prefilter, skew_join
from trailflow.operators.near_match import find_one_edit_pairs
from trailflow.race.dimensions import checkpoint_places
from trailflow.race.sheets import runners_with_bib, sheet_times
from trailflow.sources.tables import Race
from trailflow.storage import materialize

_MINUTE_MS = 60_000
_SHEET_ROW_KEY = ("sheet", "bib", "tag", "time_text")


def suggest_bibs(race: Race, within_minutes: int = 2) -> DataFrame:
    """For each sheet row with an unknown bib, suggest the runner scanned closest in time whose bib is one edit away.

    The scan must be at the row's place and at most ``within_minutes`` from its time. ``fit_count`` is the number of
    matching runners, so marshals can spot ambiguous suggestions.
    """
    runner_bibs = runners_with_bib(race)
    sheet_rows = (
        sheet_times(race)
        .join(broadcast_if_small(race.tag_places), ["sheet", "tag"])
        .select(
            *_SHEET_ROW_KEY,
            "place_key",
            F.floor(F.unix_millis("scanned_at") / _MINUTE_MS).alias("minute"),
        )
        .distinct()
        .dropna(subset=["bib"])
    )
    unmatched = materialize(
        skew_join(
            sheet_rows, runner_bibs.select("bib").distinct(), ["bib"], "left_anti"
        ),
        "mistyped-rows",
    )
    runner_bibs = runner_bibs.withColumnRenamed("bib", "suggested_bib")
    similar_bibs = materialize(
        find_one_edit_pairs(unmatched, "bib", runner_bibs, "suggested_bib"),
        "similar-bibs",
    )
    candidates = skew_join(
        runner_bibs,
        similar_bibs.select("suggested_bib").distinct(),
        ["suggested_bib"],
        "left_semi",
    )

    nearby_scans = _aggregate_nearby_scans(
        race, materialize(candidates, "suspects"), within_minutes
    )
    return (
        unmatched.join(similar_bibs, "bib")
        .join(nearby_scans, ["suggested_bib", "place_key", "minute"])
        .groupBy(*_SHEET_ROW_KEY)
        .agg(F.min("best").alias("best"), F.sum("fit_count").alias("fit_count"))
        .select(
            *_SHEET_ROW_KEY,
            "best.runner_id",
            "best.suggested_bib",
            "best.gap_ms",
            "fit_count",
        )
    )


def _aggregate_nearby_scans(
    race: Race, runners: DataFrame, within_minutes: int
) -> DataFrame:
    """Per bib, place and ``minute``, count the runners scanned near that time and return the closest as ``best``.

    Sheet times have minute precision, so only the first or last scan in each minute can be the closest match.
    """
    scan_ms = F.unix_millis(parse_scan_timestamp("scanned_at"))
    per_minute = (
        prefilter(race.checkins, runners, ["runner_id"])
        .join(broadcast_if_small(checkpoint_places(race.stages)), "checkpoint_id")
        .withColumn("ms", scan_ms)
        .groupBy(
            "runner_id",
            "place_key",
            F.floor(F.col("ms") / _MINUTE_MS).alias("scan_minute"),
        )
        .agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
        .join(runners, "runner_id")
    )
    nearby_minutes = F.sequence(
        F.col("scan_minute") - within_minutes, F.col("scan_minute") + within_minutes
    )
    gap_ms = F.least(
        *[
            F.abs(F.col(bound) - F.col("minute") * _MINUTE_MS)
            for bound in ("first_ms", "last_ms")
        ]
    )
    return (
        per_minute.withColumn("minute", F.explode(nearby_minutes))
        .groupBy("suggested_bib", "place_key", "minute", "runner_id")
        .agg(F.min(gap_ms).alias("gap_ms"))
        .filter(F.col("gap_ms") <= within_minutes * _MINUTE_MS)
        .groupBy("suggested_bib", "place_key", "minute")
        .agg(
            F.min(F.struct("gap_ms", "runner_id", "suggested_bib")).alias("best"),
            F.count("*").alias("fit_count"),
        )
    )
