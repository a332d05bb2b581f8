"""Build nested timelines in local time for the results site.

Timelines are built from merged check-ins, so they have one entry per runner and checkpoint regardless of repeated
scans. Partial aggregation does not shrink collected lists, so the narrow rows are shuffled first and then formatted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.times import format_local_iso

ENTRIES_TYPE = "array<struct<checkpointId: string, checkpointAt: string>>"
TIMELINE_SCHEMA = f"route string, bib string, checkpoints {ENTRIES_TYPE}"
# The bib comes first because Spark's prefix sort is only fast when the leading key has high cardinality.
TIMELINE_KEY = ("bib", "route")

_ENTRY_ORDER = ("sequence_order", "scanned_at")
# Entry fields mapped to their source columns. The ID comes first, so it acts as the sort tiebreaker.
_BIB_ENTRY = {"checkpointId": "checkpoint_id", "checkpointAt": "local_time"}
_RUNNER_ENTRY = {
    "checkpointId": "checkpoint_id",
    "route": "corrected_route",
    "checkpointAt": "local_time",
}


def _ordered_entries(fields: Mapping[str, str]) -> Column:
    """Aggregate rows with a non-null ``local_time`` into a sorted array of entries.

    Sorting within each array avoids a global sort and does not depend on input row order.
    """
    entry = F.struct(*[F.col(column).alias(name) for name, column in fields.items()])
    sortable_entry = F.when(
        F.isnotnull("local_time"), F.struct(*_ENTRY_ORDER, entry.alias("entry"))
    )
    return F.sort_array(F.collect_list(sortable_entry))["entry"].alias("checkpoints")


def _repartition_by_timeline(
    checkins: DataFrame, keys: Sequence[str] = TIMELINE_KEY
) -> DataFrame:
    timed_checkins = checkins.filter(F.isnotnull("scanned_at")).drop("route")
    return timed_checkins.withColumnsRenamed(
        {"corrected_route": "route", "bib_number": "bib"}
    ).repartition(*keys)


def bib_timelines(
    checkins: DataFrame,
    zone: str,
    *,
    z_suffix: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Build one timeline per ``bib`` and ``route`` with a timed silver check-in, combining runners who share a bib.

    Runners without a bib are unrelated, so each gets a separate timeline keyed by ``runner_id``.
    Entries are sorted by course order, time and ID, with nulls first, so start and finish scans come first.
    ``also`` lists additional aggregate expressions to compute over each timeline's check-ins.
    """
    keys = (*TIMELINE_KEY, "runner_id")
    return (
        _repartition_by_timeline(
            checkins.withColumn(
                "runner_id", F.when(F.isnull("bib_number"), F.col("runner_id"))
            ),
            keys,
        )
        .withColumn(
            "local_time", format_local_iso("scanned_at", zone, z_suffix=z_suffix)
        )
        .groupBy(*keys)
        .agg(_ordered_entries(_BIB_ENTRY), *also)
    )


def runner_timelines(checkins: DataFrame, zone: str) -> DataFrame:
    """Build one timeline per runner across all routes. It is empty if the runner has no timed check-in or no bib."""
    return (
        checkins.withColumn(
            "local_time",
            F.when(F.isnotnull("bib_number"), format_local_iso("scanned_at", zone)),
        )
        .groupBy("runner_id", F.col("bib_number").alias("bib"), "route")
        .agg(_ordered_entries(_RUNNER_ENTRY))
    )


def changed_timelines(checkins: DataFrame, zone: str) -> DataFrame:
    """Return the bib timelines that differ between the ``previous_at`` and ``scanned_at`` snapshots.

    Entries are compared as multisets at the published precision of one second. A changed time counts once in
    ``entries_added`` and once in ``entries_removed``, unless the opposite change for another runner with the same
    bib cancels it out. ``change_kind`` is ``new`` or ``changed``.
    """
    is_changed = ~F.equal_null(
        F.unix_seconds("previous_at"), F.unix_seconds("scanned_at")
    )
    current_entry = F.struct("scanned_at", is_changed.cast("int").alias("gain"))
    retraction = F.struct(
        F.when(is_changed, F.col("previous_at")).alias("scanned_at"),
        F.lit(-1).alias("gain"),
    )
    entry_window = Window.partitionBy(
        *TIMELINE_KEY, "checkpoint_id", F.unix_seconds("scanned_at")
    )
    retractions_first_window = entry_window.orderBy("gain").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _repartition_by_timeline(checkins)
        .select(
            *TIMELINE_KEY,
            "checkpoint_id",
            "sequence_order",
            F.inline(F.array(current_entry, retraction)),
        )
        .filter(F.isnotnull("scanned_at"))
        .withColumn("added", F.sum("gain").over(retractions_first_window) > 0)
        .withColumn(
            "local_time",
            F.when(F.col("gain") >= 0, format_local_iso("scanned_at", zone)),
        )
        .groupBy(*TIMELINE_KEY)
        .agg(
            F.when(F.min("gain") > 0, "new").otherwise("changed").alias("change_kind"),
            F.count_if("added").alias("entries_added"),
            (F.count_if("added") - F.sum("gain")).alias("entries_removed"),
            _ordered_entries(_BIB_ENTRY),
        )
        .filter(F.col("entries_added") + F.col("entries_removed") > 0)
        .select(
            "route",
            "bib",
            "change_kind",
            "entries_added",
            "entries_removed",
            "checkpoints",
        )
    )
