"""Sessionization and interval overlap.

Events are first pre-aggregated into fixed-width time buckets, so the number of rows a task sorts is bounded by the
time range of a key rather than by its event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.functions.times import millis_between
from trailflow.storage import estimate_partition_count

_OVERLAP_CELL_BITS = 18
_SESSION_LANES = 64


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], ts_col: str, max_gap_ms: int
) -> DataFrame:
    """Aggregate events with a non-null timestamp into spans (``first_at``, ``last_at``, ``event_count``).

    Each span lies within one time bucket, so it cannot contain a gap longer than ``max_gap_ms``.
    """
    return (
        events.groupBy(
            *keys, F.floor(F.unix_millis(ts_col) / (max_gap_ms + 1)).alias("_cell")
        )
        .agg(
            F.min(ts_col).alias("first_at"),
            F.max(ts_col).alias("last_at"),
            F.count(ts_col).alias("event_count"),
        )
        .filter(F.col("event_count") > 0)
        .drop("_cell")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_ms: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap_ms`` apart.

    Sessions are derived from the running aggregates at their last span, so a task needs no aggregation hash table
    in addition to its sort buffer.
    """
    time_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "_earliest": F.min("first_at").over(running_window),
        "_reached": F.max("last_at").over(running_window),
        "_counted": F.sum("event_count").over(running_window),
        "_next_at": F.lead("first_at").over(time_window),
    }
    is_session_end = F.isnull("_next_at") | (
        millis_between("_reached", "_next_at") > max_gap_ms
    )
    last_spans = spans.withColumns(window_cols).filter(is_session_end)
    return last_spans.select(
        *keys,
        F.coalesce(F.lag("_next_at").over(time_window), "_earliest").alias("first_at"),
        F.col("_reached").alias("last_at"),
        (F.col("_counted") - F.lag("_counted", default=0).over(time_window)).alias(
            "event_count"
        ),
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], ts_col: str, max_gap_ms: int
) -> DataFrame:
    """Return one row per key and session, starting a new session after any gap longer than ``max_gap_ms``.

    The partition count of both shuffles scales with the source size. Events are salted by input partition into a
    fixed number of groups, so several tasks pre-aggregate a hot key and only its spans are merged in a single task.
    """
    partitions = estimate_partition_count(events)
    salted = events.withColumn(
        "_lane", F.spark_partition_id() % _SESSION_LANES
    ).repartition(partitions, *keys, "_lane")
    spans = aggregate_event_spans(salted, [*keys, "_lane"], ts_col, max_gap_ms)
    return merge_spans(spans.repartition(partitions, *keys), keys, max_gap_ms)


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each key's ``interval_count``, ``peak`` concurrency, and the time it is first reached (``peak_at``).

    Intervals are half-open: ``[start, end)``. Each time bucket computes a local peak relative to its starting
    concurrency. Adding the prefix sum of the preceding buckets then gives the absolute concurrency.
    """
    endpoints = F.array(
        F.struct(F.unix_millis(start_col).alias("_ms"), F.lit(1).alias("_step")),
        F.struct(F.unix_millis(end_col).alias("_ms"), F.lit(-1).alias("_step")),
    )
    deltas = (
        intervals.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "_ms")
        .agg(
            F.sum("_step").alias("_step"),
            F.count_if(F.col("_step") > 0).alias("_opened"),
        )
        .withColumn("_cell", F.shiftright("_ms", _OVERLAP_CELL_BITS))
    )
    earliest_peak = F.max_by(
        F.struct("_level", "_ms"), F.struct("_level", -F.col("_ms"))
    ).alias("_top")
    bucket_peaks = (
        deltas.withColumn(
            "_level",
            F.sum("_step").over(Window.partitionBy(*keys, "_cell").orderBy("_ms")),
        )
        .groupBy(*keys, "_cell")
        .agg(
            earliest_peak,
            F.sum("_step").alias("_step"),
            F.sum("_opened").alias("_opened"),
        )
    )
    bucket_offset = F.sum("_step").over(
        Window.partitionBy(*keys).orderBy("_cell")
    ) - F.col("_step")
    return (
        bucket_peaks.withColumns(
            {"_level": F.col("_top._level") + bucket_offset, "_ms": F.col("_top._ms")}
        )
        .groupBy(*keys)
        .agg(earliest_peak, F.sum("_opened").alias("interval_count"))
        .select(
            *keys,
            "interval_count",
            F.col("_top._level").alias("peak"),
            F.timestamp_millis("_top._ms").alias("peak_at"),
        )
    )
