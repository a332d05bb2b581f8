"""Priority-based merging of timestamps from multiple sources."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preaggregate_candidates(
    candidates: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Pre-aggregate each Arrow batch to one row per key and priority, preserving the :func:`merge_by_priority` result.

    This reduces hot keys map-side, so the caller is free to repartition by a subset of the keys. Spark's own partial
    aggregation is always followed by a shuffle on all grouping keys.
    """
    group_cols = [*keys, "priority"]
    candidates = candidates.select(*group_cols, ts_col, F.col("copies").cast("long"))

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                group_cols, use_threads=False
            )
            aggregated = grouped.aggregate([(ts_col, "min"), ("copies", "sum")])
            aggregated = aggregated.select([*group_cols, f"{ts_col}_min", "copies_sum"])
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    return candidates.mapInArrow(aggregate_batches, candidates.schema.toNullable())


def merge_by_priority(
    candidates: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    priorities: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Keep one candidate per key, choosing the highest priority and then the earliest timestamp (nulls last).

    ``candidates`` must have the keys, ``ts_col``, ``priority`` and ``copies`` (the number of input rows a candidate
    represents). ``priorities`` maps source names to priorities. The result has the selected candidate's ``ts_col``
    and ``time_source``, plus each source's earliest timestamp (``<source>_at``) and count (``<source>_candidates``).
    ``extra_aggs`` are additional aggregates to compute per key.

    The merge is a fixed-width aggregation, so it reduces hot keys before the shuffle, needs no sort, and supports
    both batch and streaming DataFrames.
    """
    source_filters = {
        source: F.col("priority") == priority for source, priority in priorities.items()
    }
    per_source = candidates.groupBy(*keys).agg(
        F.max("priority").alias("priority"),
        *[
            F.min(F.when(matches, F.col(ts_col))).alias(f"{source}_at")
            for source, matches in source_filters.items()
        ],
        *[
            F.sum(F.when(matches, F.col("copies")).otherwise(0)).alias(
                f"{source}_candidates"
            )
            for source, matches in source_filters.items()
        ],
        *extra_aggs,
    )
    return per_source.withColumns(
        {
            "time_source": F.coalesce(
                *[F.when(matches, source) for source, matches in source_filters.items()]
            ),
            ts_col: F.coalesce(
                *[
                    F.when(matches, F.col(f"{source}_at"))
                    for source, matches in source_filters.items()
                ]
            ),
        }
    )
