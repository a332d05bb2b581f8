"""Exact inversion (overtake) counts between entry and exit order, without enumerating pairs.

A row passes another in its group if it enters strictly later and exits strictly earlier. A group too large for one
task is range-partitioned into equal-sized strips, once by entry order and once by exit order. Any two rows then
share an entry strip, share only an exit strip, or lie in grid cells that differ on both axes. The first two cases
are counted within the strips; the third is solved recursively on the much smaller set of grid cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.storage import materialize, materialize_and_count

STRIP_ROWS = 200_000

_COUNTS = ("passed", "passed_by")


def count_inversions(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    entry_col: str,
    exit_col: str,
    *,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Add ``passed`` and ``passed_by``: how many rows of its group a row passed, and how many passed it.

    ``entry_col`` and ``exit_col`` must be non-null integer columns, and ``id_col`` must be unique within a group.
    """
    weighted = df.withColumn("_weight", F.lit(1).cast("long"))
    return _count_inversions_by_strip(
        weighted, list(keys), [id_col], entry_col, exit_col, strip_rows
    ).drop("_weight")


def _count_inversions_by_strip(
    points: DataFrame,
    keys: list[str],
    id_cols: list[str],
    entry_col: str,
    exit_col: str,
    strip_rows: int,
) -> DataFrame:
    points, total = materialize_and_count(points, "passes")
    max_group_size = (
        total
        if total <= strip_rows
        else points.groupBy(*keys).count().agg(F.max("count")).first()[0]
    )
    points = points.withColumns({name: F.lit(0).cast("long") for name in _COUNTS})
    if max_group_size <= strip_rows:
        return _add_group_inversions(points, keys, entry_col, exit_col)

    # Strips of at least 4 * sqrt(group size) rows keep the number of grid cells well below the group's row count.
    num_strips = max(
        2, math.ceil(total / max(strip_rows, 4 * math.isqrt(max_group_size)))
    )
    # Both orderings break ties consistently, so rows tied on entry or exit are never counted as inversions.
    partitioned = materialize(
        points.repartitionByRange(num_strips, *keys, entry_col, exit_col, *id_cols)
        .withColumn("_in_strip", F.spark_partition_id())
        .repartitionByRange(num_strips, *keys, exit_col, entry_col, *id_cols)
        .withColumn("_out_strip", F.spark_partition_id()),
        "pass-strips",
    )
    cells = partitioned.groupBy(
        *keys, F.col("_in_strip").alias("_x"), F.col("_out_strip").alias("_y")
    )
    cell_counts = _count_inversions_by_strip(
        cells.agg(F.sum("_weight").alias("_weight")), keys, [], "_x", "_y", strip_rows
    ).select(
        *keys, F.col("_x").alias("_in_strip"), F.col("_y").alias("_out_strip"), *_COUNTS
    )
    counts = partitioned.drop(*_COUNTS).join(
        materialize(cell_counts, "pass-cells"), [*keys, "_in_strip", "_out_strip"]
    )
    counts = _add_group_inversions(counts, [*keys, "_in_strip"], entry_col, exit_col)
    return _add_group_inversions(
        counts, [*keys, "_out_strip"], "_in_strip", exit_col
    ).select(*points.columns)


def _add_group_inversions(
    points: DataFrame, group_cols: list[str], entry_col: str, exit_col: str
) -> DataFrame:
    def add_inversion_counts(strip: pa.Table) -> pa.Table:
        inversions = count_weighted_inversions(
            *(strip[name].to_numpy() for name in (entry_col, exit_col, "_weight"))
        )
        for name, counts in zip(_COUNTS, inversions):
            strip = strip.set_column(
                strip.column_names.index(name),
                name,
                pa.array(strip[name].to_numpy() + counts),
            )
        return strip

    return points.groupBy(*group_cols).applyInArrow(
        add_inversion_counts, points.schema.toNullable()
    )


def count_weighted_inversions(
    entries: np.ndarray, exits: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each point in a strip, the total weight of the points it passed and of those that passed it.

    Runs an MSD radix sort from entry order into exit order, one bit of the exit position at a time. At each bit,
    a point whose bit is unset passes exactly the preceding points in its block whose bit is set.
    """
    size = len(weights)
    by_entry = np.lexsort((exits, entries))
    by_exit = np.lexsort((entries, exits))
    exit_position = np.empty(size, np.int64)
    exit_position[by_exit] = np.arange(size)

    passed = np.zeros(size, np.int64)
    order = by_entry
    for bit in reversed(range(max(size - 1, 0).bit_length())):
        prefix = exit_position[order] >> bit
        exits_later = prefix & 1
        cumulative_weight = np.concatenate(
            ([0], np.cumsum(weights[order] * exits_later))
        )
        block_start = (prefix >> 1) << (bit + 1)
        passed[order] += (cumulative_weight[:-1] - cumulative_weight[block_start]) * (
            1 - exits_later
        )
        order = order[np.argsort(prefix, kind="stable")]

    # passed_by - passed equals the change, from entry to exit, in the total weight ahead of a point.
    passed_by = passed.copy()
    passed_by[by_exit] += np.cumsum(weights[by_exit])
    passed_by[by_entry] -= np.cumsum(weights[by_entry])
    return passed, passed_by
