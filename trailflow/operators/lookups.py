"""Tables clustered by key, so that the cost of a point lookup is roughly independent of table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailflow.storage import materialize, estimate_source_bytes, write_table

MAX_PUSHDOWN_KEYS = 1024

# Parquet skips row groups and pages using min/max statistics. Keeping them small reduces read amplification.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 1024,
    "parquet.dictionary.page.size": 16 << 10,
}
# Spark pushes a longer IN list down to Parquet only as a range filter.
_KEYS_PER_IN_LIST = 10
_MIN_PUSHDOWN_BYTES = 256 << 10
# Enough rows to detect that a batch has too many keys to push down, unless the keys are heavily duplicated.
_KEY_PROBE_ROWS = 4 * MAX_PUSHDOWN_KEYS


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a Parquet table, sorted so that each file, row group and page covers one range of ``key``."""
    write_table(df.sort(key), path, **_DATA_SKIPPING_OPTIONS)


def materialize_batch(df: DataFrame, purpose: str, key: str) -> tuple[DataFrame, bool]:
    """:func:`materialize` a batch and report whether it may have few enough keys for :func:`prune_by_keys`.

    Key cardinality is estimated during the write, with a wide margin, so ruling out a large batch needs no extra scan.
    """
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.approx_count_distinct(key).alias("keys")), purpose
    )
    return materialized, observation.get["keys"] <= 2 * MAX_PUSHDOWN_KEYS


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` ahead of a join, returning a superset of the rows whose ``key`` occurs in ``keys_df``.

    Up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down to the file scan. Larger key sets are left to the join.
    """
    if estimate_source_bytes(df) <= _MIN_PUSHDOWN_BYTES:
        return df
    values = _collect_keys(keys_df, key)
    if len(values) > MAX_PUSHDOWN_KEYS:
        return df
    predicate = _build_key_predicate(
        F.col(key), sorted(value for value in values if value is not None)
    )
    return df.filter(predicate | F.isnull(key) if None in values else predicate)


def _collect_keys(keys_df: DataFrame, key: str) -> list[object]:
    """Collect up to ``MAX_PUSHDOWN_KEYS + 1`` distinct keys, avoiding a full scan if the first rows are conclusive."""
    counts = (
        keys_df.select(key)
        .limit(_KEY_PROBE_ROWS)
        .groupBy(key)
        .count()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    )
    if (
        len(counts) > MAX_PUSHDOWN_KEYS
        or sum(count for _, count in counts) < _KEY_PROBE_ROWS
    ):
        return [value for value, _ in counts]
    return [
        value
        for (value,) in keys_df.select(key)
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]


def _build_key_predicate(key: Column, values: Sequence[object]) -> Column:
    """Build a binary search predicate over sorted values that needs few comparisons per row and pushes down fully."""
    if len(values) <= _KEYS_PER_IN_LIST:
        return key.isin(list(values))
    mid = len(values) // 2
    lower = _build_key_predicate(key, values[:mid])
    upper = _build_key_predicate(key, values[mid:])
    return ((key < values[mid]) & lower) | ((key >= values[mid]) & upper)
