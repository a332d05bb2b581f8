"""Join helpers that broadcast based on measured source size and otherwise salt hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.session import shuffle_partitions, get_size_setting_bytes
from trailflow.storage import estimate_source_bytes

DIMENSION_BYTES = 10 << 20

_SAMPLE_FRACTION = 0.002
_HOT_KEY_ROWS = 50_000
_MAX_SALTED_KEYS = 512
_SALTS_PER_TASK = 4


def is_small(df: DataFrame) -> bool:
    """Return whether the measured size of all sources of ``df`` is at most ``DIMENSION_BYTES``."""
    return estimate_source_bytes(df) <= DIMENSION_BYTES


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint to a dimension table (routes, stages, tags) or a batch's keys if small enough.

    Larger inputs fall back to a shuffle join.
    """
    return F.broadcast(dimension) if is_small(dimension) else dimension


def _within_broadcast_threshold(df: DataFrame) -> bool:
    return estimate_source_bytes(df) <= get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``rows``, which has few rows per key, to a ``lookup`` that grows with the data.

    A side is broadcast if its sources are within the session's broadcast threshold. Spark would not auto-broadcast
    the result of an earlier lookup, because it estimates a join's size as the product of both sides.
    """
    if _within_broadcast_threshold(lookup):
        lookup = F.broadcast(lookup)
    elif _within_broadcast_threshold(rows):
        rows = F.broadcast(rows)
    return rows.join(lookup, list(on))


def prefilter(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows with no match in ``lookup``, but only if a broadcast semi join can do so without a shuffle.

    Intended for rows that are aggregated first, which removes the skew, and joined to ``lookup`` afterwards.
    """
    return (
        rows.join(F.broadcast(lookup), list(on), "left_semi")
        if _within_broadcast_threshold(lookup)
        else rows
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int = _HOT_KEY_ROWS,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that grows with the data.

    The lookup is broadcast if it is within the session's broadcast threshold. Otherwise ``rows`` is sampled to find
    keys with roughly ``hot_rows`` rows or more. These keys are salted in proportion to their row count, and the
    matching lookup rows are replicated for each salt. Sampling affects only partitioning, never the result. It runs
    as a separate job, so ``rows`` should be cheap to scan twice and contain only the required columns.
    Sizes are estimated from the sources, so pass a side with a large fan-out as ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    on = list(on)
    if _within_broadcast_threshold(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    key_hash = F.xxhash64(*on)
    salt_counts = (
        {}
        if _within_broadcast_threshold(rows)
        else _estimate_salt_counts(rows, key_hash, hot_rows)
    )
    if not salt_counts:
        return rows.join(lookup, on, how)

    is_hot = key_hash.isin(list(salt_counts))
    salt_map = F.create_map(
        *(F.lit(value).cast("long") for entry in salt_counts.items() for value in entry)
    )
    # Hashing the row spreads out an input split, and the partition ID spreads out exact duplicates.
    # Unlike a random salt, both are deterministic across task retries.
    hashable_cols = [
        f"`{name}`"
        for name, data_type in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", data_type)
    ]
    salt = F.when(
        is_hot,
        F.pmod(F.xxhash64(*hashable_cols, F.spark_partition_id()), salt_map[key_hash]),
    ).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, salt_map[key_hash] - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(salts))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_salt_counts(
    rows: DataFrame, key_hash: Column, hot_rows: int
) -> dict[int, int]:
    """Map each hot key's hash to its salt count: ``_SALTS_PER_TASK`` per ``hot_rows`` estimated rows, up to a cap."""
    fraction = min(1.0, _SAMPLE_FRACTION * _HOT_KEY_ROWS / hot_rows)
    key_counts = (
        rows.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") >= hot_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    max_tasks = shuffle_partitions(rows.sparkSession)
    return {
        key: math.ceil(_SALTS_PER_TASK * min(max_tasks, n / fraction / hot_rows))
        for key, n in hot_keys.collect()
    }


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
