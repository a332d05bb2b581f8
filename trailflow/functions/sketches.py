"""Mergeable fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGISTER_BITS = 14


def hll_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch with a standard error below 1%.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )
