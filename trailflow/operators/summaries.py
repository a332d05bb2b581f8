"""Common grouped aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.numbers import mean_to_one_decimal, strictly_between
from trailflow.functions.text import normalize_key
from trailflow.functions.times import timestamp_literal
from trailflow.operators.joins import skew_join, union_all


def clean_and_summarise(
    df: DataFrame, key: str, value_col: str, low: int, high: int
) -> DataFrame:
    """Return the ``count`` and ``mean`` of integers strictly between ``low`` and ``high`` per normalized ``key``."""
    return (
        df.filter(strictly_between(F.col(value_col), low, high))
        .groupBy(normalize_key(key).alias(key))
        .agg(F.count("*").alias("count"), mean_to_one_decimal(value_col).alias("mean"))
    )


def count_in_period(
    events: DataFrame,
    key: str,
    id_col: str,
    ts_col: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the ``count`` of distinct events in ``[start, end)`` for each non-null ``key``."""
    in_period = (F.col(ts_col) >= timestamp_literal(start)) & (
        F.col(ts_col) < timestamp_literal(end)
    )
    return (
        events.filter(in_period & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(id_col).alias("count"))
    )


def join_parents_to_children(
    parents: DataFrame, children: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Left join parents to their children on ``key``, setting ``flag_col`` to true for matched rows.

    Spark cannot split a skewed key on the nullable side of an outer join, so matched and unmatched parents are
    computed separately.
    """
    matched = skew_join(children, parents, [key])
    unmatched = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_all(
        [
            matched.withColumn(flag_col, F.lit(True)),
            unmatched.withColumn(flag_col, F.lit(False)),
        ]
    )
