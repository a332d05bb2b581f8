"""Exact ranks, medians and row numbers without sorting a whole group in one task.

Integers are bucketed into ranges of ``2 ** bucket_bits`` consecutive values. One window computes cumulative counts
over a group's buckets and another over a bucket's distinct values, so neither grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.joins import skew_join
from trailflow.session import shuffle_partitions
from trailflow.storage import materialize, get_shared_folder, create_small_dataframe

BUCKET_BITS = 16

# Part file numbers are padded to five digits, so file names sort in numeric order only up to this limit.
_MAX_ORDERED_FILES = 100_000
# monotonically_increasing_id() stores the row's position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark keeps one row per key in each input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_bits: int
) -> DataFrame:
    return df.select(
        *keys, value_col, F.shiftright(value_col, bucket_bits).alias("_bucket")
    ).dropna()


def _compute_bucket_stats(
    bucketed: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each bucket's row count (``_size``) and the number of rows in preceding buckets (``_before``).

    Each row also has the group's row count (``_total``) and minimum value (``_least``).
    """
    group_window = Window.partitionBy(*keys)
    return (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_size"), F.min(value_col).alias("_least"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
                - F.col("_size"),
                "_total": F.sum("_size").over(group_window),
                "_least": F.min("_least").over(group_window),
            }
        )
    )


def _count_rows_below(keys: Sequence[str], value_col: str) -> Column:
    """Count the group's rows with a smaller value. Expects distinct values with ``count`` and ``_before`` columns."""
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return F.col("_before") + F.sum("count").over(bucket_window) - F.col("count")


def build_rank_table(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Return one row per group and distinct value, with its ``rank`` and the group's minimum (``least``).

    As with SQL's ``rank()``, the rank is one plus the number of rows in the group with a smaller value. Rows with a
    null key or value are not ranked. ``df`` is scanned twice.
    """
    bucketed = _assign_buckets(df, keys, value_col, bucket_bits)
    return (
        bucketed.groupBy(*keys, "_bucket", value_col)
        .count()
        .join(_compute_bucket_stats(bucketed, keys, value_col), [*keys, "_bucket"])
        .select(
            *keys,
            value_col,
            (_count_rows_below(keys, value_col) + 1).alias("rank"),
            F.col("_least").alias("least"),
        )
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank from :func:`build_rank_table` as ``output_col``, or null if the row is unranked."""
    ranks = build_rank_table(df, keys, value_col).select(
        *keys, value_col, F.col("rank").alias(output_col)
    )
    return skew_join(df, ranks, [*keys, value_col], "left")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of each group's non-null integers.

    For an even count, the median is the mean of the two middle values. The first pass uses bucket counts to locate
    the median; the second aggregates only the one or two buckets that contain it.
    """
    lower_middle = F.shiftright(F.col("_total") - 1, 1)
    upper_middle = F.shiftright(F.col("_total"), 1)

    def contains_median(offset_col: str, size_col: str) -> Column:
        return (F.col(offset_col) <= upper_middle) & (
            F.col(offset_col) + F.col(size_col) > lower_middle
        )

    bucketed = _assign_buckets(df, keys, value_col, bucket_bits)
    median_buckets = _compute_bucket_stats(bucketed, keys, value_col).filter(
        contains_median("_before", "_size")
    )
    median_buckets = materialize(
        median_buckets.select(*keys, "_bucket", "_before", "_total"), "median-buckets"
    )
    return (
        skew_join(bucketed, median_buckets, [*keys, "_bucket"])
        .groupBy(*median_buckets.columns, value_col)
        .count()
        .withColumn("_below", _count_rows_below(keys, value_col))
        .filter(contains_median("_below", "count"))
        .groupBy(*keys)
        .agg(
            ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
            F.max("_total").alias("value_count"),
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` by ``order_by``, which must have no ties, and prepend a 1-based row number column.

    Rows are range-partitioned and sorted within partitions; only the partition sizes are collected to the driver.
    The output partitions are in order, so the written files are globally sorted when read in file name order.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    sorted_df = (
        df.repartitionByRange(
            min(shuffle_partitions(spark), _MAX_ORDERED_FILES), *order_by
        )
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
        .checkpoint()
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("_part").count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    )
    position = F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    with_offsets = sorted_df.join(
        F.broadcast(create_small_dataframe(spark, offsets, "_part int, _first long")),
        "_part",
    )
    return with_offsets.select(
        (F.col("_first") + position).alias(output_col), *df.columns
    )
