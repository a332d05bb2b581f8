"""Data quality checks and profiling for the bronze tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.functions.sketches import hll_sketch
from trailflow.operators.joins import union_all
from trailflow.sources.tables import Race

# (table, column, target table, target key)
_FOREIGN_KEYS = (
    ("checkins", "runner_id", "runners", "runner_id"),
    ("checkins", "checkpoint_id", "stages", "stage_id"),
    ("runners", "route_id", "routes", "route_id"),
    ("stages", "route_id", "routes", "route_id"),
)


def find_orphaned_foreign_keys(race: Race) -> DataFrame:
    """Find foreign key values, including null, that have no match in the target table, with their row counts."""

    def find_orphans(
        table: str, column: str, target_table: str, target_key: str
    ) -> DataFrame:
        counts = (
            race.table(table)
            .groupBy(F.col(column).alias("missing_value"))
            .agg(F.count("*").alias("row_count"))
        )
        orphans = counts.join(
            race.table(target_table),
            F.col("missing_value") == F.col(target_key),
            "left_anti",
        )
        return orphans.select(F.lit(f"{table}.{column}").alias("reference_name"), "*")

    return union_all(find_orphans(*foreign_key) for foreign_key in _FOREIGN_KEYS)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and approximate distinct counts and max length per string column, in one pass per table."""

    def profile_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.trim(name) == "").alias("blank_count"),
            F.max(F.length(name)).cast("long").alias("max_length"),
            F.hll_sketch_estimate(hll_sketch(name)).alias("approx_distinct"),
        )

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        profiles = F.array(
            *[profile_column(name) for name, dtype in df.dtypes if dtype == "string"]
        )
        return df.agg(profiles.alias("profiles")).select(
            F.lit(table).alias("table_name"), F.inline("profiles")
        )

    return union_all(profile_table(table, df) for table, df in tables.items())


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values that occur in at least a ``support`` fraction of rows, with estimated counts.

    A single pass builds one frequent-items sketch per column, with an error of a few percent of ``support``. The
    reporting threshold is ``0.75 * support``, so no value reaching ``support`` is missed and none below half of it
    is returned.
    """

    def get_top_values(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k",
            F.col(name),
            F.lit(math.ceil(2 / support)),
            F.lit(math.ceil(100 / support)),
        )
        return F.transform(
            top_k,
            lambda entry: F.struct(
                F.lit(name).alias("key_column"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("approx_rows"),
            ),
        )

    return (
        df.agg(
            F.count("*").alias("total"),
            F.concat(*map(get_top_values, columns)).alias("top"),
        )
        .select("total", F.inline("top"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= 0.75 * support * F.col("total"))
        )
        .drop("total")
    )
