"""Exports of silver check-ins for downstream consumers, either partitioned by route or globally sorted."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from trailflow.operators.ranking import number_rows
from trailflow.race.merge import SILVER_COLUMNS, SILVER_SCHEMA
from trailflow.storage import join_path, list_names, write_and_read_back, write_table

_ROUTE_COLUMN = "corrected_route"
# Empty and null route names map to the same partition directory, so this flag column distinguishes them.
_BLANK_ROUTE_COLUMN = "route_is_blank"


@dataclass(frozen=True)
class CheckinsByRoute:
    """A Parquet table of silver check-ins, partitioned by ``corrected_route``, that supports per-route overwrites."""

    spark: SparkSession
    path: str

    def replace_all(self, checkins_df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(_to_storage_schema(checkins_df), "static").parquet(self.path)

    def replace_route(self, checkins_df: DataFrame, route: str) -> None:
        """Overwrite one route's partition with its rows from ``checkins_df``, leaving other partitions untouched."""
        route_df = _to_storage_schema(checkins_df).filter(F.col(_ROUTE_COLUMN) == route)
        observation = Observation()
        self._writer(
            route_df.observe(observation, F.count("*").alias("rows")), "dynamic"
        ).parquet(self.path)
        if observation.get["rows"] == 0:
            self._empty_partition(route_df, route)

    def read(self) -> DataFrame:
        """Read the whole table."""
        df = self.spark.read.schema(
            f"{SILVER_SCHEMA}, {_BLANK_ROUTE_COLUMN} boolean"
        ).parquet(self.path)
        return df.withColumn(
            _ROUTE_COLUMN,
            F.when(F.col(_BLANK_ROUTE_COLUMN), "").otherwise(F.col(_ROUTE_COLUMN)),
        ).select(*SILVER_COLUMNS)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(_ROUTE_COLUMN)
        )

    def _empty_partition(self, df: DataFrame, route: str) -> None:
        """Truncate a route's partition. Dynamic overwrite skips partitions with no new rows, leaving stale data."""
        for partition_dir in list_names(self.spark, self.path):
            if unquote(partition_dir) == f"{_ROUTE_COLUMN}={route}":
                write_table(
                    df.drop(_ROUTE_COLUMN).limit(0), join_path(self.path, partition_dir)
                )


def _to_storage_schema(checkins_df: DataFrame) -> DataFrame:
    return checkins_df.select(
        *SILVER_COLUMNS, (F.col(_ROUTE_COLUMN) == "").alias(_BLANK_ROUTE_COLUMN)
    )


def export_sorted(checkins_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the check-ins as Parquet, globally sorted by bib (as a string) and then course order.

    Reading the files in name order preserves the sort order. ``row_no`` is a 1-based row number across all files.
    Returns the written rows.
    """
    sort_columns = ("bib_number", "sequence_order", "runner_id", "checkpoint_id")
    return write_and_read_back(
        number_rows(checkins_df.select(*SILVER_COLUMNS), sort_columns, "row_no"), path
    )
