"""Readers for the parsed input tables of a race."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from trailflow.config import DEFAULT_EVENT, Event, Sheet
from trailflow.operators.lookups import prune_by_keys
from trailflow.sources.csv_documents import CSV_OPTIONS
from trailflow.sources.files import read_archived_files
from trailflow.sources.schemas import table_schema
from trailflow.storage import exists, join_path


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``folder``."""
    return join_path(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(table_schema(table)).parquet(table_path(folder, table))


def read_uploads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which holds one uploaded file per row, for parsing."""
    return read_archived_files(spark, table_path(folder, table), table)


def read_tag_places(spark: SparkSession, folder: str) -> DataFrame:
    """The meaning of the sheets' tags. Organisers keep it by hand, so ``tag_places.csv`` may stand in for Parquet."""
    csv_path = join_path(folder, "tag_places.csv")
    if exists(spark, csv_path):
        return (
            spark.read.options(header=True, **CSV_OPTIONS)
            .schema(table_schema("tag_places"))
            .csv(csv_path)
        )
    return read_table(spark, folder, "tag_places")


@dataclass(frozen=True)
class Race:
    """The input tables of a race, and its available manually maintained sheets.

    Tables are loaded lazily on first access, so a job requires only the tables it reads.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    sheets: tuple[Sheet, ...]
    event: Event = DEFAULT_EVENT

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, event: Event = DEFAULT_EVENT
    ) -> Race:
        """Create a race from tables stored as ``<folder>/<table>.parquet``."""
        sheets = tuple(
            sheet
            for sheet in event.sheets
            if exists(spark, table_path(folder, sheet.table))
        )
        return cls(spark, cache(partial(read_table, spark, folder)), sheets, event)

    @classmethod
    def from_frames(
        cls, tables: Mapping[str, DataFrame], event: Event = DEFAULT_EVENT
    ) -> Race:
        """Create a race from DataFrames keyed by table name."""
        sheets = tuple(sheet for sheet in event.sheets if sheet.table in tables)
        return cls(
            next(iter(tables.values())).sparkSession, tables.__getitem__, sheets, event
        )

    def with_tables(self, **tables: DataFrame) -> Race:
        """Return a copy with the given tables overridden, for example by a batch of scans or a stream."""
        return replace(
            self,
            table=lambda name: tables[name] if name in tables else self.table(name),
        )

    def for_runners(self, keys_df: DataFrame) -> Race:
        """Return a copy that prunes the roster scan to the runner IDs in ``keys_df``, as far as its layout allows."""
        return self.with_tables(
            runners=prune_by_keys(self.runners, keys_df, "runner_id")
        )

    def with_sheets(self, sheets: Iterable[Sheet]) -> Race:
        """Return a copy restricted to ``sheets``, ignoring any that are unavailable."""
        return replace(
            self, sheets=tuple(sheet for sheet in sheets if sheet in self.sheets)
        )

    @property
    def runners(self) -> DataFrame:
        """Registrations, one per ``runner_id``."""
        return self.table("runners")

    @property
    def routes(self) -> DataFrame:
        """Routes and their distances, one per ``route_id``."""
        return self.table("routes")

    @property
    def stages(self) -> DataFrame:
        """The timing points of all routes, one per ``stage_id``."""
        return self.table("stages")

    @property
    def checkins(self) -> DataFrame:
        """Scanner reads. Rows with the same ``checkin_id`` are duplicates."""
        return self.table("checkins")

    @property
    def tag_places(self) -> DataFrame:
        """Lookup table mapping each sheet and tag to a place."""
        return self.table("tag_places")
