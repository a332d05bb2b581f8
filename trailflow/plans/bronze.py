"""Bronze layer: ingest every source unmodified, adding source file and ingestion time metadata to each row."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.config import Sheet
from trailflow.functions.times import timestamp_literal
from trailflow.plans.lake import BRONZE, Lake
from trailflow.session import run_concurrently
from trailflow.sources.csv_documents import CSV_OPTIONS
from trailflow.sources.files import read_archived_files, read_binary_files
from trailflow.sources.json_documents import (
    filter_exports_by_table,
    read_json_files,
    json_records,
)
from trailflow.sources.schemas import COLLECTIONS, table_fields, table_schema
from trailflow.sources.tables import table_path
from trailflow.sources.workbooks import parse_workbook_rows
from trailflow.storage import join_path, materialize


@dataclass(frozen=True)
class Source:
    """Input configuration for one bronze table.

    ``format`` is ``json``, ``excel``, ``csv`` or ``parquet`` (case-insensitive). ``path`` is a file, folder or glob.
    If ``archived`` is set, ``path`` is instead a Parquet table with one uploaded JSON file or workbook per row.
    """

    path: str
    format: str
    target_table: str
    sheet_name: str | None = None
    archived: bool = False

    def __post_init__(self) -> None:
        file_format = self.format.lower()
        if file_format not in _READERS:
            raise ValueError(
                f"unknown format {self.format!r}; expected one of {', '.join(_READERS)}"
            )
        if file_format == "excel" and not self.sheet_name:
            raise ValueError(
                f"the workbook source of {self.target_table} needs a sheet name"
            )
        if self.archived and file_format not in ("json", "excel"):
            raise ValueError(
                "only JSON files and workbooks can be read from an archive of uploads"
            )
        table_fields(self.target_table)

    @property
    def files(self) -> Source:
        """Grouping key for sources that are read together. All sheets of the same workbooks share one key."""
        return (
            replace(self, target_table="excel_*", sheet_name="*")
            if self.format.lower() == "excel"
            else self
        )


def _read_json(spark: SparkSession, source: Source) -> DataFrame:
    if source.archived:
        files_df = filter_exports_by_table(
            read_archived_files(spark, source.path, "json_exports"), source.target_table
        )
    else:
        files_df = read_json_files(spark, source.path)
    return json_records(files_df, source.target_table)


def _read_excel(spark: SparkSession, *sheets: Source) -> DataFrame:
    path = sheets[0].path
    files_df = (
        read_archived_files(spark, path, "workbooks")
        if sheets[0].archived
        else read_binary_files(spark, path)
    )
    return parse_workbook_rows(files_df, [source.sheet_name for source in sheets])


def _read_csv(spark: SparkSession, source: Source) -> DataFrame:
    df = (
        spark.read.options(header=True, **CSV_OPTIONS)
        .schema(table_schema(source.target_table))
        .csv(source.path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _read_parquet(spark: SparkSession, source: Source) -> DataFrame:
    df = spark.read.schema(table_schema(source.target_table)).parquet(source.path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


_READERS = {
    "json": _read_json,
    "excel": _read_excel,
    "csv": _read_csv,
    "parquet": _read_parquet,
}


def raw_files(folder: str, sheets: Sequence[Sheet]) -> list[Source]:
    """List sources for a folder of ``.xlsx`` and JSON files (``<collection>*.json`` or ``<collection>/*``)."""
    return [
        *(
            Source(join_path(folder, f"{{{table},{table}*.json}}"), "json", table)
            for table in COLLECTIONS
        ),
        *(
            Source(join_path(folder, "*.xlsx"), "excel", sheet.table, sheet.name)
            for sheet in sheets
        ),
    ]


def archived_uploads(folder: str, sheets: Sequence[Sheet]) -> list[Source]:
    """List sources for a folder containing the ``json_exports`` and ``workbooks`` upload tables."""
    return [
        *(
            Source(table_path(folder, "json_exports"), "json", table, archived=True)
            for table in COLLECTIONS
        ),
        *(
            Source(
                table_path(folder, "workbooks"),
                "excel",
                sheet.table,
                sheet.name,
                archived=True,
            )
            for sheet in sheets
        ),
    ]


def parsed_tables(folder: str, sheets: Sequence[Sheet]) -> list[Source]:
    """List sources for a folder that stores each collection and sheet as ``<table>.parquet``."""
    tables = [*COLLECTIONS, *(sheet.table for sheet in sheets)]
    return [Source(table_path(folder, table), "parquet", table) for table in tables]


Layout = Callable[[str, Sequence[Sheet]], Sequence[Source]]
LAYOUTS: dict[str, Layout] = {
    "files": raw_files,
    "uploads": archived_uploads,
    "tables": parsed_tables,
}


def ingest(
    lake: Lake,
    sources_by_route: Mapping[str, Sequence[Source]],
    *,
    job_id: str | None = None,
) -> dict[str, dict[str, int]]:
    """Overwrite ``bronze/<route>/<table>`` for every source of every route, and return the row counts.

    No cleaning is applied, and data that does not match a raw file's declared schema is kept in ``rescued``. Each
    table gets a single ``ingested_at`` timestamp, plus ``job_id`` if provided. Every file is parsed once: a workbook's
    sheets are read in one pass, and a source shared by several routes is written to the first and copied to the rest.
    """
    routes_by_source = defaultdict(list)
    sources_by_file_group = defaultdict(list)
    schema_by_source = {}
    for route, sources in sources_by_route.items():
        if len({source.target_table for source in sources}) < len(sources):
            raise ValueError(f"two sources of route {route} have the same target table")
        for source in sources:
            routes_by_source[source].append(route)
    for source in routes_by_source:
        sources_by_file_group[source.files].append(source)

    def read_file_group(file_group: Source) -> DataFrame:
        return _READERS[file_group.format.lower()](
            lake.spark, *sources_by_file_group[file_group]
        )

    def write_bronze_table(source: Source, df: DataFrame) -> int:
        if "sheet" in df.columns:
            df = df.filter(F.col("sheet") == source.sheet_name).drop("sheet")
        df = df.withColumn("ingested_at", timestamp_literal(datetime.now(UTC)))
        if job_id is not None:
            df = df.withColumn("job_id", F.lit(job_id))
        schema_by_source[source] = df.schema
        first_route, *other_routes = routes_by_source[source]
        row_count = lake.write(df, BRONZE, first_route, source.target_table)
        lake.copy(BRONZE, first_route, source.target_table, other_routes)
        return row_count

    def write_file_group(file_group: Source) -> dict[Source, int]:
        sources = sources_by_file_group[file_group]
        df = (
            materialize(raw_dfs[file_group], "sheets")
            if len(sources) > 1
            else raw_dfs[file_group]
        )
        return run_concurrently(
            lake.spark, lambda source: write_bronze_table(source, df), sources
        )

    raw_dfs = run_concurrently(lake.spark, read_file_group, sources_by_file_group)
    for route in sources_by_route:
        lake.begin(BRONZE, route)
    counts_by_file_group = run_concurrently(lake.spark, write_file_group, raw_dfs)
    counts_by_route = {
        route: {
            source.target_table: counts_by_file_group[source.files][source]
            for source in sources
        }
        for route, sources in sources_by_route.items()
    }
    # Routes share a run ID only if their same-named tables are copies, so silver can read any one of them.
    can_share_run_id = len({source.target_table for source in routes_by_source}) == len(
        routes_by_source
    )
    run_id = uuid.uuid4().hex if can_share_run_id else None
    for route, table_counts in counts_by_route.items():
        schemas = {
            source.target_table: schema_by_source[source]
            for source in sources_by_route[route]
        }
        lake.finish(BRONZE, route, table_counts, run_id=run_id, schemas=schemas)
    return counts_by_route
