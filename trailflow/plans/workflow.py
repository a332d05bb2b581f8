"""Orchestration of the bronze, silver and gold layers across routes, with support for resuming a run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.config import ALL_ROUTES, DEFAULT_EVENT, Event
from trailflow.operators.joins import union_all
from trailflow.plans.bronze import Layout, ingest, raw_files
from trailflow.plans.gold import build_gold, read_gold
from trailflow.plans.lake import BRONZE, GOLD, LAYERS, SILVER, Lake
from trailflow.plans.silver import build_silver, load_bronze
from trailflow.race.sheets import LENIENT, MergeRules
from trailflow.session import run_concurrently
from trailflow.sources.tables import Race, read_tag_places
from trailflow.storage import list_names

Counts = dict[str, dict[str, int]]


@dataclass(frozen=True)
class Workflow:
    """Runs the sources in ``source_folder``, which also contains ``tag_places``, through the layers of a lake.

    Layers exchange data only through storage, so each step can also run as a separate Spark application.
    """

    lake: Lake
    source_folder: str
    layout: Layout = raw_files
    event: Event = DEFAULT_EVENT
    rules: MergeRules = LENIENT
    job_id: str | None = None
    single_file: bool = False
    z_suffix: bool = False
    listed_routes_only: bool = False

    def run_layer(self, layer: str, routes: Sequence[str]) -> Counts:
        """Run one layer for all ``routes`` concurrently, and return its row counts by route.

        Running gold for ``ALL`` also rebuilds gold for every individual route whose silver layer is complete.
        """
        routes = list(dict.fromkeys(route.lower() for route in routes))
        if layer == BRONZE:
            sources = {
                route: self.layout(self.source_folder, self.event.sheets_for(route))
                for route in routes
            }
            return ingest(self.lake, sources, job_id=self.job_id)
        steps = {SILVER: self._silver, GOLD: self._gold}
        if layer not in steps:
            raise ValueError(
                f"unknown step {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        return steps[layer](routes)

    def run(self, routes: Sequence[str], *, resume: bool = False) -> dict[str, Counts]:
        """Run all layers and return their counts. Each starts only after the previous one succeeds for all routes.

        With ``resume``, complete and up-to-date steps are skipped, so an interrupted run continues where it stopped.
        """
        counts = {}
        for layer in LAYERS:
            pending_routes = [
                route
                for route in routes
                if not (resume and self.lake.is_current(layer, route))
            ]
            counts[layer] = self.run_layer(layer, pending_routes)
        return counts

    def landed_race(self, *routes: str) -> Race:
        """Load a ``Race`` from the bronze tables of the given routes, as input for silver or for any audit."""
        return load_bronze(
            self.lake,
            routes,
            read_tag_places(self.lake.spark, self.source_folder),
            self.event,
        )

    def _silver(self, routes: Sequence[str]) -> Counts:
        """Build the silver layer. Routes from the same bronze run have identical scans, so they share one merge."""
        routes_by_run_id = defaultdict(list)
        for route in routes:
            routes_by_run_id[self.lake.require(BRONZE, route).run_id].append(route)
        counts = {}
        for run_routes in routes_by_run_id.values():
            race = self.landed_race(*run_routes)
            counts |= build_silver(
                self.lake,
                race,
                run_routes,
                self.rules,
                listed_routes_only=self.listed_routes_only,
            )
        return counts

    def _gold(self, routes: Sequence[str]) -> Counts:
        def publish_route(route: str) -> dict[str, int]:
            return build_gold(
                self.lake,
                route,
                self.event,
                single_file=self.single_file,
                z_suffix=self.z_suffix,
            )

        if ALL_ROUTES.lower() in routes:
            self.lake.require(SILVER, ALL_ROUTES)
            routes = dict.fromkeys([*routes, *self.lake.sliced_routes(SILVER)])
        return run_concurrently(self.lake.spark, publish_route, routes)


def read_layer_tables(lake: Lake, layer: str, route: str) -> dict[str, DataFrame]:
    """Read all tables for a layer and route, keyed by name. Gold has a single table, ``timelines``."""
    if layer == GOLD:
        return {"timelines": read_gold(lake, route)}
    table_names = list_names(lake.spark, lake.folder(layer, route))
    return run_concurrently(
        lake.spark, lambda table: lake.read(layer, route, table), table_names
    )


def build_inventory(lake: Lake, routes: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``layer``, ``route`` and ``table_name``, counted from the data files."""
    columns = ("layer", "route", "table_name", "row_count")
    return union_all(
        df.agg(F.count("*"))
        .select(F.lit(layer), F.lit(route.lower()), F.lit(table), "*")
        .toDF(*columns)
        for layer in LAYERS
        for route in routes
        for table, df in read_layer_tables(lake, layer, route).items()
    )


def list_ingested_files(lake: Lake, routes: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``ingested_at`` of each source file in bronze, by ``route`` and ``table_name``."""
    ingested_df = union_all(
        df.select(
            F.lit(route.lower()).alias("route"),
            F.lit(table).alias("table_name"),
            "source_file",
            "ingested_at",
        )
        for route in routes
        for table, df in read_layer_tables(lake, BRONZE, route).items()
    )
    return ingested_df.groupBy("route", "table_name", "source_file").agg(
        F.count("*").alias("row_count"), F.max("ingested_at").alias("ingested_at")
    )


def get_rescued_values(lake: Lake, route: str) -> DataFrame:
    """Return a route's bronze values that did not fit the declared schema, with their source record or sheet row."""
    return union_all(
        df.withColumnRenamed("row_no", "record_no").select(
            F.lit(table).alias("table_name"),
            "source_file",
            "record_no",
            F.inline("rescued"),
        )
        for table, df in read_layer_tables(lake, BRONZE, route).items()
    )


def summarise_route_outcomes(lake: Lake, route_args: Sequence[str]) -> DataFrame:
    """Return each route argument's resolved ``route``, output row counts, and a ``warned`` flag if it was unknown."""
    table_by_column = {
        "runner_rows": "runners",
        "checkpoint_rows": "checkpoints",
        "checkin_rows": "checkins",
    }

    def count_route_rows(route_arg: str) -> DataFrame:
        name = lake.require(SILVER, route_arg).route_name
        is_unknown = name is None and route_arg.lower() != ALL_ROUTES.lower()
        df_by_column = {
            column: lake.read(SILVER, route_arg, table)
            for column, table in table_by_column.items()
        }
        df_by_column |= (
            {} if is_unknown else {"timeline_rows": read_gold(lake, route_arg)}
        )
        counts_df = union_all(
            df.agg(F.count("*").alias(column)) for column, df in df_by_column.items()
        )
        labels = {
            "route_argument": F.lit(route_arg),
            "route": F.lit(name).cast("string"),
            "warned": F.lit(is_unknown),
        }
        return counts_df.withColumns(
            labels | ({"timeline_rows": F.lit(None).cast("long")} if is_unknown else {})
        )

    agg_exprs = [
        F.max(column).alias(column) for column in (*table_by_column, "timeline_rows")
    ]
    counts_df = union_all(
        run_concurrently(lake.spark, count_route_rows, route_args).values()
    )
    return counts_df.groupBy("route_argument", "route", "warned").agg(*agg_exprs)
