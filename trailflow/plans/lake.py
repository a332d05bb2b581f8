"""Directory layout of the bronze, silver and gold layers, and the markers that track step completion."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailflow.storage import (
    COMPACT_PARQUET,
    SUCCESS_MARKER,
    copy_table_files,
    exists,
    join_path,
    list_names,
    read_text,
    write_and_count,
    write_text,
)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)

_UPSTREAM_LAYER = {SILVER: BRONZE, GOLD: SILVER}
_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][^/\\:*?\[\]{}]*")

log = logging.getLogger(__name__)


class MissingLayerError(RuntimeError):
    """Raised when a step's input layer is missing or incomplete."""


@dataclass(frozen=True)
class CompletionMarker:
    """Metadata for a completed step, including its row counts and the upstream run it read.

    ``route_name`` is the route the output is filtered to, if any. ``schemas`` stores the schemas of the step's
    Parquet tables, which avoids a Spark schema inference job on every read.
    """

    run_id: str
    input_run_id: str | None
    counts: dict[str, int]
    route_name: str | None = None
    schemas: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class Lake:
    """A data lake at ``<base>/<layer>/<route>/<table>`` on any Hadoop file system, with lowercase route directories.

    A step writes several tables, which a file system cannot replace atomically. Each step therefore invalidates its
    completion marker under ``<base>/_receipts`` before its first write and rewrites it after its last, so partial
    output is never read.
    """

    spark: SparkSession
    base: str

    def folder(self, layer: str, route: str, *table: str) -> str:
        """Return the path for a layer and route, or for one of its tables."""
        return join_path(self.base, layer, _validate_folder_name(route), *table)

    def write(self, df: DataFrame, layer: str, route: str, table: str) -> int:
        """Overwrite a Parquet table and return its row count."""
        return write_and_count(df, self.folder(layer, route, table), **COMPACT_PARQUET)

    def copy(
        self, layer: str, route: str, table: str, target_routes: Sequence[str]
    ) -> None:
        """Copy a table from ``route`` to ``target_routes``, overwriting any existing data.

        Copies the files directly where possible, and otherwise rewrites the table through Spark.
        """
        target_paths = [
            self.folder(layer, target_route, table) for target_route in target_routes
        ]
        if target_paths and not copy_table_files(
            self.spark, self.folder(layer, route, table), target_paths
        ):
            df = self.read(layer, route, table)
            for target_route in target_routes:
                self.write(df, layer, target_route, table)

    def read(self, layer: str, route: str, table: str) -> DataFrame:
        """Read a Parquet table, using the schema from the completion marker if the table is complete."""
        path = self.folder(layer, route, table)
        marker = self.receipt(layer, route)
        reader = self.spark.read
        if (
            marker
            and table in marker.schemas
            and exists(self.spark, join_path(path, SUCCESS_MARKER))
        ):
            reader = reader.schema(StructType.fromJson(marker.schemas[table]))
        return reader.parquet(path)

    def receipt(self, layer: str, route: str) -> CompletionMarker | None:
        """Return a step's completion marker, or ``None`` if the step never ran or was interrupted."""
        try:
            return CompletionMarker(
                **json.loads(
                    read_text(self.spark, self._receipt_path(layer, route)) or ""
                )
            )
        except json.JSONDecodeError:
            return None

    def sliced_routes(self, layer: str) -> list[str]:
        """List the directories in a layer that are complete and filtered to a single route."""
        route_dirs = filter(
            _FOLDER_NAME_PATTERN.fullmatch,
            list_names(self.spark, join_path(self.base, layer)),
        )
        markers = {route: self.receipt(layer, route) for route in route_dirs}
        return [
            route
            for route, marker in markers.items()
            if marker and marker.route_name is not None
        ]

    def require(self, layer: str, route: str) -> CompletionMarker:
        """Return a step's completion marker, raising :class:`MissingLayerError` if the step is not complete."""
        marker = self.receipt(layer, route)
        if marker is None:
            raise MissingLayerError(
                f"{self.folder(layer, route)} is missing or incomplete"
            )
        return marker

    def is_current(self, layer: str, route: str) -> bool:
        """Return whether a step is complete and was built from the current run of its upstream layer."""
        marker = self.receipt(layer, route)
        return marker is not None and marker.input_run_id == self._input_run_id(
            layer, route
        )

    def begin(self, layer: str, route: str) -> None:
        """Invalidate a step's completion marker. Call this before the step's first write."""
        write_text(self.spark, self._receipt_path(layer, route), "")

    def finish(
        self,
        layer: str,
        route: str,
        counts: Mapping[str, int],
        route_name: str | None = None,
        run_id: str | None = None,
        schemas: Mapping[str, StructType] | None = None,
    ) -> None:
        """Write a step's completion marker and log its row counts."""
        run_id = run_id or uuid.uuid4().hex
        json_schemas = {
            name: schema.jsonValue() for name, schema in (schemas or {}).items()
        }
        marker = CompletionMarker(
            run_id,
            self._input_run_id(layer, route),
            dict(counts),
            route_name,
            json_schemas,
        )
        write_text(
            self.spark, self._receipt_path(layer, route), json.dumps(asdict(marker))
        )
        log.info(
            "%s %s: %s",
            layer,
            route.lower(),
            ", ".join(f"{count} {name}" for name, count in counts.items()),
        )

    def _input_run_id(self, layer: str, route: str) -> str | None:
        upstream_marker = (
            self.receipt(_UPSTREAM_LAYER[layer], route)
            if layer in _UPSTREAM_LAYER
            else None
        )
        return upstream_marker.run_id if upstream_marker else None

    def _receipt_path(self, layer: str, route: str) -> str:
        return join_path(
            self.base, "_receipts", f"{layer}-{_validate_folder_name(route)}.json"
        )


def _validate_folder_name(route: str) -> str:
    """Validate that ``route`` is a safe directory name and return it in lowercase.

    Route directories get overwritten, so a route must never resolve to any other path.
    """
    if not _FOLDER_NAME_PATTERN.fullmatch(route):
        raise ValueError(f"{route!r} cannot name a route's folder")
    return route.lower()
