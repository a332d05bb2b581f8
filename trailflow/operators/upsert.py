"""Append and upsert tables on plain files. Batches are numbered so that reruns are idempotent."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailflow.operators.joins import (
    broadcast_if_small,
    is_small,
    join_null_safe,
    union_all,
)
from trailflow.operators.lookups import prune_by_keys, write_by_key
from trailflow.storage import (
    SUCCESS_MARKER,
    exists,
    join_path,
    list_names,
    create_small_dataframe,
    estimate_source_bytes,
    write_table,
)

_SEGMENT_NAME_PATTERN = re.compile(
    r"(?P<kind>changes|snapshot)-(?P<last>[0-9]+)(-from-(?P<first>[0-9]+))?"
)


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by ``batch_no``. Rerunning a batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch to its partition."""
        write_table(
            df.select(*StructType.fromDDL(self.schema).names), self._folder(batch_no)
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(f"{self.schema}, batch_no long")
            .parquet(self.path)
            .drop("batch_no")
        )

    def changes(self, batch_no: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_no))

    def _folder(self, batch_no: int) -> str:
        return join_path(self.path, f"batch_no={batch_no}")


class _Segment(NamedTuple):
    """A committed directory and the range of batches it covers."""

    folder: str
    first: int
    last: int


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace earlier rows with the same key.

    If ``prefer`` is set, new rows win only when they rank first in that ordering; this needs no lookup of the
    existing rows on write. If the table has no keys, each batch replaces all rows.

    Each batch is written to its own directory (a segment), which is committed by Spark's success marker. An
    interrupted batch therefore leaves the last committed state readable, and consumers can use the ``changes-*``
    directories as a change feed. When a read would span more than ``snapshot_every`` segments, the most recent ones
    are compacted into one ``snapshot-*`` directory.

    With ``sorted_by_key``, each segment of a Parquet table is clustered by the first key column, so looking up a few
    values of that key skips most of the data.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    file_format: str = "parquet"
    snapshot_every: int = 20
    prefer: Sequence[Column | str] = ()
    sorted_by_key: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return StructType.fromDDL(self.schema).names

    def upsert(self, changes_df: DataFrame, batch_no: int) -> None:
        """Apply a batch, unless this batch or a later one is already committed."""
        if self.holds(batch_no):
            return
        self._write(changes_df.select(*self.columns), self._folder("changes", batch_no))
        segments = self._parts()
        if len(segments) > self.snapshot_every:
            self._snapshot(segments)

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or ``None`` if there is none."""
        return max((segment.last for segment in self._parts()), default=None)

    def holds(self, batch_no: int) -> bool:
        """Return whether this batch or a later one is committed."""
        last_batch_no = self.last_batch()
        return last_batch_no is not None and last_batch_no >= batch_no

    def changes(self, batch_no: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._load(self._folder("changes", batch_no))

    def history(self) -> DataFrame:
        """Return the current rows plus superseded versions not yet compacted away, without a shuffle."""
        return self._versions(self._parts()).drop("_version")

    def read(
        self, matching: DataFrame | None = None, *, clustered: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``.

        ``matching`` contains some or all of the key columns and, if small, is applied before any shuffle. With
        ``clustered``, the result is partitioned by those columns, so grouping by them needs no further shuffle.
        """
        segments = self._parts()
        versions_df = self._versions(segments, matching)
        if clustered:
            versions_df = versions_df.repartition(*matching.columns)
        if len(segments) < 2:
            return versions_df.drop("_version")
        if matching is None:
            delta_keys_df = self._versions(segments[:-1]).select(*self.keys)
            base_df = self._load(segments[-1].folder)
            if is_small(delta_keys_df) and 4 * estimate_source_bytes(
                delta_keys_df
            ) < estimate_source_bytes(base_df):
                unchanged_df = join_null_safe(
                    base_df, F.broadcast(delta_keys_df), self.keys, "left_anti"
                )
                return unchanged_df.unionByName(
                    self._current(self._versions(segments, delta_keys_df))
                )
        return self._current(versions_df)

    def paired_with(
        self,
        incoming_df: DataFrame,
        matching: DataFrame | None = None,
        *,
        list_keys: bool = True,
    ) -> DataFrame:
        """Full outer join ``incoming_df`` with the latest stored rows in a single shuffle.

        Each side must have at most one row per key. The table's non-key columns are renamed to ``stored_*``, and
        ``is_offered`` and ``is_stored`` flag whether the incoming and stored sides are present.

        ``matching`` filters the table as in :meth:`read`. If it has too many keys for file pruning to help, pass
        ``list_keys=False`` to skip the pruning attempt; the result is the same.
        """
        rename_map = {
            name: f"stored_{name}" for name in self.columns if name not in self.keys
        }
        stored_df = self._versions(
            self._parts(), matching, list_keys
        ).withColumnsRenamed(rename_map)
        window = Window.partitionBy(*self.keys).orderBy(F.desc_nulls_first("_version"))
        is_incoming = F.isnull("_version")
        latest_cols = {
            name: F.when(is_incoming, F.lead(name).over(window)).otherwise(F.col(name))
            for name in (*rename_map.values(), "_version")
        }
        return (
            union_all([incoming_df, stored_df])
            .withColumns(
                {
                    **latest_cols,
                    "is_offered": is_incoming,
                    "_position": F.row_number().over(window),
                }
            )
            .filter(F.col("_position") == 1)
            .withColumn("is_stored", F.isnotnull("_version"))
            .drop("_position", "_version")
        )

    def _versions(
        self,
        segments: Sequence[_Segment],
        matching: DataFrame | None = None,
        list_keys: bool = True,
    ) -> DataFrame:
        if not segments:
            return create_small_dataframe(
                self.spark, [], f"{self.schema}, _version long"
            )
        df = union_all(
            self._load(segment.folder).withColumn("_version", F.lit(segment.last))
            for segment in segments
        )
        if matching is None:
            return df
        if list_keys and self.sorted_by_key and self.keys[0] in matching.columns:
            df = prune_by_keys(df, matching, self.keys[0])
        return join_null_safe(
            df, broadcast_if_small(matching.distinct()), matching.columns, "left_semi"
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        """Return the rows of each key's top version, ordered by ``prefer`` and then by recency.

        Filtering on a rank would add a sort before the shuffle, which gains nothing as each file holds one version.
        """
        window = Window.partitionBy(*self.keys).orderBy(
            *self.prefer, F.desc("_version")
        )
        candidates_df = versions_df.withColumn(
            "_best", F.first("_version").over(window)
        )
        return candidates_df.filter(F.col("_version") == F.col("_best")).drop(
            "_best", "_version"
        )

    def _snapshot(self, segments: Sequence[_Segment]) -> None:
        """Compact the two or more most recent segments into a snapshot.

        To limit write amplification, an older segment is included only if the newer ones total at least half its size.
        """
        sizes = [
            estimate_source_bytes(self._load(segment.folder)) for segment in segments
        ]
        num_to_compact = 2
        while num_to_compact < len(segments) and sizes[num_to_compact] <= 2 * sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        range_suffix = (
            f"-from-{segments[num_to_compact - 1].first}"
            if num_to_compact < len(segments)
            else ""
        )
        snapshot_path = self._folder("snapshot", segments[0].last) + range_suffix
        self._write(
            self._current(self._versions(segments[:num_to_compact])), snapshot_path
        )

    def _write(self, df: DataFrame, path: str) -> None:
        if self.sorted_by_key:
            write_by_key(df, path, self.keys[0])
        else:
            write_table(df, path, self.file_format)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).format(self.file_format).load(path)

    def _folder(self, kind: str, batch_no: int) -> str:
        return join_path(self.path, f"{kind}-{batch_no:010d}")

    def _parts(self) -> list[_Segment]:
        """Return the minimal list of committed segments covering all batches, newest first."""
        candidates = []
        for match in filter(
            None,
            map(_SEGMENT_NAME_PATTERN.fullmatch, list_names(self.spark, self.path)),
        ):
            first_batch_no = (
                match["last"] if match["kind"] == "changes" else match["first"] or 0
            )
            candidates.append(
                _Segment(
                    join_path(self.path, match.string),
                    int(first_batch_no),
                    int(match["last"]),
                )
            )
        segments: list[_Segment] = []
        for segment in sorted(
            candidates, key=lambda segment: (-segment.last, segment.first)
        ):
            is_needed = not segments or (
                self.keys and segment.last < segments[-1].first
            )
            if is_needed and exists(
                self.spark, join_path(segment.folder, SUCCESS_MARKER)
            ):
                segments.append(segment)
        return segments
