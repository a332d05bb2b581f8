"""Near-duplicate clustering using DartMinHash signatures, LSH banding and exact verification.

Each text is represented as a bag of lowercase five-word shingles, weighted by frequency. Two texts share an edge
if their weighted Jaccard similarity meets the threshold, and clusters are the connected components.

1. Identical bags are deduplicated first, so exact duplicates add no cost to later stages.
2. Texts whose signatures match in a band share a bucket. The smallest id in the bucket is its anchor.
3. All texts in an anchor's buckets are compared exactly in one tile (comparison group), which emits a spanning
   forest instead of all pairs. Oversized groups are split across tiles, with the anchor replicated to each.
4. Unresolved pairs in those groups' buckets are then compared across slices, so no candidate is missed. This skips
   pairs within the bucket's largest cluster, and texts with too many shingles found in no other unresolved text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.arrays import hash_rows
from trailflow.llm.corpus import (
    select_deduplicated_rows,
    select_texts,
    sanitize_text,
    filter_by_ids,
)
from trailflow.llm.dart_minhash import compute_signatures
from trailflow.llm.shingles import Shingles, spanning_links
from trailflow.llm.words import split_text_batches
from trailflow.operators.components import connected_components
from trailflow.operators.joins import broadcast_if_small, skew_join
from trailflow.session import shuffle_partitions
from trailflow.storage import materialize, materialize_and_count

# Composite key of a text. The version is a content hash that distinguishes rows with the same id.
_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_SKETCH_BLOCK_BYTES = 512 << 10
# Minimum load counted for a text, which bounds the number of short texts in a tile.
_MIN_LOAD = 256


@dataclass(frozen=True)
class Settings:
    """Deduplication settings. With 25 bands of 5 rows, LSH misses 1 in 20,000 pairs at 0.8 and almost none at 0.85.

    ``tile_shingles`` limits how much a task compares at a time and does not affect the candidate pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_shingles: int = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept``.

    A text with fewer than five words is a single shingle, and null and blank texts are all treated as equal. Rows
    with the same id form one document with the edges of all their texts; ``row_count`` is the number of such rows.
    Rows with a null id cannot be matched and collapse into one kept row with a null ``class_id``. Long texts are not
    truncated, and the threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    texts = (
        select_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("version", F.hash("text"))
    )
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    duplicates = materialize(_link_identical_bags(sketches), "copies")
    members = materialize(
        _get_bucket_members(
            sketches.join(
                broadcast_if_small(duplicates), _TEXT_KEY_COLUMNS, "left_anti"
            )
        ),
        "buckets",
    )
    texts = filter_by_ids(
        texts, materialize(members.select("doc_id").distinct(), "candidates")
    )
    texts = materialize(texts.distinct(), "texts")

    tiles, skewed_anchors = _build_anchor_tiles(members, settings)
    edges = duplicates.drop("version").union(
        materialize(_find_similarity_edges(tiles, texts, settings), "links")
    )
    clusters = connected_components(edges)
    if not skewed_anchors.isEmpty():
        skewed_members = skew_join(members, skewed_anchors, ["anchor"], "left_semi")
        tiles = _build_unresolved_tiles(
            skewed_members, materialize(clusters, "classes"), texts, settings
        )
        new_edges, new_edge_count = materialize_and_count(
            _find_similarity_edges(tiles, texts, settings), "links"
        )
        if new_edge_count:
            clusters = connected_components(edges.union(new_edges))

    row_counts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.count("*").alias("row_count")
    )
    class_id = F.coalesce("component", "doc_id")
    return row_counts.join(clusters, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_count",
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the deduplicated rows of each cluster's representative document, with all columns unchanged."""
    key_columns = {"doc_id": F.col("doc_id").cast("long")}
    return select_deduplicated_rows(
        docs,
        cluster_near_duplicates(docs, settings),
        key_columns,
        version=F.sha2(sanitize_text(), 256),
    )


def _compute_sketches(texts: DataFrame, settings: Settings) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _SKETCH_BLOCK_BYTES):
            bags = Shingles.of(block["text"], settings.shingle_words)
            num_hashes = settings.bands * settings.band_rows
            signatures = compute_signatures(
                bags.text_of, bags.hashes, bags.weights, block.num_rows, num_hashes
            )
            buckets = hash_rows(signatures.reshape(-1, settings.band_rows).T).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "version": block["version"],
                    "load": np.maximum(bags.totals, _MIN_LOAD),
                    "bag": bags.fingerprints(),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(block.num_rows + 1) * settings.bands, buckets
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, version int, load long, bag binary, buckets array<long>",
    )


def _link_identical_bags(sketches: DataFrame) -> DataFrame:
    """Link each duplicate text to the smallest id with an identical bag of shingles."""
    min_ids = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    min_ids = materialize(
        min_ids.filter(F.col("other_id") < F.col("last_id")).drop("last_id"), "firsts"
    )
    duplicates = skew_join(
        sketches.select("doc_id", "version", "bag"), min_ids, ["bag"]
    )
    return duplicates.filter(F.col("doc_id") != F.col("other_id")).select(
        "doc_id", "other_id", "version"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members and ``anchor`` of every bucket that contains more than one document."""
    entries = sketches.select(
        "doc_id", "version", "load", F.explode("buckets").alias("bucket")
    )
    anchors = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last_id")
    )
    anchors = materialize(
        anchors.filter(F.col("anchor") < F.col("last_id")).drop("last_id"), "anchors"
    )
    return skew_join(entries, anchors, ["bucket"])


def _compute_slice_count(load: Column, settings: Settings) -> Column:
    return F.ceil(load / settings.tile_shingles)


def _assign_slice(num_slices: Column, *salt_columns: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "version", *salt_columns), num_slices)


def _build_anchor_tiles(
    members: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments for each anchor's texts, and the skewed anchors that need multiple tiles.

    Slicing is salted by anchor, so near-duplicates get connected across slices even if no anchor is similar to them.
    """
    neighbours = materialize(
        members.select("anchor", "doc_id", "version", "load").distinct(), "neighbours"
    )
    skewed_anchors = (
        neighbours.groupBy("anchor")
        .agg(_compute_slice_count(F.sum("load"), settings).alias("slices"))
        .filter("slices > 1")
    )
    skewed_anchors = materialize(skewed_anchors, "crowds")
    num_slices = F.coalesce("slices", F.lit(1))
    anchor_slices = F.when(
        F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), num_slices - 1)
    )
    assignments = skew_join(neighbours, skewed_anchors, ["anchor"], "left")
    assignments = assignments.withColumn(
        "slice",
        F.explode(
            anchor_slices.otherwise(F.array(_assign_slice(num_slices, "anchor")))
        ),
    )
    tile = F.xxhash64("anchor", "slice").alias("tile")
    return (
        assignments.select(
            tile, "doc_id", "version", F.col("doc_id").alias("class_id")
        ),
        skewed_anchors,
    )


def _build_unresolved_tiles(
    members: DataFrame, clusters: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Build tiles that pair each text outside a bucket's largest cluster with every other text in the bucket.

    Texts are hash-partitioned into slices: outer slices first, then inner slices for the largest cluster. Each tile
    is a pair of slices, and the lower-numbered one is always an outer slice.
    """
    members = members.join(clusters, F.col("doc_id") == F.col("node"), "left")
    members = members.select(
        "bucket",
        "doc_id",
        "version",
        "load",
        F.coalesce("component", "doc_id").alias("class_id"),
    )
    members = materialize(members, "crowds")
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("open"))
        .filter("open")
    )
    members = skew_join(
        members, materialize(unresolved, "unsettled"), ["bucket"], "left_semi"
    )
    unmatchable = _find_unmatchable_texts(
        texts.join(members, "doc_id", "left_semi"), settings
    )
    members = materialize(
        members.join(unmatchable, _TEXT_KEY_COLUMNS, "left_anti"), "crowds"
    )

    cluster_loads = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    layouts = cluster_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        _compute_slice_count(F.sum("load") - F.max("load"), settings).alias("outer"),
        _compute_slice_count(F.max("load"), settings).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    in_largest = F.col("class_id") == F.col("largest")
    assignments = skew_join(
        members, materialize(layouts.filter(num_outer > 0), "layouts"), ["bucket"]
    )
    assignments = assignments.withColumn(
        "own",
        F.when(in_largest, num_outer + _assign_slice(num_inner)).otherwise(
            _assign_slice(num_outer)
        ),
    )
    paired_slices = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    assignments = assignments.withColumn("other", F.explode(paired_slices)).filter(
        F.col("own") != F.col("other")
    )
    tile = F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    return assignments.select(tile, "doc_id", "version", "class_id")


def _find_unmatchable_texts(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return texts whose unique shingles carry too much weight for them to meet the threshold with any other text.

    This prunes, in linear time, buckets of texts that share boilerplate but are otherwise unrelated.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            bags = Shingles.of(block["text"], settings.shingle_words)
            text_keys = block.select(_TEXT_KEY_COLUMNS).take(bags.text_of)
            shingles = text_keys.append_column(
                "shingle", pa.array(bags.hashes.view(np.int64))
            )
            yield shingles.append_column(
                "share", pa.array(bags.weights / bags.totals[bags.text_of])
            )

    shingles = texts.mapInArrow(
        explode_shingles, "doc_id long, version int, shingle long, share double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "version", "share")),
    )
    unique_shares = (
        shingle_stats.filter("holders = 1")
        .groupBy("doc_id", "version")
        .agg(F.sum("share").alias("share"))
    )
    return unique_shares.filter(F.col("share") > 1 - settings.threshold + 1e-6)


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Repartition texts by tile and return edges connecting the similar clusters within each tile."""

    def iter_tile_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for block in split_text_batches(batches):
            bags = Shingles.of(block["text"], settings.shingle_words).as_sets()
            yield from zip(
                block["tile"].to_pylist(), block["class_id"].to_pylist(), bags
            )

    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for _, tile_members in groupby(iter_tile_members(batches), itemgetter(0)):
            _, class_ids, bags = zip(*tile_members)
            edges.update(spanning_links(class_ids, bags, settings.threshold))
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"doc_id": endpoints[:, 0], "other_id": endpoints[:, 1]})

    tile_texts = tiles.join(texts, _TEXT_KEY_COLUMNS).select("tile", "class_id", "text")
    tile_texts = tile_texts.repartition(
        shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return tile_texts.mapInArrow(compute_edges, "doc_id long, other_id long")
