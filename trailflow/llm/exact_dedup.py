"""Exact deduplication against a history indexed by a minimal perfect hash over its distinct digests.

Texts are compared after ASCII lowercasing, with null treated as the empty string. The history is a table of shards.
Each stores a perfect hash and, per slot, the full SHA-256 digest and the id of the canonical (retained) document.
A digest is in the history only if it exactly matches the one in its slot. The rest are deduplicated within the
batch. Before a document is marked as a duplicate, its text is compared byte for byte with the canonical text.

Duplicates are pre-aggregated to one row per digest before any shuffle, so very frequent texts do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.arrays import to_binary_array
from trailflow.llm.corpus import select_deduplicated_rows, select_texts, sanitize_text
from trailflow.llm.perfect_hash import PerfectHash
from trailflow.operators.joins import broadcast_if_small, join_null_safe, skew_join
from trailflow.session import shuffle_partitions
from trailflow.storage import materialize, materialize_and_count

SHARD_DIGESTS = 32_768

_DIGEST_WORDS = 4
_SHARD_SCHEMA = "shard long, shards long, level_sizes array<long>, bits binary, digests binary, winners array<long>"
_GROUP_SCHEMA = (
    "digest binary, last_id long, row_count long, in_history boolean, winner long"
)

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DedupHistory:
    """A persisted ``index`` of previously seen documents, and the ``docs`` used to look up their canonical texts."""

    index: DataFrame
    docs: DataFrame

    @classmethod
    def load(cls, path: str, docs: DataFrame) -> DedupHistory:
        """Load the history that :func:`build_history` wrote to ``path`` for ``docs``."""
        return cls(docs.sparkSession.read.schema(_SHARD_SCHEMA).parquet(path), docs)


def build_history(
    docs: DataFrame, path: str, *, digest: Digest = sha256
) -> DedupHistory:
    """Write an index of ``docs`` to a new ``path``. Among duplicates, the largest ``doc_id`` is canonical."""
    _build_index(_compute_digests(docs, digest), docs.count()).write.parquet(path)
    return DedupHistory.load(path, docs)


def extend_history(
    history: DedupHistory, docs: DataFrame, path: str, *, digest: Digest = sha256
) -> DedupHistory:
    """Merge ``docs`` into ``history`` and write the result to a new ``path`` for the next batch.

    Existing canonical ids are preserved and read from the index, so no historical text is scanned. Among new
    duplicates, the largest ``doc_id`` is canonical. Null text is treated as empty. An empty batch adds nothing.
    """
    existing = history.index.select("digests", "winners").mapInArrow(
        _unpack_index_shards, "doc_id long, digest binary"
    )
    incoming = (
        _compute_digests(docs, digest)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("doc_id"))
    )
    merged, count = materialize_and_count(
        existing.unionByName(incoming.join(existing, "digest", "left_anti")), "winners"
    )
    _build_index(merged, count).write.parquet(path)
    return DedupHistory.load(path, select_texts(history.docs).union(select_texts(docs)))


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None, *, digest: Digest = sha256
) -> DataFrame:
    """Return one row per document with its canonical id, ``keep_id``, and whether the document itself is ``kept``.

    Texts flagged ``in_history`` retain their existing canonical id. Otherwise the largest ``doc_id`` is canonical.
    If ``history`` is omitted, the upper half of the id range is indexed instead, so the largest id is always kept.
    ``group_size`` is the number of rows in ``docs`` with the same text, and ``digest`` is the text's SHA-256.

    Rows with the same id and text are treated as one document and counted in ``row_count``. Null ids sort lowest.
    Null text equals the empty string, and long texts are compared in full. Other columns are ignored, and empty
    input returns no rows.
    """
    digests, row_count = materialize_and_count(
        _compute_digests(docs, digest), "digests"
    )
    if history is None:
        midpoint_id = digests.agg(
            F.shiftright(F.min("doc_id"), 1) + F.shiftright(F.max("doc_id"), 1)
        ).first()[0]
        index = materialize(
            _build_index(
                digests.filter(F.col("doc_id") > F.lit(midpoint_id)), row_count
            ),
            "history",
        )
        history_docs = None
    else:
        index, history_docs = history.index, history.docs

    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("last_id"), F.count("*").alias("row_count")
    )
    groups = _lookup_digests(groups, index).select(
        "digest",
        F.when(F.col("in_history"), F.col("winner"))
        .otherwise(F.col("last_id"))
        .alias("keep_id"),
        F.col("row_count").alias("group_size"),
        "in_history",
    )
    doc_counts = digests.groupBy("doc_id", "digest").agg(
        F.count("*").alias("row_count")
    )
    results = materialize(
        skew_join(doc_counts, materialize(groups, "groups"), ["digest"]), "verdicts"
    )
    results = _resolve_hash_collisions(results, docs, history_docs, digest)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_canonical,
        "digest",
        "in_history",
        "row_count",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, one per text, with all columns unchanged."""
    key_cols = {
        "doc_id": F.col("doc_id").cast("long"),
        "digest": sha256(_normalize_text()),
    }
    return select_deduplicated_rows(
        docs, find_exact_duplicates(docs, history), key_cols, version=F.lit(0)
    )


def _normalize_text() -> Column:
    return F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), digest(_normalize_text()).alias("digest")
    )


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(num_shards)))


def _as_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_WORDS)


def _build_index(digests: DataFrame, row_count: int) -> DataFrame:
    num_shards = max(
        4 * shuffle_partitions(digests.sparkSession), row_count // SHARD_DIGESTS
    )

    def build_shard(group: pa.Table) -> pa.Table:
        keys = _as_keys(b"".join(group["digest"].to_pylist()))
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": group["shard"][:1],
                "shards": [num_shards],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits],
                "digests": [keys[slot_order].tobytes()],
                "winners": pa.ListArray.from_arrays(
                    [0, len(keys)], group["winner"].combine_chunks().take(slot_order)
                ),
            }
        )

    canonical_ids = digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
    return (
        _with_shard(canonical_ids, num_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def _unpack_index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digests, canonical_ids in zip(batch["digests"], batch["winners"]):
            keys = _as_keys(digests.as_py())
            digest_array = to_binary_array(
                keys.ravel(), np.full(len(keys), _DIGEST_WORDS)
            )
            yield pa.record_batch(
                {"doc_id": canonical_ids.values, "digest": digest_array}
            )


def _lookup_digests(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each distinct digest in its index shard, adding ``in_history`` and the canonical id, ``winner``."""

    def probe_shard(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        is_member = np.zeros(lookups.num_rows, bool)
        canonical_ids = pa.nulls(lookups.num_rows, pa.int64())
        if lookups.num_rows and shard.num_rows:
            keys = _as_keys(b"".join(lookups["digest"].to_pylist()))
            slots = PerfectHash(
                shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
            ).slots(keys)
            is_member = (slots >= 0) & (
                _as_keys(shard["digests"][0].as_py())[slots] == keys
            ).all(axis=1)
            canonical_ids = shard["winners"][0].values.take(
                pa.array(slots, mask=~is_member)
            )
        result = lookups.drop_columns("shard").append_column(
            "in_history", pa.array(is_member)
        )
        return result.append_column("winner", canonical_ids)

    first_shard = index.select("shards").first()
    if first_shard is None:
        return groups.withColumns(
            {"in_history": F.lit(False), "winner": F.lit(None).cast("long")}
        )
    sharded_groups = _with_shard(groups, first_shard.shards)
    return (
        sharded_groups.groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(probe_shard, _GROUP_SCHEMA)
    )


def _resolve_hash_collisions(
    results: DataFrame, docs: DataFrame, history_docs: DataFrame | None, digest: Digest
) -> DataFrame:
    """Verify each duplicate against its canonical text, and move hash collisions into separate groups."""
    duplicates = results.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    duplicates = materialize(
        duplicates.select("doc_id", "keep_id", "digest"), "repeats"
    )

    def fetch_texts(source: DataFrame, id_column: str) -> DataFrame:
        """Look up texts by id, then recompute and match their digests because ids may not be unique."""
        keys = duplicates.select(F.col(id_column).alias("doc_id"), "digest")
        matched = join_null_safe(
            source,
            broadcast_if_small(keys.select("doc_id").distinct()),
            ["doc_id"],
            "left_semi",
        )
        matched = matched.withColumn("text", _normalize_text()).withColumn(
            "digest", digest(F.col("text"))
        )
        return join_null_safe(
            matched,
            broadcast_if_small(keys.distinct()),
            ["doc_id", "digest"],
            "left_semi",
        )

    docs = select_texts(docs)
    canonical_texts = fetch_texts(
        docs if history_docs is None else docs.union(select_texts(history_docs)),
        "keep_id",
    )
    variants = fetch_texts(docs, "doc_id").groupBy("digest", "text")
    variants = variants.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    collisions = materialize(
        variants.join(canonical_texts, ["digest", "text"], "left_anti"), "impostors"
    )
    if collisions.isEmpty():
        return results

    new_group = F.struct(
        "keep_id", "group_size", F.lit(False).alias("in_history")
    ).alias("own")
    regrouped = skew_join(
        fetch_texts(docs, "doc_id"), collisions, ["digest", "text"]
    ).select("doc_id", "digest", new_group)
    collision_counts = collisions.groupBy("digest").agg(
        F.sum("group_size").alias("departed")
    )
    remaining_size = (F.col("group_size") - F.coalesce("departed", F.lit(0))).alias(
        "group_size"
    )
    results = skew_join(results, collision_counts, ["digest"], "left")
    results = join_null_safe(
        results, regrouped.distinct(), ["doc_id", "digest"], "left"
    )
    group = F.coalesce("own", F.struct("keep_id", remaining_size, "in_history")).alias(
        "group"
    )
    return results.select("doc_id", "digest", "row_count", group).select("*", "group.*")
