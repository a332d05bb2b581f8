"""Shared Spark helpers for corpus operators: text selection, row filtering and distributed array sums."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.operators.joins import broadcast_if_small
from trailflow.operators.ranking import first_per_key
from trailflow.storage import materialize

SLICE_SCHEMA = "start long, numbers binary"

_SLICE_LENGTH = 2048


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized non-null ``text``, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``. Broadcasts ``ids`` if small to avoid a shuffle."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def select_deduplicated_rows(
    docs: DataFrame,
    dedup_results: DataFrame,
    key_cols: Mapping[str, Column],
    version: Column,
) -> DataFrame:
    """Apply deduplication results to ``docs``, returning the retained rows with all their columns.

    ``dedup_results`` has one row per ``key_cols`` value, with a ``kept`` flag and ``row_count``, the number of
    matching rows in ``docs``. If several rows share a retained key, one is kept per ``version``. Only results that
    remove rows are joined to the documents.
    """
    key_names = list(key_cols)
    affected_keys = dedup_results.filter(~F.col("kept") | (F.col("row_count") > 1))
    affected_keys = materialize(
        affected_keys.select(F.struct(*key_names).alias("key"), "kept"), "changes"
    )
    key = F.struct(*(column.alias(name) for name, column in key_cols.items()))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), key.alias("key"), version.alias("version")
    )
    deduped = keyed_docs.join(
        broadcast_if_small(affected_keys), "key", "left_anti"
    ).select("row")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "key", "left_semi"
        )
        deduped = deduped.union(
            first_per_key(
                duplicate_rows, ["key", "version"], [F.to_json("row")]
            ).select("row")
        )
    return deduped.select("row.*")


def slice_array(values: np.ndarray) -> pa.RecordBatch:
    """Split a task's array into ``SLICE_SCHEMA`` rows for :func:`sum_slices`."""
    flat = values.ravel()
    starts = range(0, len(flat), _SLICE_LENGTH)
    return _make_slice_batch(
        {start: flat[start : start + _SLICE_LENGTH] for start in starts}
    )


def _make_slice_batch(slices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array([part.tobytes() for part in slices.values()], pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "numbers": serialized}
    )


def sum_slices(
    slices: DataFrame, length: int, input_dtype: type, sum_dtype: type
) -> np.ndarray:
    """Compute the element-wise sum of the ``input_dtype`` arrays that tasks passed to :func:`slice_array`.

    Slices are summed on the executors, so the driver collects only ``length`` values regardless of the task count.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, data in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    data.as_buffer(), input_dtype
                ).astype(sum_dtype)
        yield _make_slice_batch(sums)

    total = np.zeros(length, sum_dtype)
    for start, data in (
        slices.repartition("start").mapInArrow(sum_partition, SLICE_SCHEMA).collect()
    ):
        total[start : start + _SLICE_LENGTH] = np.frombuffer(data, sum_dtype)
    return total


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read a tokenizer file from ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )
