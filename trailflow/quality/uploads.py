"""Validate and profile uploaded files before ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.joins import skew_join, union_all
from trailflow.sources.json_documents import explode_json_fields, with_readable_flag
from trailflow.sources.workbooks import is_workbook
from trailflow.storage import materialize

_FILE_KEY = ("source_format", "file_path")


def profile_json_fields(json_exports: DataFrame) -> DataFrame:
    """Count records and files by collection, top-level field and JSON type, with the earliest upload time."""
    group_keys = ("target_table", "field_name", "json_type")
    return (
        explode_json_fields(json_exports, "target_table", "file_path", "uploaded_at")
        .groupBy(*group_keys, "file_path", "uploaded_at")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("file_count"),
            F.min("uploaded_at").alias("first_uploaded_at"),
        )
    )


def _union_file_contents(json_exports: DataFrame, workbooks: DataFrame) -> DataFrame:
    return union_all(
        [
            json_exports.withColumns(
                {
                    "source_format": F.lit("json"),
                    "content": F.col("body").cast("binary"),
                }
            ),
            workbooks.withColumns(
                {"source_format": F.lit("excel"), "content": F.col("file_bytes")}
            ),
        ]
    ).drop("body", "file_bytes")


def validate_files(
    json_exports: DataFrame, workbooks: DataFrame, sheets: Sequence[str]
) -> DataFrame:
    """Return each file's size and verdict: ``empty``, ``unreadable``, ``duplicate`` (see ``duplicate_of``) or ``ok``.

    A file is unreadable if and only if bronze ingestion would skip it when reading ``sheets``. Contents are read once
    and compared by SHA-256, so only digests are shuffled.
    """
    workbooks = workbooks.withColumn("readable", is_workbook("file_bytes", sheets))
    files = _union_file_contents(with_readable_flag(json_exports), workbooks).select(
        *_FILE_KEY,
        "uploaded_at",
        "readable",
        F.coalesce(F.octet_length("content"), F.lit(0))
        .cast("long")
        .alias("size_bytes"),
        F.concat_ws("/", "source_format", F.sha2("content", 256), "target_table").alias(
            "digest"
        ),
    )
    files = materialize(files, "file-digests")
    originals = (
        files.groupBy("digest")
        .agg(
            F.min(F.struct("uploaded_at", "file_path"))["file_path"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    verdict = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("original") != F.col("file_path"), "duplicate")
        .otherwise("ok")
    )
    return skew_join(files, originals, ["digest"], "left").select(
        *_FILE_KEY,
        "size_bytes",
        verdict.alias("verdict"),
        F.when(verdict == "duplicate", F.col("original")).alias("duplicate_of"),
    )


def get_quarantined_files(
    validation_results: DataFrame, json_exports: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Return the files that failed validation, with their verdict and ``content``, for manual review."""
    rejected = validation_results.filter(F.col("verdict") != "ok")
    return skew_join(_union_file_contents(json_exports, workbooks), rejected, _FILE_KEY)
