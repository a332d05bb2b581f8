"""Read uploaded files as rows. Raw files use the archive tables' column names, so one parser handles both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailflow.session import get_size_setting_bytes
from trailflow.sources.schemas import table_schema
from trailflow.storage import estimate_source_bytes

_MIN_BYTES_PER_TASK = 128 << 10


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path``, ``uploaded_at``, ``length`` and ``file_bytes`` for each non-empty file in a path or glob.

    A file is opened only if ``file_bytes`` is selected and the file passes any filter on ``length``.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.withColumnsRenamed(
        {
            "path": "file_path",
            "modificationTime": "uploaded_at",
            "content": "file_bytes",
        }
    )


def read_archived_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table that stores one uploaded file per row.

    Parsing a file costs far more than reading it, so a table too small to provide one input split per core is
    repartitioned by file path. Large tables are never shuffled.
    """
    files = spark.read.schema(table_schema(table)).parquet(path)
    size_bytes = estimate_source_bytes(files)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    has_enough_splits = size_bytes >= cores * get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        files
        if num_partitions < 2 or has_enough_splits
        else files.repartition(num_partitions, "file_path")
    )
