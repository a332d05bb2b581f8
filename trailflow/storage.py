"""File utilities for any Hadoop file system (local, HDFS, object stores), and table writes with row counts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailflow.session import shuffle_partitions, get_size_setting_bytes
from trailflow.task_files import can_open, try_copy

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# IDs and timestamps quickly overflow the small dictionary page, so they fall back to delta encoding.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 64 << 10,
}

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARTITION_BYTES = 8 << 20
_MAX_PARTITIONS = 1 << 15


def join_path(base: str, *names: str) -> str:
    """Append folder or file names to a path or URI."""
    return "/".join([str(base).rstrip("/"), *names])


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically in every process."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it is missing."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the folder that all executors share and that survives executor loss.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="trailflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "trailflow", f"{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder and register it for deletion on application exit."""
    scratch_path = unique_folder_path(spark, f"scratch-{purpose}")
    file_system, hadoop_path = _resolve_filesystem(spark, scratch_path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_path


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and caches that ``df`` reads. The result is huge if any size is unknown.

    This does not trigger a Spark job. It is an upper bound for plans that filter, project, aggregate or look up by
    key, where Spark's own estimate (the product of the join input sizes) is far too high.
    """
    leaf_nodes = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a shuffle partition count for ``df``, so that larger inputs get more tasks rather than larger ones.

    Falls back to the session's shuffle partition count if the source size is unknown.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    if source_bytes >= get_size_setting_bytes(spark, "spark.sql.defaultSizeInBytes"):
        return shuffle_partitions(spark)
    max_partitions = max(_MAX_PARTITIONS, shuffle_partitions(spark))
    return max(
        spark.sparkContext.defaultParallelism,
        min(source_bytes // _PARTITION_BYTES + 1, max_partitions),
    )


def write_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Overwrite the table at ``path``, writing a ``_SUCCESS`` marker by default."""
    writer = rows.write.mode("overwrite").option(_SUCCESS_MARKER_SETTING, "true")
    writer.options(**options).format(file_format).save(path)


def write_and_count(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> int:
    """Overwrite the table at ``path`` and return the row count observed during the write."""
    observation = Observation()
    write_table(
        rows.observe(observation, F.count("*").alias("rows")),
        path,
        file_format,
        **options,
    )
    return observation.get["rows"]


def copy_table_files(spark: SparkSession, source: str, targets: Sequence[str]) -> bool:
    """Overwrite the tables at ``targets`` with the Parquet files in ``source``, which tasks copy without decoding.

    Returns whether the copy succeeded. It fails on storage that only Spark can access, in which case the caller must
    write the rows instead.
    """
    source, *targets = (qualify_path(spark, folder) for folder in (source, *targets))
    file_names = [
        name for name in list_names(spark, source) if name.endswith(".parquet")
    ]
    if not file_names or not can_open(join_path(source, file_names[0])):
        return False
    for target in targets:
        if exists(spark, target):
            write_table(
                spark.read.parquet(source).limit(0),
                target,
                **{_SUCCESS_MARKER_SETTING: "false"},
            )

    def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned_files = (
            file_names[index] for batch in batches for index in batch["id"].to_pylist()
        )
        copy_results = (
            try_copy(join_path(source, name), join_path(target, name))
            for name in assigned_files
            for target in targets
        )
        yield pa.record_batch({"copied": [all(copy_results)]})

    num_tasks = (
        folder_bytes(spark, source)
        // get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
        + 1
    )
    results_df = spark.range(
        0, len(file_names), numPartitions=min(num_tasks, len(file_names))
    ).mapInArrow(copy_files, "copied boolean")
    if not all(copied for (copied,) in results_df.collect()):
        return False
    for target in targets:
        write_text(spark, join_path(target, SUCCESS_MARKER), "")
    return True


def write_and_read_back(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads from it."""
    write_table(rows, path, file_format, **options)
    return rows.sparkSession.read.schema(rows.schema).format(file_format).load(path)


def materialize(rows: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Materialize ``rows`` as a scratch table under the shared folder, for plans that read them several times.

    The table truncates the lineage, survives executor loss and provides size statistics for join planning. Each call
    creates its own folder, which is deleted on application exit.
    """
    return write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, purpose), **options
    )


def materialize_and_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows")), purpose),
        observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Caching is eager, so their size is known for join planning."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
