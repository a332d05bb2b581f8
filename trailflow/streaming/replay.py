"""Replay a finished race through a streaming job to test the job or backfill its tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.session import shuffle_partitions, run_concurrently, temporary_settings
from trailflow.sources.schemas import table_schema
from trailflow.sources.tables import read_table, table_path
from trailflow.storage import join_path, estimate_source_bytes
from trailflow.streaming.job import UNLIMITED_FILE_AGE, MAX_BATCH_BYTES, LiveJob

_ARRIVAL_COLUMNS = ("created_at", "uploaded_at")
_SOURCE_BYTES_PER_PARTITION = 16 << 20
# Arrival batches are written from few input splits. Small row groups still let all cores read them in parallel.
_ROW_GROUP_BYTES = 4 << 20


def replay(job: LiveJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Stream all rows of the tables in ``data_dir`` into a job, unchanged, and return its final output table.

    Each table's files, including those in partition directories, are streamed in place in about ``num_batches``
    batches, or more if they are large. The job is stopped after the first batch and resumed from its checkpoint.
    A file cannot span micro-batches, so a single-file table is first split into several files.
    """
    spark = job.race.spark

    def open_stream(table: str) -> DataFrame:
        source_dir = data_dir
        df = read_table(spark, data_dir, table)
        if len(df.inputFiles()) == 1:
            source_dir = join_path(job.folder, "deliveries")
            _write_arrival_batches(df, num_batches, table_path(source_dir, table))
            df = read_table(spark, source_dir, table)
        files_per_batch = math.ceil(
            len(df.inputFiles())
            / max(num_batches, estimate_source_bytes(df) / MAX_BATCH_BYTES)
        )
        reader = spark.readStream.options(
            maxFilesPerTrigger=max(1, files_per_batch), maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(table_schema(table)).parquet(table_path(source_dir, table))

    streams = run_concurrently(spark, open_stream, job.streamed_tables)
    # Each state partition writes files in every batch, and the partition count is fixed when the query first starts.
    total_bytes = sum(
        estimate_source_bytes(read_table(spark, data_dir, table)) for table in streams
    )
    partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _SOURCE_BYTES_PER_PARTITION),
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(shuffle_partitions(spark), partitions)
            )
        },
    ):
        job.take_one_batch(streams)
        job.start(streams, availableNow=True).awaitTermination()
    job.close()
    return job.result()


def _arrival_order(df: DataFrame) -> Column:
    """Return a numeric sort key for arrival order. Sheets have no arrival time, so a hash orders them arbitrarily."""
    timestamp_columns = [name for name in _ARRIVAL_COLUMNS if name in df.columns]
    return (
        F.unix_millis(timestamp_columns[0])
        if timestamp_columns
        else F.hash(*df.columns)
    )


def _write_arrival_batches(df: DataFrame, num_batches: int, output_dir: str) -> None:
    """Append ``df`` to ``output_dir``, partitioned by approximate quantiles of arrival order."""
    sort_key = _arrival_order(df)
    bounds = df.agg(
        F.percentile_approx(
            sort_key, [(i + 1) / num_batches for i in range(num_batches)], 100
        )
    ).first()[0]
    batch_index = sum(
        (F.when(sort_key > bound, 1).otherwise(0) for bound in (bounds or [])[:-1]),
        F.lit(0),
    )
    writer = df.withColumn("delivery", batch_index).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.mode("append").partitionBy("delivery").parquet(output_dir)
