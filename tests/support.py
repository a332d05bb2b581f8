"""Test helpers for order-independent row comparison and for reading test tables from DuckDB and plain Python."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trailflow.session import temporary_settings

# Disable vectored reads because Hadoop excludes them from its statistics.
READ_METRICS_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(statement))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as sorted tuples, converting nested values to tuples and timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    count_message = f"got {len(actual)} rows, wanted {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}; {count_message}"
    assert len(actual) == len(expected), count_message


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes Spark reads from local files while running ``action``."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    with temporary_settings(spark, READ_METRICS_CONF):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


def measure_rows_read_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the input row count of each Spark stage executed while running ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.inputRecords()
        for stage in map(status_store.lastStageAttempt, sorted(stage_ids))
        if stage.numCompleteTasks()
    ]
