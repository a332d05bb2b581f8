"""Base class and helpers for streaming jobs: output directory, checkpointing, and micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailflow.operators.upsert import AppendTable, UpsertTable
from trailflow.session import temporary_settings
from trailflow.sources.schemas import table_schema
from trailflow.sources.tables import Race
from trailflow.storage import cached, exists, join_path, make_folder

Streams = Mapping[str, DataFrame]

MAX_BATCH_BYTES = 256 << 30
# By default, the file source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_UNBOUNDED_INTERVAL = "36500 days"
_POLL_SECONDS = 0.02
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State grows throughout the race, so store it on disk instead of the heap and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the declared schema of ``table``.

    Each micro-batch is limited to ``files_per_batch`` files if set, or to ``MAX_BATCH_BYTES`` otherwise.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
    )
    return reader.schema(table_schema(table)).parquet(folder)


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query has completed a trigger and is waiting for the next one."""
    return query.status["message"].startswith("Waiting")


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate a stream on ``columns``, emitting each key only in the first micro-batch that contains it.

    Adds that batch's timestamp as ``arrived_at``, along with any extra aggregate expressions in ``also``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A key is new if its first and last batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg(
            *also,
            F.min("_batch_time").alias("arrived_at"),
            F.max("_batch_time").alias("_last_arrived_at"),
        )
        .filter(F.col("arrived_at") == F.col("_last_arrived_at"))
        .drop("_last_arrived_at")
    )


class LiveJob(ABC):
    """Base class for jobs that read some race tables as streams and the rest as static tables.

    All output and state is stored under ``folder``. Writes are keyed by batch ID, so they are idempotent when Spark
    retries a micro-batch after a failure.
    """

    # Stateful queries must evaluate each batch exactly once. Cache the batch unless ``_apply`` guarantees this.
    _caches_batches = True

    def __init__(self, race: Race, folder: str) -> None:
        self.race = race
        self.folder = folder
        self._table_paths: list[str] = []

    @property
    def streamed_tables(self) -> Sequence[str]:
        """The names of the tables that :meth:`start` expects as streams."""
        return ("checkins",)

    def open_inbox(self, input_dir: str) -> Streams:
        """Open the job's input streams over the Parquet files under ``<input_dir>/<table>``."""
        spark = self.race.spark
        for table in self.streamed_tables:
            make_folder(spark, join_path(input_dir, table))
        return {
            table: read_input_stream(spark, join_path(input_dir, table), table)
            for table in self.streamed_tables
        }

    def start(self, streams: Streams, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. ``trigger`` options, such as ``availableNow=True``, are passed to Spark."""
        spark = self.race.spark
        checkpoint_path = join_path(self.folder, "checkpoint")
        if not exists(spark, checkpoint_path) and any(
            exists(spark, path) for path in self._table_paths
        ):
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint, so new batches would be taken for old"
            )
        writer = (
            self._prepare(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .option("checkpointLocation", checkpoint_path)
        )
        has_state_provider = spark.conf.get(_STATE_PROVIDER_SETTING, None) is not None
        with temporary_settings(
            spark, {} if has_state_provider else _ROCKSDB_STATE_SETTINGS
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def take_one_batch(self, streams: Streams) -> None:
        """Start or resume the query, process at most one micro-batch, and stop."""
        query = self.start(streams, processingTime=_UNBOUNDED_INTERVAL)
        try:
            while not (query.awaitTermination(_POLL_SECONDS) or _is_idle(query)):
                pass
        finally:
            query.stop()

    def follow(
        self,
        streams: Streams,
        interval: str,
        review_interval: timedelta = timedelta(seconds=5),
    ) -> None:
        """Trigger a micro-batch every ``interval`` until stopped, calling :meth:`review` periodically while idle."""
        query = self.start(streams, processingTime=interval)
        try:
            while not query.awaitTermination(review_interval.total_seconds()):
                if _is_idle(query) and not query.status["isDataAvailable"]:
                    self.review(datetime.now(UTC))
        finally:
            query.stop()

    def review(self, now: datetime) -> None:
        """Advance the job's time to ``now`` when no data has arrived. A no-op for jobs without deadlines."""

    def close(self) -> None:
        """Finalize the job once its input streams have permanently ended. A no-op for jobs without deadlines."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    @abstractmethod
    def _prepare(self, streams: Streams) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of transformed rows."""

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if self._caches_batches else nullcontext():
            self._apply(batch_df, batch_id)

    def _table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> UpsertTable:
        return UpsertTable(
            self.race.spark, self._table_path(name), schema, keys, **options
        )

    def _log(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.race.spark, self._table_path(name), schema)

    def _table_path(self, name: str) -> str:
        path = join_path(self.folder, name)
        self._table_paths.append(path)
        return path
