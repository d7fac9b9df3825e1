"""Base classes for streaming jobs: file ingestion, checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caserelay.schema import TABLE_SCHEMAS
from caserelay.session import session_settings
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import scratch_scope
from caserelay.streaming.seen import SeenIds

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: run every ``interval``, or once over all available files if it is unset.

    ``files_per_batch`` splits a backlog into multiple micro-batches. ``state_partitions`` is fixed
    by the first run and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


ONCE = Schedule()
HOURLY = Schedule("1 hour")


class StreamJob(ABC):
    """Streams from ``landing/<table>`` directories to a destination that also holds the checkpoint.

    Spark replays a micro-batch if the query stopped before checkpointing it. To keep writes
    idempotent, each batch is committed to ``ledger`` under its id and skipped if already present.
    """

    output_mode = "append"
    ledger: Ledger

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        self.spark = spark
        self._landing = landing
        self._destination = destination
        self._schedule = schedule

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame for this job."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and commit it to the ledger with ``batch_id`` as metadata."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the destination."""

    def landed(self, table: str) -> DataFrame:
        """Read a table's landed Parquet files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if self._schedule.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._schedule.files_per_batch)
        return reader.parquet(f"{self._landing}/{table}")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch unless it has already been committed."""
        if self.ledger.has_batch(batch_id):
            # Discard the output, but evaluate the batch so stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

    def start(self) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        schedule = self._schedule
        settings = dict(_STATE_SETTINGS)
        if schedule.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
        interval = schedule.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._destination}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply_batch)
        )
        with session_settings(self.spark, settings):
            return writer.start()

    def run(self) -> None:
        """Run until all available data is processed, or until stopped if an interval is set."""
        self.start().awaitTermination()


class ChangeJob(StreamJob):
    """Deduplicates on ``change_id`` before ``store``, no matter how late a duplicate arrives.

    Each batch is stored before its ids are added to ``seen``. If the job stops between the two
    steps, Spark replays the batch and only the second step runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self.seen = SeenIds(spark, f"{destination}/seen", "change_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark), self.seen.admit(batch_df) as unseen_df:
            if not self.ledger.has_batch(batch_id):
                self.store(unseen_df, batch_id)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
