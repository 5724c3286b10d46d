"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trastienda.workspace import scratch_scope, session_setting

# State is never evicted, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    After a restart, Spark may replay the last micro-batch with the same ID and the same rows, so
    :meth:`_process` must be idempotent.
    """

    inputs: tuple[str, ...]
    """Names of the input tables, in the order :meth:`start` expects their streams."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as "1 minute".

        Without an interval, the query processes the available input and then stops.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                self._process(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
        )
        provider_class = self._spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS
        )
        with session_setting(self._spark, _STATE_STORE_PROVIDER_KEY, provider_class):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to :meth:`_process`."""

    @abstractmethod
    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables."""
