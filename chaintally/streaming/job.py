"""Base class for streaming jobs, combining a streaming plan, a batch writer and a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintally.operators.frames import empty_frame
from chaintally.scratch import is_local_mode, scratch_scope

FLUSH_INTERVAL = "5 seconds"

# State is never evicted, so store it on disk in RocksDB and upload only the changelog per batch.
# Tracking the state row count for progress reports would cost an extra lookup per key.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and any tables it owns under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan, with any stateful operators. Defaults to the single input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark commits the batch only after this method returns."""

    def start(
        self, *streams: DataFrame, interval: str = FLUSH_INTERVAL
    ) -> StreamingQuery:
        """Start the query from its checkpoint, triggering a micro-batch every ``interval``."""
        return self._launch(streams, processingTime=interval)

    def drain(self, *streams: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._launch(streams, availableNow=True).awaitTermination()

    def load_id(self, batch_id: int) -> str:
        """Return a load ID for the current batch that is stable on replay and unique to this query.

        Batch IDs restart with a new checkpoint, but the query ID stored there is never reused.
        """
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def _launch(
        self, streams: tuple[DataFrame, ...], **trigger: str | bool
    ) -> StreamingQuery:
        writer = (
            self.prepare(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        with _START_LOCK, _stream_defaults(self.spark):
            return writer.foreachBatch(self._receive).start()

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        # Batches from a stateful query belong to a session with adaptive query execution (AQE)
        # disabled. The union rebinds the batch to this job's session, so AQE splits skewed joins.
        with scratch_scope(self.spark):
            self.write_batch(
                empty_frame(self.spark, batch.schema).union(batch), batch_id
            )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query copies them on startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
