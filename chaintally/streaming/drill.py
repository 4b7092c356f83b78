"""Crash recovery simulation: fail the consumer between write and commit, then check its output."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from chaintally.streaming.consumers import TopicConsumer
from chaintally.streaming.replay import iter_replay_batches
from chaintally.warehouse.layout import Warehouse


class PlannedStop(Exception):
    """Raised to deliberately terminate a streaming query."""


class FailingConsumer(TopicConsumer):
    """A consumer that fails after writing its first batch, before Spark can commit it."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch, then raise :class:`PlannedStop`."""
        super().write_batch(batch, batch_id)
        raise PlannedStop(f"Batch {batch_id} is written but not committed")

    def drain(self, *streams: DataFrame) -> None:
        """Run until the simulated crash, re-raising any other failure."""
        try:
            super().drain(*streams)
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise


def simulate_crash_recovery(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Consume recorded messages with a crash in the second batch, and return consumer progress."""
    consumer = TopicConsumer(warehouse, dedupe=False)
    for batch_index, (stream,) in enumerate(
        iter_replay_batches(messages, arrival="appended_at")
    ):
        (
            FailingConsumer(warehouse, dedupe=False) if batch_index == 1 else consumer
        ).drain(stream)
    # Restart once more, with no new messages to process.
    consumer.drain(stream)
    return consumer.progress()
