"""Streaming jobs that consume the transfer topic."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from chaintally.decoding.messages import (
    ARRIVAL_ORDER,
    judge_messages,
    deduplicate_by_arrival,
    rejected_messages,
    extract_valid_transfers,
)
from chaintally.functions.amounts import total
from chaintally.functions.times import HOUR, has_event_time, utc_day
from chaintally.marts.models import lowercase_addresses
from chaintally.operators.frames import cached, union_all
from chaintally.quality.gates import CONSUMER_GATE, GateFailed
from chaintally.schemas import (
    LONG,
    STRING,
    TIMESTAMP,
    TRANSFER,
    TRANSFER_COLUMNS,
    schema,
)
from chaintally.sources.topic import POSITION, Topic, positions
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable, deduplicate_stream
from chaintally.warehouse.layout import Warehouse
from chaintally.warehouse.tables import LoadTable

TOPIC_FEED = "topic"
MAX_TIMELY_DELAY_SECONDS = 2 * HOUR

_POLL_SECONDS = 1
_ROUTED = schema(TRANSFER, appended_at=TIMESTAMP, delay_seconds=LONG, timeliness=STRING)


def _aggregate_positions(reached: DataFrame) -> DataFrame:
    return reached.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"), F.max("next_offset").alias("next_offset")
    )


class TopicConsumer(StreamJob):
    """Writes valid topic messages to the landing table and quarantines invalid ones.

    With ``dedupe``, each batch keeps only the last message received per event ID. Duplicates across
    batches are always written and are removed in staging.
    """

    def __init__(self, warehouse: Warehouse, dedupe: bool = True) -> None:
        super().__init__(warehouse.spark, warehouse.stream_path("consumer"))
        self.warehouse = warehouse
        self.dedupe = dedupe
        self._reached = BatchTable(
            self.spark, f"{self.path}/positions", POSITION, _aggregate_positions
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the batch once and write the landing and quarantine tables under its load ID."""
        if batch.isEmpty():
            self._reached.write_nothing(batch_id)
            return
        load_id = self.load_id(batch_id)
        with cached(judge_messages(batch)) as validated:
            self.warehouse.rejected_messages.append(
                rejected_messages(validated), load_id
            )
            transfers = extract_valid_transfers(validated)
            if self.dedupe:
                transfers = deduplicate_by_arrival(transfers)
            self.warehouse.land(transfers, TOPIC_FEED, load_id)
            self._reached.write(positions(validated), batch_id)

    def await_end_of(self, topic: Topic, timeout: timedelta) -> None:
        """Wait until the warehouse's consumer, in any process, has stored all current messages."""
        deadline = time.monotonic() + timeout.total_seconds()
        end_positions = topic.end().collect()
        while True:
            consumed = {
                partition: position
                for partition, *position in self._reached.read().collect()
            }
            lagging = sorted(
                partition
                for partition, *end in end_positions
                if any(
                    current < target
                    for current, target in zip(consumed.get(partition, (0, 0)), end)
                )
            )
            if not lagging:
                return
            if time.monotonic() >= deadline:
                raise GateFailed(
                    CONSUMER_GATE, f"partitions {lagging} are unread after {timeout}"
                )
            time.sleep(_POLL_SECONDS)

    def landed(self) -> DataFrame:
        """Return the landing rows ingested from the topic, with their message positions."""
        df = self.warehouse.landing.read().filter(col("feed") == TOPIC_FEED)
        return df.select(*TRANSFER_COLUMNS, *ARRIVAL_ORDER)

    def progress(self) -> DataFrame:
        """Return ingestion metrics and the next offset for each topic partition."""
        is_quarantined = isnotnull("verdict")
        return (
            union_all([self.landed(), self.warehouse.rejected_messages.read()])
            .groupBy("msg_partition")
            .agg(
                count_if(~is_quarantined).alias("landed_rows"),
                count_if(is_quarantined).alias("quarantined_rows"),
                count_distinct("event_id").alias("distinct_events"),
                total("amount_raw").alias("volume_raw"),
                (F.max("msg_offset") + 1).alias("next_offset"),
            )
        )


class StreamDeduplicator(StreamJob):
    """Deduplicates by event ID, keeping the first message received. Output is append-only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._events = LoadTable(spark, f"{path}/events", TRANSFER)

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Union transfers with a marker row per new event ID. The state store holds only IDs."""
        transfers = extract_valid_transfers(judge_messages(messages))
        new_ids = deduplicate_stream(transfers, ["event_id"]).withColumn(
            "is_new", lit(True)
        )
        return union_all([transfers, new_ids])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the first record received for each new event ID."""
        payload_columns = [name for name in TRANSFER_COLUMNS if name != "event_id"]
        earliest = F.min(
            when(isnull("is_new"), struct(*ARRIVAL_ORDER, *payload_columns))
        )
        events = batch.groupBy("event_id").agg(
            earliest.alias("first"), F.max("is_new").alias("new")
        )
        new_events = events.filter(col("new")).select("event_id", "first.*")
        self._events.append(lowercase_addresses(new_events), self.load_id(batch_id))

    def read(self) -> DataFrame:
        """Return all deduplicated events written so far."""
        return self._events.read().select(*TRANSFER_COLUMNS)


class EventTimeRouter(StreamJob):
    """Routes each valid message to an output based on its ``timeliness``.

    ``on_time`` is the main output and ``late`` the side output; ``undated`` and ``future`` hold
    events whose timestamps need repair. Each is a partition directory that can be read separately.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._outputs = LoadTable(
            spark, f"{path}/events", _ROUTED, partition_by=["timeliness"]
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Classify events against the broker append time, so routing is deterministic on replay."""
        delay = unix_seconds("appended_at") - unix_seconds("block_timestamp")
        timeliness = (
            when(~has_event_time(), "undated")
            .when(delay < 0, "future")
            .when(delay > MAX_TIMELY_DELAY_SECONDS, "late")
            .otherwise("on_time")
        )
        transfers = extract_valid_transfers(judge_messages(messages))
        return transfers.withColumns({"delay_seconds": delay, "timeliness": timeliness})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write all outputs in a single pass."""
        self._outputs.append(batch, self.load_id(batch_id))

    def output(self, timeliness: str) -> DataFrame:
        """Return the events routed to the given output."""
        return (
            self._outputs.read()
            .filter(col("timeliness") == timeliness)
            .select(*_ROUTED.names)
        )

    def summary(self) -> DataFrame:
        """Return the message count, volume and maximum delay per arrival day and output."""
        return (
            self._outputs.read()
            .groupBy(utc_day("appended_at").alias("arrival_day"), "timeliness")
            .agg(
                count("*").alias("message_count"),
                F.sum("amount_raw").alias("volume_raw"),
                F.max("delay_seconds").alias("max_delay_seconds"),
            )
        )
