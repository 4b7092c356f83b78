"""Kafka and file-based implementations of the transfer topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from chaintally.schemas import INT, LONG, MESSAGE, schema
from chaintally.sources.folders import make_folder

PARTITIONS = 6
BATCH_MESSAGES = 20_000_000
POSITION = schema(msg_partition=INT, messages=LONG, next_offset=LONG)

_FILES_PER_BATCH = 20


class DeliveryError(RuntimeError):
    """Raised when some messages were not delivered to the topic."""


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def publish(self, messages: DataFrame) -> int:
        """Publish every ``msg_key``/``msg_value`` pair or raise, and return the message count."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""

    def end(self) -> DataFrame:
        """Return the :func:`positions` of a consumer that has read all current messages."""


def positions(messages: DataFrame) -> DataFrame:
    """Return the ``messages`` count and the ``next_offset`` for each partition."""
    return messages.groupBy("msg_partition").agg(
        count("*").alias("messages"), (F.max("msg_offset") + 1).alias("next_offset")
    )


def _observe_message_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count("*").alias("messages")), observation


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that needs no broker and supports one publisher at a time.

    Records per file are capped so that no micro-batch exceeds ``batch_messages``.
    """

    spark: SparkSession
    path: str
    partitions: int = PARTITIONS
    batch_messages: int = BATCH_MESSAGES

    def __post_init__(self) -> None:
        make_folder(self.spark, self.path)

    def publish(self, messages: DataFrame) -> int:
        """Append messages, hash-partitioned by key. Offsets increase but are not consecutive."""
        first_offset = self.read().agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]
        metadata_columns = {
            "msg_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "msg_offset": monotonically_increasing_id() + first_offset,
            "appended_at": current_timestamp(),
        }
        observed, observation = _observe_message_count(
            messages.withColumns(metadata_columns)
        )
        self.append(observed)
        delivered_count = self.read().filter(col("msg_offset") >= first_offset).count()
        if delivered_count != observation.get["messages"]:
            raise DeliveryError(
                f"Sent {observation.get['messages']} messages, but {delivered_count} arrived"
            )
        return delivered_count

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, e.g. from another topic."""
        records_per_file = max(self.batch_messages // _FILES_PER_BATCH, 1)
        writer = messages.select(*MESSAGE.names).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(MESSAGE).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the topic as a file stream."""
        max_files = min(_FILES_PER_BATCH, self.batch_messages)
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files)
        return reader.schema(MESSAGE).parquet(self.path)

    def end(self) -> DataFrame:
        """Return end positions. Counts track progress, as files are not read in offset order."""
        return positions(self.read())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, messages: DataFrame) -> int:
        """Send messages. The connector fails the job unless the brokers acknowledge them all."""
        observed, observation = _observe_message_count(
            messages.selectExpr("msg_key AS key", "msg_value AS value")
        )
        settings = self._settings({"topic": self.name, "kafka.acks": "all"})
        observed.write.format(self.connector).options(**settings).mode("append").save()
        return observation.get["messages"]

    def stream(self) -> DataFrame:
        """Subscribe. Offsets are stored in the query checkpoint and never committed ahead of it."""
        settings = self._settings(
            {"subscribe": self.name, "startingOffsets": "earliest"}
        )
        records = (
            self.spark.readStream.format(self.connector).options(**settings).load()
        )
        envelope = records.select("offset", "partition", "key", "value", "timestamp")
        return envelope.toDF(*MESSAGE.names)

    def end(self) -> DataFrame:
        """Return end offsets with zero counts, as partitions are ordered and messages expire."""
        settings = self._settings({"subscribe": self.name})
        records = self.spark.read.format(self.connector).options(**settings).load()
        offsets = records.select("partition", "offset").toDF(
            "msg_partition", "msg_offset"
        )
        return positions(offsets).withColumn("messages", lit(0))

    def _settings(self, operation_options: dict[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **operation_options,
            **self.options,
        }
