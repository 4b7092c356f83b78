"""Sessionization of sender activity. Late rows may extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lower, unix_seconds

from chaintally.functions.amounts import sum_tokens
from chaintally.functions.times import MINUTE, floor_time, has_event_time
from chaintally.marts.models import filter_nonzero
from chaintally.schemas import LONG, STRING, TIMESTAMP, TOKEN_AMOUNT, schema
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable, deduplicate_stream

SESSION_GAP_SECONDS = 30 * MINUTE

SESSION = schema(
    sender=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    transfer_count=LONG,
    volume_tokens=TOKEN_AMOUNT,
)


def build_partial_sessions(payments: DataFrame) -> DataFrame:
    """Aggregate payments into one partial session per sender and time bucket.

    Buckets are as long as the session gap, so a partial session never needs splitting. The number
    of partial sessions per sender is bounded by the time range, even for a hot key.
    """
    time_bucket = floor_time("block_timestamp", SESSION_GAP_SECONDS).alias("period")
    partial_sessions = payments.groupBy("sender", time_bucket).agg(
        F.min("block_timestamp").alias("first_at"),
        F.max("block_timestamp").alias("last_at"),
        count("*").alias("transfer_count"),
        sum_tokens().alias("volume_tokens"),
    )
    return partial_sessions.drop("period")


def merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each sender's partial sessions that overlap or are at most the session gap apart."""
    sender_window = Window.partitionBy("sender").orderBy("first_at")
    previous_end = F.max("last_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("first_at") - unix_seconds(previous_end)
    return (
        fragments.withColumn("follows_break", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("follows_break").over(sender_window))
        .groupBy("sender", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("transfer_count").alias("transfer_count"),
            F.sum("volume_tokens").alias("volume_tokens"),
        )
        .drop("session")
    )


class SenderSessions(StreamJob):
    """Maintains sessions per sender, including open sessions.

    Spark's built-in session window needs a watermark to emit results, and would drop late rows.
    """

    INPUT_COLUMNS = ("event_id", "block_timestamp", "from_address", "amount_raw")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._sessions = BatchTable(spark, f"{path}/sessions", SESSION, merge_sessions)

    def prepare(self, landed: DataFrame) -> DataFrame:
        """Keep non-zero payments with an event time and deduplicate them."""
        payments = (
            filter_nonzero(landed)
            .filter(has_event_time())
            .withColumn("sender", lower("from_address"))
        )
        return deduplicate_stream(
            payments, ["sender", "event_id", "block_timestamp", "amount_raw"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's partial sessions."""
        self._sessions.write(build_partial_sessions(batch), batch_id)

    def read(self) -> DataFrame:
        """Return all sessions so far."""
        return self._sessions.read()
