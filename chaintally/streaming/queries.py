"""Queries that run the streaming jobs to completion on the recorded tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.decoding.messages import deduplicate_by_arrival
from chaintally.schemas import TRANSFER_COLUMNS
from chaintally.scratch import scratch_path
from chaintally.sources.node import RecordedNode
from chaintally.sources.tables import read_table, stream_table
from chaintally.streaming.balances import AddressBalances
from chaintally.streaming.consumers import (
    EventTimeRouter,
    StreamDeduplicator,
    TopicConsumer,
)
from chaintally.streaming.drill import simulate_crash_recovery
from chaintally.streaming.follower import ChainFollower
from chaintally.streaming.header_join import LogHeaderJoin
from chaintally.streaming.reorg_marts import ReorgAwareMarts
from chaintally.streaming.replay import replay
from chaintally.streaming.rollups import DailyRollup, HourlyRollup, SlidingVolume
from chaintally.streaming.sessions import SenderSessions
from chaintally.warehouse.layout import Warehouse


def consume_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty landing table and return the last row received per event."""
    consumer = TopicConsumer(Warehouse.scratch(spark))
    consumer.drain(stream_table(spark, data_dir, "transfer_messages"))
    return deduplicate_by_arrival(consumer.landed()).select(
        *TRANSFER_COLUMNS, "msg_partition", "msg_offset"
    )


def consume_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition progress after recovering from a crash between write and commit."""
    messages = read_table(spark, data_dir, "transfer_messages")
    return simulate_crash_recovery(messages, Warehouse.scratch(spark))


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, keeping the first message received for each event."""
    job = StreamDeduplicator(spark, scratch_path(spark, "replay-filter"))
    replay(job, read_table(spark, data_dir, "transfer_messages"), arrival="appended_at")
    return job.read()


def stream_event_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of messages routed as on time, late, undated or future-dated."""
    job = EventTimeRouter(spark, scratch_path(spark, "event-times"))
    job.drain(stream_table(spark, data_dir, "transfer_messages"))
    return job.summary()


def stream_follow_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous block spans read between polls, with ingestion metrics for each."""
    node = RecordedNode(spark, data_dir)
    follower = ChainFollower(node, Warehouse.scratch(spark))
    replay(follower, node.polls(), arrival="polled_at", count=2)
    return follower.progress()


def stream_log_header_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join logs with missing timestamps to their block headers fetched within two hours."""
    logs = read_table(spark, data_dir, "rpc_logs").select(*LogHeaderJoin.LOG_COLUMNS)
    headers = read_table(spark, data_dir, "block_headers").drop("block_hash")
    job = LogHeaderJoin(spark, scratch_path(spark, "header-join"))
    replay(job, logs, headers, arrival="fetched_at")
    return job.read()


def carry_reorgs_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract reorged transfers from the fact table and return the daily mart with finality."""
    head = RecordedNode(spark, data_dir).head()
    job = ReorgAwareMarts(spark, scratch_path(spark, "reorg-marts"), head)
    inputs = [
        read_table(spark, data_dir, name) for name in ("rpc_logs", "block_headers")
    ]
    replay(job, *inputs, arrival="fetched_at")
    return job.daily.read()


def _replay_landing_table(
    spark: SparkSession, data_dir: str, job_type: type
) -> DataFrame:
    """Replay the landing table through a new job in ingestion order and return its result."""
    job = job_type(spark, scratch_path(spark, "stream"))
    columns = dict.fromkeys([*job.INPUT_COLUMNS, "ingested_at"])
    raw_transfers = read_table(spark, data_dir, "raw_transfers")
    replay(job, raw_transfers.select(*columns), arrival="ingested_at")
    return job.read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly rollup in raw units, with approximate sender counts."""
    return _replay_landing_table(spark, data_dir, HourlyRollup)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily rollup in raw units, with exact sender counts."""
    return _replay_landing_table(spark, data_dir, DailyRollup)


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated count and volume over one-hour windows sliding every 15 minutes."""
    return _replay_landing_table(spark, data_dir, SlidingVolume)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's transfers, allowing gaps of up to 30 minutes within a session."""
    return _replay_landing_table(spark, data_dir, SenderSessions)


def stream_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance of each address, retracting transfers superseded by a newer version."""
    return _replay_landing_table(spark, data_dir, AddressBalances)
