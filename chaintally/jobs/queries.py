"""End-to-end jobs that replay a data directory's recorded feeds into a scratch warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from chaintally.chain import DEFAULT_CONTRACT
from chaintally.concurrency import run_together
from chaintally.decoding.logs import filter_contract_logs, validate_logs
from chaintally.decoding.messages import (
    judge_messages,
    to_wire_types,
    extract_valid_transfers,
)
from chaintally.functions.numerals import hex_to_long
from chaintally.functions.times import get_max_timestamp, utc_day
from chaintally.jobs import ingest
from chaintally.jobs.backfill import backfill_indexer, backfill_node
from chaintally.jobs.loads import IndexerLoad, NodeLoad
from chaintally.jobs.retry import retry_from_node, summarize_retry_progress
from chaintally.operators.frames import empty_frame
from chaintally.plans.polls import get_latest_successful_poll
from chaintally.plans.recovery import parse_failure_lines, retry_plan
from chaintally.plans.spans import LIVE_RANGE_SIZE, BlockSpan
from chaintally.quality import audits
from chaintally.quality.gates import FRESHNESS_GATE, GateFailed
from chaintally.schemas import BLOCK_RANGE, LOG_PAYLOAD, TRANSFER_COLUMNS, schema
from chaintally.scratch import materialize, scratch_path
from chaintally.sources.indexer import RecordedIndexer
from chaintally.sources.node import BACKFILL_ATTEMPTS, Node, RecordedNode
from chaintally.sources.tables import read_table, stream_table
from chaintally.sources.topic import BATCH_MESSAGES, FolderTopic
from chaintally.streaming.consumers import TOPIC_FEED, TopicConsumer
from chaintally.streaming.follower import CHAIN_FEED
from chaintally.warehouse.conflicts import RESOLVED, FeedResolution
from chaintally.warehouse.landing import summarize_feeds
from chaintally.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(spark, read_table(spark, data_dir, "raw_transfers"))


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_path(spark, "topic"))


def scan_logs_by_range(
    spark: SparkSession,
    data_dir: str,
    contract: str = DEFAULT_CONTRACT,
    span: BlockSpan | None = None,
    range_size: int = LIVE_RANGE_SIZE,
    node: Node | None = None,
) -> DataFrame:
    """Return a contract's Transfer logs with their request ranges.

    ``span`` defaults to the first recorded block through the chain head. The default ``node``
    replays the recording in ``data_dir``. A live ``RpcNode`` sends one request per range and
    aborts after a request fails four times.
    """
    output_schema = schema(BLOCK_RANGE, LOG_PAYLOAD)
    node = node or RecordedNode(spark, data_dir, contract)
    if span is None:
        recorded_logs = read_table(spark, data_dir, "rpc_logs")
        first_block = recorded_logs.agg(F.min(hex_to_long("block_number"))).first()[0]
        head = node.head()
        if first_block is None or head is None or first_block > head:
            return empty_frame(spark, output_schema)
        span = BlockSpan(first_block, head)
    return node.scan(span, range_size).select(*output_schema.names)


def produce_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every transfer from block 0 to the head to a new topic, and read the topic back."""
    node = RecordedNode(spark, data_dir)
    topic = _create_scratch_topic(spark)
    head = node.head()
    if head is not None:
        ingest.produce_range(node, topic, Warehouse.scratch(spark), 0, head)
    messages = to_wire_types(judge_messages(topic.read()))
    return messages.select(col("msg_key").cast("string"), *TRANSFER_COLUMNS)


def ingest_latest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest blocks and the topic backlog once, and return the daily mart."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    topic = _create_scratch_topic(spark)
    topic.append(read_table(spark, data_dir, "transfer_messages"))
    ingest.ingest_latest(RecordedNode(spark, data_dir), topic, warehouse)
    return warehouse.marts.current().daily.read()


def _refresh_unless_stale(*args, **kwargs) -> None:
    try:
        ingest.hourly_refresh(*args, **kwargs)
    except GateFailed as exc:
        if exc.stage != FRESHNESS_GATE:
            raise
        logger.error("No mart was published. %s", exc)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all hourly runs and return the hourly mart, empty if data is stale at the last run."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    node = RecordedNode(spark, data_dir)
    if now := get_max_timestamp(node.polls(), "polled_at"):
        _refresh_unless_stale(node, _create_scratch_topic(spark), warehouse, now)
    return warehouse.marts.current().hourly.read()


def refresh_beside_consumer(
    spark: SparkSession, data_dir: str, batch_messages: int = BATCH_MESSAGES
) -> DataFrame:
    """Run an hourly refresh with a running consumer; return daily row counts and mart metrics."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    node = RecordedNode(spark, data_dir)
    topic = FolderTopic(
        spark, scratch_path(spark, "topic"), batch_messages=batch_messages
    )
    topic.append(read_table(spark, data_dir, "transfer_messages"))
    poll = get_latest_successful_poll(node.polls())
    timeout = ingest.CONSUMER_TIMEOUT
    consumer = TopicConsumer(warehouse, dedupe=False).start(
        topic.stream(), interval="1 second"
    )
    try:
        if now := get_max_timestamp(poll, "polled_at"):
            _refresh_unless_stale(node, topic, warehouse, now, wait=timeout, polls=poll)
        consumer.processAllAvailable()
    finally:
        consumer.stop()

    mart_version = warehouse.marts.current()
    metric_columns = ("transfer_count", "volume_tokens")
    consumed_count = count_if(col("feed") == TOPIC_FEED)
    return (
        mart_version.covered(warehouse.landing.read())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(count("*").alias("landed_rows"), consumed_count.alias("consumed_rows"))
        .join(mart_version.daily.read().select("day", *metric_columns), "day", "left")
        .withColumns({name: zeroifnull(name) for name in metric_columns})
    )


def backfill_from_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all recorded node responses and return the new landing table rows."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    report = backfill_node(RecordedNode(spark, data_dir), warehouse, scope=None)
    return warehouse.landing.read_load(report.load_id).select(*TRANSFER_COLUMNS)


def backfill_from_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all recorded indexer scans and return the new landing table rows."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    indexer = RecordedIndexer(spark, data_dir)
    node = RecordedNode(spark, data_dir)
    report = backfill_indexer(indexer, node, warehouse, scope=None)
    return warehouse.landing.read_load(report.load_id).select(*TRANSFER_COLUMNS)


def failed_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges that failed in a node backfill, with the failure time and reason."""
    load = NodeLoad.fetch(RecordedNode(spark, data_dir), span=None)
    ledger = Warehouse.scratch(spark).failures
    ledger.record(load.failed_ranges())
    request_id = col("unit_id").alias("request_id")
    return ledger.read().select(request_id, *BLOCK_RANGE.names, "failed_at", "reason")


def fetch_failure_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed node ranges and indexer scans, with status and provider error message."""
    ledger = Warehouse.scratch(spark).failures
    ledger.record(
        NodeLoad.fetch(RecordedNode(spark, data_dir), span=None).failed_ranges()
    )
    ledger.record(
        IndexerLoad.fetch(RecordedIndexer(spark, data_dir), span=None).failed_ranges()
    )
    return ledger.read()


def retry_failed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the ranges in the failure log three times and report recovered and pending blocks."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    failures = parse_failure_lines(read_table(spark, data_dir, "failure_lines"))
    plan = materialize(retry_plan(failures), "retry-plan")
    for attempt in range(1, BACKFILL_ATTEMPTS + 1):
        node = RecordedNode(spark, data_dir, attempt=attempt)
        retry_from_node(
            node, warehouse, plan, rebuild_marts=attempt == BACKFILL_ATTEMPTS
        )
    return summarize_retry_progress(plan, warehouse, NodeLoad.SOURCE)


def backfill_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load metrics for a backfill from all recorded node responses."""
    return NodeLoad.fetch(RecordedNode(spark, data_dir), span=None).summary()


def _land_recorded_feeds(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the topic and both backfills concurrently, and return the full landing table."""
    spark = warehouse.spark
    messages = judge_messages(read_table(spark, data_dir, "transfer_messages"))
    run_together(
        spark,
        lambda: warehouse.land(
            extract_valid_transfers(messages), TOPIC_FEED, "topic-all"
        ),
        lambda: NodeLoad.fetch(RecordedNode(spark, data_dir), span=None).store(
            warehouse
        ),
        lambda: IndexerLoad.fetch(RecordedIndexer(spark, data_dir), span=None).store(
            warehouse
        ),
    )
    return warehouse.landing.read()


def land_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history, the topic and both backfills into one table; summarize each feed by month."""
    warehouse = Warehouse.scratch(spark)
    warehouse.import_history(read_table(spark, data_dir, "raw_transfers"))
    return summarize_feeds(_land_recorded_feeds(warehouse, data_dir))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often shared events differ between history, the topic and the backfills."""
    landed = _land_recorded_feeds(
        _create_warehouse_with_history(spark, data_dir), data_dir
    )
    return audits.feed_agreement(landed)


def resolve_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical row per event, with the selected feed and the conflicting fields."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    resolution = FeedResolution(spark, f"{warehouse.root}/feed_resolution")
    resolution.rebuild(_land_recorded_feeds(warehouse, data_dir))
    return resolution.resolved.read().select(*RESOLVED.names)


def rollups_follow_every_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, fetched logs and both backfills on top of history; return both rollups."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    messages = stream_table(spark, data_dir, "transfer_messages")
    logs = validate_logs(filter_contract_logs(read_table(spark, data_dir, "rpc_logs")))
    run_together(
        spark,
        lambda: TopicConsumer(warehouse, dedupe=False).drain(messages),
        lambda: warehouse.land_logs(logs, CHAIN_FEED, "fetched-logs"),
        lambda: NodeLoad.fetch(RecordedNode(spark, data_dir), span=None).store(
            warehouse
        ),
        lambda: IndexerLoad.fetch(RecordedIndexer(spark, data_dir), span=None).store(
            warehouse
        ),
    )
    return warehouse.rollups.read()
