"""Live ingestion: from the node through the topic to the landing table and the marts."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.decoding.logs import (
    select_valid_transfers,
    validate_logs,
    rejected_logs,
)
from chaintally.decoding.messages import encode_messages
from chaintally.plans.polls import catch_up_spans
from chaintally.plans.spans import HOURLY, LATEST, LIVE_RANGE_SIZE, BlockSpan
from chaintally.quality.gates import check_freshness
from chaintally.scratch import checkpoint
from chaintally.sources.node import Node
from chaintally.sources.topic import Topic
from chaintally.streaming.consumers import TopicConsumer
from chaintally.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)

CONSUMER_TIMEOUT = timedelta(seconds=600)


def _publish(logs: DataFrame, topic: Topic, warehouse: Warehouse, load_id: str) -> int:
    validated_logs = validate_logs(logs)
    warehouse.rejected_logs.append(rejected_logs(validated_logs), load_id)
    published_count = topic.publish(
        encode_messages(select_valid_transfers(validated_logs))
    )
    logger.info("Published %d transfers for %s", published_count, load_id)
    return published_count


def _consume(topic: Topic, warehouse: Warehouse, wait: timedelta | None) -> None:
    """Drain the topic synchronously, or wait for a running consumer if ``wait`` is set."""
    consumer = TopicConsumer(warehouse, dedupe=False)
    if wait is None:
        consumer.drain(topic.stream())
    else:
        consumer.await_end_of(topic, wait)


def produce_range(
    node: Node,
    topic: Topic,
    warehouse: Warehouse,
    start_block: int,
    end_block: int,
    range_size: int = LIVE_RANGE_SIZE,
) -> int:
    """Publish one message per transfer in the span, quarantine invalid logs, and return the count.

    The span is fetched in ranges of ``range_size`` blocks. Raises ``ValueError`` if ``start_block``
    is greater than ``end_block``. Any message delivery failure fails the job.
    """
    span = BlockSpan(start_block, end_block)
    return _publish(node.scan(span, range_size), topic, warehouse, f"produce-{span}")


def ingest_latest(
    node: Node, topic: Topic, warehouse: Warehouse, wait: timedelta | None = None
) -> int:
    """Publish the five blocks below the chain head, drain the topic and rebuild the marts.

    Set ``wait`` if a consumer is already running; it is the timeout for that consumer to catch up.
    Returns the number of messages published. A failing stage raises, and later stages do not run.
    """
    span = LATEST.span(node.head())
    published_count = (
        produce_range(node, topic, warehouse, span.start, span.end) if span else 0
    )
    _consume(topic, warehouse, wait)
    warehouse.marts.rebuild(warehouse.landing.read())
    return published_count


def hourly_refresh(
    node: Node,
    topic: Topic,
    warehouse: Warehouse,
    now: datetime,
    *,
    wait: timedelta | None = None,
    range_size: int = LIVE_RANGE_SIZE,
    polls: DataFrame | None = None,
) -> int:
    """Ingest the last hour of blocks, then rebuild the marts subject to two quality gates.

    Catch-up runs for all ``polls`` (by default, those that are due) are batched so that each block
    is processed once. Set ``wait`` if a consumer is already running: the job waits up to that long
    for it without interrupting it. Raises ``GateFailed`` with the failing stage if the wait times
    out, the landing table is stale as of ``now`` or the new fact mart fails a test; the published
    marts are then left unchanged. Returns the number of messages published.
    """
    lookback = HOURLY.lookback_blocks(node.blocks_per_second)
    spans = checkpoint(catch_up_spans(polls or node.polls(), lookback))
    first_block, last_block = spans.agg(
        F.min("start_block"), F.max("end_block")
    ).first()
    published_count = 0
    if first_block is not None:
        load_id = f"hourly-{BlockSpan(first_block, last_block)}"
        published_count = _publish(
            node.scan_spans(spans, range_size), topic, warehouse, load_id
        )
    _consume(topic, warehouse, wait)
    check_freshness(warehouse.landing, now)
    warehouse.marts.rebuild(warehouse.landing.read(), tested=True)
    return published_count
