"""Source-to-target reconciliation of node responses against the landing table, by block range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    explode,
    from_json,
    isnull,
    lit,
    lower,
    size,
    transform,
    zeroifnull,
)

from chaintally.decoding.replies import select_final_attempts, judge_replies
from chaintally.functions.numerals import hex_to_uint32
from chaintally.operators.ordered import partition_ordered
from chaintally.operators.ranges import join_blocks_to_ranges
from chaintally.scratch import checkpoint

_REQUEST_COLUMNS = ("request_id", "start_block", "end_block")


def _event_key(tx_hash: Column, log_index: Column) -> Column:
    """Build an event's join key. Unlike the event id, it ignores the case of the hash."""
    return concat(log_index.cast("string"), lit(":"), lower(tx_hash))


def reconcile(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Count source, target, missing and extra events for each successful request."""
    requests = checkpoint(_reported_events(responses))
    first_block, last_block = requests.agg(
        F.min("start_block"), F.max("end_block")
    ).first()
    event_blocks = partition_ordered(
        landed.filter(col("block_number").between(first_block, last_block))
        .select(
            _event_key(col("tx_hash"), col("log_index")).alias("event"), "block_number"
        )
        .distinct(),
        ["block_number"],
        keys=["event"],
    )
    with_previous = event_blocks.max_before(
        previous_block=col("block_number")
    ).to_frame()

    source = size("events")
    target = zeroifnull("target")
    matched = zeroifnull("matched")
    return (
        requests.join(
            _count_landed_events(requests, with_previous), "request_id", "left"
        )
        .join(
            _count_matched_events(requests, event_blocks.to_frame()),
            "request_id",
            "left",
        )
        .select(
            *_REQUEST_COLUMNS,
            source.cast("long").alias("source_events"),
            target.alias("target_events"),
            (source - matched).alias("missing_events"),
            (target - matched).alias("extra_events"),
            ((source == matched) & (target == matched)).alias("reconciled"),
        )
    )


def _reported_events(responses: DataFrame) -> DataFrame:
    """Return the distinct ``events`` in each request's first successful response."""
    log_schema = "transactionHash string, logIndex string"
    logs = transform("items", lambda item: from_json(item, log_schema))
    events = transform(
        logs, lambda log: _event_key(log.transactionHash, hex_to_uint32(log.logIndex))
    )
    successful = judge_replies(responses).filter(col("outcome") == "ok")
    parsed = successful.withColumn(
        "events", array_distinct(array_compact(events))
    ).drop("items")
    return select_final_attempts(parsed).select(*_REQUEST_COLUMNS, "events")


def _count_landed_events(requests: DataFrame, event_blocks: DataFrame) -> DataFrame:
    """Count distinct landed events per range without joining individual events to ranges.

    An event that appears in multiple blocks is counted at its first block in the range, where
    ``previous_block`` is null or precedes the range. Only per-block counts need to be joined.
    """
    block_counts = event_blocks.groupBy("block_number", "previous_block").count()
    return (
        join_blocks_to_ranges(
            block_counts, requests.select(*_REQUEST_COLUMNS), col("block_number")
        )
        .filter(isnull("previous_block") | (col("previous_block") < col("start_block")))
        .groupBy("request_id")
        .agg(F.sum("count").alias("target"))
    )


def _count_matched_events(requests: DataFrame, event_blocks: DataFrame) -> DataFrame:
    """Count each request's source events that landed within its block range."""
    landed_in_range = (col("reported") == col("event")) & col("block_number").between(
        col("start_block"), col("end_block")
    )
    return (
        requests.select(*_REQUEST_COLUMNS, explode("events").alias("reported"))
        .join(event_blocks, landed_in_range, "left_semi")
        .groupBy("request_id")
        .agg(count("*").alias("matched"))
    )
