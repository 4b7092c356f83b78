"""Decoding queries over the recorded feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, when

from chaintally.chain import DEFAULT_CONTRACT
from chaintally.decoding import headers, logs, messages, pages, reorgs, replies
from chaintally.functions.numerals import hex_to_long, hex_to_uint32
from chaintally.plans.polls import get_max_head
from chaintally.schemas import LOG_PAYLOAD
from chaintally.scratch import checkpoint, scratch_path
from chaintally.sources.tables import read_table
from chaintally.warehouse.layout import Warehouse
from chaintally.warehouse.tables import Table


def decode_transfer_logs(
    spark: SparkSession, data_dir: str, contract: str = DEFAULT_CONTRACT
) -> DataFrame:
    """Decode the contract's Transfer logs into typed rows with exact amounts and event IDs."""
    raw_logs = read_table(spark, data_dir, "rpc_logs")
    return logs.decode_transfers(logs.filter_contract_logs(raw_logs, contract))


def quarantine_logs(
    spark: SparkSession, data_dir: str, contract: str = DEFAULT_CONTRACT
) -> DataFrame:
    """Quarantine the contract's undecodable logs and return them with their rejection reasons."""
    validated_logs = logs.validate_logs(
        logs.filter_contract_logs(read_table(spark, data_dir, "rpc_logs"), contract)
    )
    quarantine = Warehouse.scratch(spark).rejected_logs
    quarantine.append(logs.rejected_logs(validated_logs), "recorded")
    return quarantine.read().select(*logs.REJECTED_LOG_SCHEMA.names)


def repair_block_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs, with missing timestamps filled in from block headers."""
    filled_logs = headers.fill_missing_timestamps(
        read_table(spark, data_dir, "rpc_logs").drop(
            "topics", "log_data", "address", "block_hash"
        ),
        read_table(spark, data_dir, "block_headers"),
    )
    return filled_logs.select(
        "tx_hash",
        "log_index",
        hex_to_long("block_number").alias("block_number"),
        timestamp_seconds(hex_to_uint32("block_timestamp")).alias("block_timestamp"),
        "time_source",
    )


def header_lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch blocks with missing timestamps into header requests of 100 and flag resolved blocks."""
    lookup_blocks = headers.find_blocks_missing_timestamps(
        read_table(spark, data_dir, "rpc_logs")
    )
    flagged_blocks = headers.with_resolved_flag(
        headers.with_request_batches(lookup_blocks),
        read_table(spark, data_dir, "block_headers"),
    )
    return flagged_blocks.select(
        "block_number", "batch_number", "logs_waiting", "resolved"
    )


def unresolved_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that have missing log timestamps and no valid header to fill them from."""
    lookup_blocks = headers.find_blocks_missing_timestamps(
        read_table(spark, data_dir, "rpc_logs")
    )
    return headers.filter_unresolved_blocks(
        lookup_blocks, read_table(spark, data_dir, "block_headers")
    )


def unpack_node_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode node responses into logs, keeping one outcome row for each response without logs."""
    validated_responses = replies.judge_replies(
        read_table(spark, data_dir, "rpc_responses")
    )
    return replies.extract_response_logs(validated_responses, keep_empty=True).select(
        "request_id", "attempt", "item_number", "outcome", *LOG_PAYLOAD.names
    )


def walk_indexer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexer scan's final status, end page and item count through that page."""
    return pages.summarize_scans(
        pages.judge_pages(read_table(spark, data_dir, "indexer_pages"))
    )


def normalize_indexer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the events from all valid indexer pages to the node log schema."""
    validated_pages = pages.judge_pages(read_table(spark, data_dir, "indexer_pages"))
    return pages.extract_page_logs(validated_pages).drop("fetched_at")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every topic message and quarantine the invalid ones."""
    validated_messages = messages.judge_messages(
        read_table(spark, data_dir, "transfer_messages")
    )
    results = checkpoint(
        validated_messages.select(*messages.REJECTED_MESSAGE_SCHEMA.names, "event_id")
    )
    quarantine = Warehouse.scratch(spark).rejected_messages
    quarantine.append(messages.rejected_messages(results), "recorded")
    event_id = when(messages.is_valid(), col("event_id")).alias("event_id")
    return results.select("msg_partition", "msg_offset", "verdict", event_id)


def dedupe_flush_batches(
    spark: SparkSession, data_dir: str, flush_size: int = messages.FLUSH_SIZE
) -> DataFrame:
    """Deduplicate valid messages by event ID within each flush batch."""
    validated_messages = messages.judge_messages(
        read_table(spark, data_dir, "transfer_messages")
    )
    transfers = messages.extract_valid_transfers(validated_messages).select(
        "event_id", "amount_raw", *messages.ARRIVAL_ORDER
    )
    return messages.deduplicate_per_flush(transfers, flush_size).drop("appended_at")


def reorg_corrected_transfers(
    spark: SparkSession, data_dir: str, depth: int = reorgs.FINALITY_DEPTH
) -> DataFrame:
    """Return each decoded transfer's finality and write the non-orphaned transfers to a table."""
    finality_df = checkpoint(
        reorgs.with_finality(
            logs.filter_contract_logs(read_table(spark, data_dir, "rpc_logs")),
            read_table(spark, data_dir, "block_headers"),
            get_max_head(read_table(spark, data_dir, "chain_heads")),
            depth,
        )
    )
    corrected_table = Table(
        spark, scratch_path(spark, "corrected-transfers"), finality_df.schema
    )
    corrected_table.replace(reorgs.drop_orphaned_transfers(finality_df))
    return finality_df
