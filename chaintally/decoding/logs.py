"""Decode ERC-20 Transfer logs.

:func:`validate_logs` decodes each log's numeric fields once and records the first failed check.
:func:`select_valid_transfers` and :func:`rejected_logs` split its result, so each log appears in
exactly one output and a malformed log never fails a run.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    timestamp_seconds,
    when,
)

from chaintally.chain import DEFAULT_CONTRACT, TRANSFER_SIGNATURE
from chaintally.functions.identity import event_id, topic_to_address
from chaintally.functions.numerals import (
    hex_to_amount,
    hex_to_long,
    hex_to_uint32,
    is_hex,
)
from chaintally.functions.times import truncate_to_second
from chaintally.operators.frames import with_costly_columns
from chaintally.schemas import LOG_PAYLOAD, STRING, TIMESTAMP, schema

REJECTED_LOG_SCHEMA = schema(LOG_PAYLOAD, fetched_at=TIMESTAMP, reason=STRING)


def _has_transfer_signature() -> Column:
    return lower(get("topics", 0)).eqNullSafe(TRANSFER_SIGNATURE)


def filter_contract_logs(
    logs: DataFrame, contract: str = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the logs emitted by ``contract``, matching its address case-insensitively."""
    return logs.filter(lower("address") == contract.lower())


def filter_transfer_logs(
    logs: DataFrame, contract: str = DEFAULT_CONTRACT
) -> DataFrame:
    """Filter logs by contract and Transfer signature (the first topic), as a node would."""
    return filter_contract_logs(logs, contract).filter(_has_transfer_signature())


def validate_logs(logs: DataFrame, require_time: bool = False) -> DataFrame:
    """Add decoded numeric columns and a rejection ``reason``, which is null for valid transfers.

    A null timestamp defaults to the Unix epoch, the sentinel for an undated transfer. With
    ``require_time`` it is rejected as ``missing_field`` instead. An empty timestamp is ``bad_hex``.
    """
    timestamp_hex = coalesce("block_timestamp", lit(None if require_time else "0x0"))
    decoded_columns = {
        "decoded_index": hex_to_uint32("log_index"),
        "decoded_block": hex_to_long("block_number"),
        "decoded_seconds": hex_to_uint32(timestamp_hex),
        "decoded_amount": hex_to_amount("log_data"),
    }
    hex_fields = ["log_index", "block_number", "log_data", timestamp_hex]
    required_fields = ["tx_hash", get("topics", 1), get("topics", 2), *hex_fields]
    reason = (
        when(isnull("topics"), "missing_field")
        .when(size("topics") < 3, "too_few_topics")
        .when(~_has_transfer_signature(), "not_transfer")
        .when(reduce(or_, map(isnull, required_fields)), "missing_field")
        .when(reduce(and_, map(isnotnull, decoded_columns)), None)
        .when(~reduce(and_, map(is_hex, hex_fields)), "bad_hex")
        .when(isnull("decoded_amount"), "amount_overflow")
        .otherwise("out_of_range")
    )
    return with_costly_columns(logs, **decoded_columns).withColumn("reason", reason)


def select_valid_transfers(
    validated_logs: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one typed transfer per valid log, plus ``extra_columns``, without deduplicating."""
    return validated_logs.filter(isnull("reason")).select(
        event_id(col("tx_hash"), col("decoded_index")).alias("event_id"),
        "tx_hash",
        col("decoded_index").alias("log_index"),
        col("decoded_block").alias("block_number"),
        timestamp_seconds("decoded_seconds").alias("block_timestamp"),
        topic_to_address(get("topics", 1)).alias("from_address"),
        topic_to_address(get("topics", 2)).alias("to_address"),
        col("decoded_amount").alias("amount_raw"),
        truncate_to_second("fetched_at").alias("ingested_at"),
        *extra_columns,
    )


def rejected_logs(validated_logs: DataFrame) -> DataFrame:
    """Return the invalid logs with their original payload and rejection reason."""
    return validated_logs.filter(isnotnull("reason")).select(*REJECTED_LOG_SCHEMA.names)


def decode_transfers(logs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Decode ``logs`` into transfers, discarding invalid logs."""
    return select_valid_transfers(validate_logs(logs), *extra_columns)
