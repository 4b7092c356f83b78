"""Builders for test input rows. All hashes, addresses and payloads are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.chain import DEFAULT_CONTRACT, TRANSFER_SIGNATURE
from chaintally.schemas import INPUT_TABLES, TRANSFER

MONDAY = datetime(2025, 1, 27, tzinfo=UTC)
ALICE, BOB, CAROL = ("0x" + digit * 40 for digit in "abc")


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (2025-01-27 00:00 UTC)."""
    return MONDAY + timedelta(**offset)


def address(number: int) -> str:
    """Return a zero-padded address that sorts in the same order as ``number``."""
    return f"0x{number:040x}"


def make_event_id(tx_hash: str, log_index: int) -> str:
    return hashlib.sha256(f"{tx_hash}:{log_index}".encode("utf-8")).hexdigest()


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = TRANSFER
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def transfer(
    event_id, sender=ALICE, receiver=BOB, amount=1_000_000, time=MONDAY, **other
) -> dict:
    return {
        "event_id": str(event_id),
        "tx_hash": "0xfeed",
        "log_index": 0,
        "block_number": 100,
        "block_timestamp": time,
        "from_address": sender,
        "to_address": receiver,
        "amount_raw": Decimal(amount),
        "ingested_at": at(hours=1),
        **other,
    }


def pad_address(account: str) -> str:
    return "0x" + account[2:].rjust(64, "0")


def log(tx_hash="0xfeed", block=100, amount=1_000_000, **other) -> dict:
    return {
        "tx_hash": tx_hash,
        "log_index": "0x1",
        "block_number": hex(block),
        "block_timestamp": hex(int(MONDAY.timestamp())),
        "topics": [TRANSFER_SIGNATURE, pad_address(ALICE), pad_address(BOB)],
        "log_data": f"0x{amount:064x}",
        "block_hash": "0xb10c",
        "address": DEFAULT_CONTRACT,
        "fetched_at": at(hours=1),
        **other,
    }


def header(block=100, time=MONDAY, **other) -> dict:
    return {
        "block_number": hex(block),
        "block_timestamp": hex(int(time.timestamp())),
        "block_hash": "0xb10c",
        "fetched_at": at(hours=1),
        **other,
    }


def poll(hour: float, head: int | None) -> dict:
    return {
        "polled_at": at(hours=hour),
        "head_block": None if head is None else hex(head),
    }


def payload(event_id="event", **overrides) -> dict:
    """Build a valid message payload, with optional field overrides."""
    return {
        **transfer(event_id),
        "event_id": event_id,
        "block_timestamp": int(MONDAY.timestamp()),
        "amount_raw": 1_000_000,
        "ingested_at": "2025-01-27T01:00:00",
        **overrides,
    }


def message(offset: int, value: dict | str | bytes | None, **other) -> dict:
    text = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_key": ALICE.encode(),
        "msg_value": text.encode() if isinstance(text, str) else text,
        "appended_at": at(hours=1, seconds=offset),
        **other,
    }


def to_rpc_log(row: dict) -> dict:
    """Convert a log row to a JSON-RPC log object."""
    return {
        "address": row["address"],
        "topics": row["topics"],
        "data": row["log_data"],
        "blockNumber": row["block_number"],
        "blockHash": row["block_hash"],
        "blockTimestamp": row["block_timestamp"],
        "transactionHash": row["tx_hash"],
        "logIndex": row["log_index"],
    }


def reply(request_id: int, body: list[dict] | str | None, attempt=1, **other) -> dict:
    """Build an RPC response row. A list of log rows is serialized as a valid JSON-RPC body."""
    if isinstance(body, list):
        body = json.dumps(
            {"jsonrpc": "2.0", "id": 1, "result": [to_rpc_log(row) for row in body]}
        )
    return {
        "request_id": request_id,
        "attempt": attempt,
        "start_block": 100,
        "end_block": 104,
        "http_status": 200,
        "body": body,
        "fetched_at": at(hours=2, seconds=attempt),
        **other,
    }


def event(tx_hash="0xfeed", **overrides) -> dict:
    """Build an indexer event for the same transfer as :func:`log`."""
    return {
        "tx_hash": tx_hash,
        "log_offset": 1,
        "block_height": 100,
        "block_signed_at": "2025-01-27T00:00:00Z",
        "raw_log_topics": log()["topics"],
        "raw_log_data": log()["log_data"],
        **overrides,
    }


def page_body(events: list[dict], has_more=None) -> dict:
    return {
        "data": {"items": events, "pagination": {"has_more": has_more}},
        "error": False,
    }


def page(scan_id: int, number: int, body: dict | str | None, **other) -> dict:
    return {
        "scan_id": scan_id,
        "page_number": number,
        "start_block": 100,
        "end_block": 199,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": at(hours=3, seconds=number),
        **other,
    }
