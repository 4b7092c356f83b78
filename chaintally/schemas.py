"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(StringType())
TIMESTAMP = TimestampType()
RAW_AMOUNT = DecimalType(38, 0)
TOKEN_AMOUNT = DecimalType(38, 6)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSFER = schema(
    event_id=STRING,
    tx_hash=STRING,
    log_index=LONG,
    block_number=LONG,
    block_timestamp=TIMESTAMP,
    from_address=STRING,
    to_address=STRING,
    amount_raw=RAW_AMOUNT,
    ingested_at=TIMESTAMP,
)
TRANSFER_COLUMNS = tuple(TRANSFER.names)

MESSAGE = schema(
    msg_offset=LONG,
    msg_partition=INT,
    msg_key=BINARY,
    msg_value=BINARY,
    appended_at=TIMESTAMP,
)

# Log fields required by the decoder, regardless of source. Numbers are hex strings.
LOG_PAYLOAD = schema(
    tx_hash=STRING,
    log_index=STRING,
    block_number=STRING,
    block_timestamp=STRING,
    topics=STRINGS,
    log_data=STRING,
)
LOG = schema(LOG_PAYLOAD, block_hash=STRING, address=STRING, fetched_at=TIMESTAMP)

BLOCK_HEADER = schema(
    block_number=STRING, block_timestamp=STRING, block_hash=STRING, fetched_at=TIMESTAMP
)

BLOCK_RANGE = schema(start_block=LONG, end_block=LONG)
HTTP_REPLY = schema(http_status=INT, body=STRING, fetched_at=TIMESTAMP)
NODE_REPLY = schema(schema(request_id=LONG, attempt=INT), BLOCK_RANGE, HTTP_REPLY)
INDEXER_PAGE = schema(schema(scan_id=LONG, page_number=INT), BLOCK_RANGE, HTTP_REPLY)

CHAIN_HEAD = schema(polled_at=TIMESTAMP, head_block=STRING, error_text=STRING)
FAILURE_LINE = schema(line_text=STRING)
ADDRESS_LABEL = schema(address=STRING, label=STRING, labeled_at=TIMESTAMP)

INPUT_TABLES = {
    "raw_transfers": TRANSFER,
    "transfer_messages": MESSAGE,
    "rpc_logs": LOG,
    "block_headers": BLOCK_HEADER,
    "rpc_responses": NODE_REPLY,
    "indexer_pages": INDEXER_PAGE,
    "chain_heads": CHAIN_HEAD,
    "failure_lines": FAILURE_LINE,
    "address_labels": ADDRESS_LABEL,
}
