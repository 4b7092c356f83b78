"""The wire format of the transfer topic: one JSON object per transfer, keyed by sender."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    isnotnull,
    struct,
    timestamp_seconds,
    to_json,
    try_validate_utf8,
    unix_seconds,
    when,
)

from chaintally.functions.json_limits import rewrite_for_parser_limits
from chaintally.functions.numerals import parse_digits
from chaintally.functions.strict_json import (
    has_fields,
    has_string_fields,
    is_json_object,
    mask_unreadable_integers,
)
from chaintally.functions.times import (
    format_iso_time,
    parse_iso_time,
    truncate_to_second,
)
from chaintally.operators.frames import with_costly_columns
from chaintally.operators.ordered import with_row_index
from chaintally.schemas import MESSAGE, STRING, TRANSFER_COLUMNS, schema
from chaintally.scratch import checkpoint

ARRIVAL_ORDER = ("appended_at", "msg_partition", "msg_offset")
FLUSH_SIZE = 1000
REJECTED_MESSAGE_SCHEMA = schema(MESSAGE, verdict=STRING)

_STRING_FIELDS = ("event_id", "tx_hash", "from_address", "to_address")
_NUMERIC_FIELDS = ("log_index", "block_number", "block_timestamp", "amount_raw")

# Read numeric fields as strings too, to avoid losing precision.
_RAW_FIELDS_SCHEMA = schema(**dict.fromkeys(TRANSFER_COLUMNS, STRING))

# Fast path for typical producer output: a flat object of simple ASCII strings, with unquoted
# integers only in numeric fields. A message that matches can skip the slower JSON checks.
_SIMPLE_NUMERIC_FIELD_PATTERN = (
    rf'"(?:{"|".join(_NUMERIC_FIELDS)})": ?(?:0|[1-9]\d{{0,37}}+)'
)
_SIMPLE_FIELD_PATTERN = (
    rf'(?:"\w{{1,99}}+": ?"[\w:.+-]*+"|{_SIMPLE_NUMERIC_FIELD_PATTERN})'
)
_SIMPLE_MESSAGE_PATTERN = (
    rf"\A\{{{_SIMPLE_FIELD_PATTERN}(?:, ?{_SIMPLE_FIELD_PATTERN})*+\}}\z"
)


def to_wire_types(transfers: DataFrame) -> DataFrame:
    """Convert ``block_timestamp`` to epoch seconds and ``ingested_at`` to an ISO string in UTC."""
    return transfers.withColumns(
        {
            "block_timestamp": unix_seconds("block_timestamp"),
            "ingested_at": format_iso_time("ingested_at"),
        }
    )


def encode_messages(transfers: DataFrame) -> DataFrame:
    """Serialize transfers to ``msg_key`` and ``msg_value``. Amounts are exact and unquoted."""
    return to_wire_types(transfers).select(
        col("from_address").cast("binary").alias("msg_key"),
        to_json(struct(*TRANSFER_COLUMNS)).cast("binary").alias("msg_value"),
    )


def _cast_fields(fields: Column) -> dict[str, Column]:
    """Cast each field to its landing table type. Invalid or out-of-range values become null."""

    def parse_uint32(name: str) -> Column:
        value = parse_digits(fields[name], "long")
        return when(value < 2**32, value)

    return {
        **{name: fields[name] for name in _STRING_FIELDS},
        "log_index": parse_uint32("log_index"),
        "block_number": parse_digits(fields["block_number"], "long"),
        "block_timestamp": timestamp_seconds(parse_uint32("block_timestamp")),
        "amount_raw": parse_digits(fields["amount_raw"], "decimal(38,0)"),
        "ingested_at": truncate_to_second(parse_iso_time(fields["ingested_at"])),
    }


def judge_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages, adding a ``verdict`` and the transfer columns.

    The transfer columns are only meaningful when the verdict is ``valid``. The other verdicts are
    ``not_object`` (not a single UTF-8 JSON object), ``missing_field`` and ``bad_value`` (a field
    does not fit the landing table schema). Only invalid messages retain their ``msg_value``, which
    halves the size of the result.
    """
    raw_text = col("msg_value").cast("string")
    text = col("text")
    is_simple = col("is_plain")
    sanitized_text = mask_unreadable_integers(
        try_validate_utf8(raw_text), _NUMERIC_FIELDS
    )
    parsed = (
        messages.withColumn("is_plain", raw_text.rlike(_SIMPLE_MESSAGE_PATTERN))
        .withColumn("text", when(is_simple, raw_text).otherwise(sanitized_text))
        .withColumn("text", rewrite_for_parser_limits(text))
        .withColumn("members", from_json(text, _RAW_FIELDS_SCHEMA))
    )
    typed = with_costly_columns(parsed, **_cast_fields(col("members")))
    all_fields_parsed = reduce(and_, map(isnotnull, TRANSFER_COLUMNS))
    verdict = (
        when(all_fields_parsed & is_simple, "valid")
        .when(~is_json_object(text), "not_object")
        .when(all_fields_parsed & has_string_fields(text, *_STRING_FIELDS), "valid")
        .when(has_fields(text, *TRANSFER_COLUMNS), "bad_value")
        .otherwise("missing_field")
    )
    return (
        with_costly_columns(typed, verdict=verdict)
        .withColumn("msg_value", when(~is_valid(), col("msg_value")))
        .select(*messages.columns, "verdict", *TRANSFER_COLUMNS)
    )


def is_valid() -> Column:
    """Return whether a message passed validation."""
    return col("verdict") == "valid"


def extract_valid_transfers(validated_messages: DataFrame) -> DataFrame:
    """Return the transfers from valid messages, along with their arrival order columns."""
    return validated_messages.filter(is_valid()).select(
        *TRANSFER_COLUMNS, *ARRIVAL_ORDER
    )


def rejected_messages(validated_messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their original payload and ``verdict``."""
    return validated_messages.filter(~is_valid()).select(*REJECTED_MESSAGE_SCHEMA.names)


def deduplicate_by_arrival(
    transfers: DataFrame, keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Keep the latest row per key by arrival order, with the key's row count as ``copies``."""
    payload = [
        name for name in transfers.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    return (
        transfers.groupBy(*keys)
        .agg(
            F.max(struct(*ARRIVAL_ORDER, *payload)).alias("last"),
            count("*").alias("copies"),
        )
        .select(*keys, "last.*", "copies")
    )


def deduplicate_per_flush(
    transfers: DataFrame, flush_size: int = FLUSH_SIZE
) -> DataFrame:
    """Keep the latest row per event ID within each batch of ``flush_size`` consecutive rows."""
    # Row indexing samples its input first, so checkpoint to avoid parsing every message twice.
    indexed = with_row_index(checkpoint(transfers), ARRIVAL_ORDER, "position")
    batched = indexed.withColumn("flush_number", expr(f"position div {flush_size}"))
    return deduplicate_by_arrival(
        batched.drop("position"), ["flush_number", "event_id"]
    )
