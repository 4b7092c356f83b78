"""Fuzz test comparing message validation with Python's JSON parser on mutated messages."""

import json
import re
from collections import Counter
from datetime import datetime
from random import Random

from chaintally.decoding.messages import judge_messages
from chaintally.schemas import MESSAGE, TRANSFER_COLUMNS
from tests.builders import make_dataframe, message, payload
from tests.support import collect_sorted_tuples

LIMITS = {
    "log_index": 2**32,
    "block_number": 2**63,
    "block_timestamp": 2**32,
    "amount_raw": 10**38,
}
STRING_FIELDS = ("event_id", "tx_hash", "from_address", "to_address", "ingested_at")
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
MUTATION_BYTES = [bytes([byte]) for byte in b"\"'\\{}[],: \t\n0019-+.eEZx\x00\xff"]
MUTATION_BYTES += [b"", b"null", b"NaN"]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def refuse(constant: str):
    raise ValueError(constant)


def is_valid_timestamp(text: str) -> bool:
    try:
        return bool(
            re.fullmatch(ISO_TIMESTAMP_PATTERN, text) and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def expected_validation_status(value: bytes) -> str:
    try:
        fields = json.loads(
            value.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    if set(TRANSFER_COLUMNS) - fields.keys():
        return "missing_field"

    def is_valid_integer_field(name: str) -> bool:
        number = fields[name]
        return (
            isinstance(number, str) and number.isdigit() and int(number) < LIMITS[name]
        )

    has_valid_types = all(map(is_valid_integer_field, LIMITS)) and all(
        type(fields[name]) is str for name in STRING_FIELDS
    )
    return (
        "valid"
        if has_valid_types and is_valid_timestamp(fields["ingested_at"])
        else "bad_value"
    )


def generate_mutated_message(rng: Random) -> bytes:
    fields = payload("7", tx_hash="", from_address="a", to_address="b")
    fields["ingested_at"] += rng.choice(["", ".5Z", "-01:30"])
    fields["amount_raw"] = rng.choice([0, "10", 10**38 - 1])
    value = json.dumps(
        fields, separators=rng.choice([(",", ":"), (", ", ": ")])
    ).encode()
    for _ in range(rng.choice([1, 1, 2])):
        position = rng.randrange(len(value) + 1)
        value = (
            value[:position]
            + rng.choice(MUTATION_BYTES)
            + value[position + rng.randrange(2) :]
        )
    return value


def test_validation_status_matches_reference_json_parser(spark):
    rng = Random(8)
    values = [generate_mutated_message(rng) for _ in range(20_000)]
    messages_df = make_dataframe(
        spark, [message(offset, value) for offset, value in enumerate(values)], MESSAGE
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            judge_messages(messages_df), "msg_offset", "verdict"
        )
    ]

    assert [
        pair
        for pair in zip(values, statuses)
        if expected_validation_status(pair[0]) != pair[1]
    ] == []
    assert len(Counter(statuses)) == 4 and min(Counter(statuses).values()) > 500
