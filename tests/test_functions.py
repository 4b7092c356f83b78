"""Tests comparing column expressions with plain Python. Malformed inputs are synthetic."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from chaintally.functions import amounts, identity, numerals, times
from chaintally.functions.strict_json import is_json_object
from chaintally.schemas import LONG, RAW_AMOUNT, STRING, TIMESTAMP, schema
from tests.builders import make_dataframe
from tests.support import collect_dicts

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def value():
    """Return the input column used by :func:`evaluate_expression`."""
    return col("value")


def evaluate_expression(spark, expression, inputs, data_type=STRING) -> list:
    input_df = make_dataframe(
        spark, [{"value": item} for item in inputs], schema(value=data_type)
    )
    return [
        row["result"]
        for row in collect_dicts(input_df.select(expression.alias("result")))
    ]


def assert_maps(spark, expression, expected: dict, data_type=STRING) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def parse_bounded_hex(text: str | None, limit: int) -> int | None:
    if text is None or not re.fullmatch("(0[xX])?[0-9a-fA-F]+", text):
        return None
    return int(text, 16) if int(text, 16) < limit else None


@few_large_examples
@given(
    st.lists(
        st.from_regex(r"(0[xX])?0{0,40}[0-9a-fA-Fx]{0,34}", fullmatch=True), min_size=20
    )
)
@example(
    [
        hex(limit - offset)
        for limit in (2**32, 2**63, 2**64, 10**38, 2**256)
        for offset in (0, 1)
    ]
)
@example(
    [None, "", "0", "0x", "x1", "0x0x1", "1zz", "0x1\n", " 0x1", "-1", "1_0", "１"]
)
@example(["0x" + "0" * 20_000 + suffix for suffix in ("", "7", "z")])
def test_hex_parsing_returns_exact_value_or_null(spark, texts):
    parser_limits = {
        numerals.hex_to_uint32: 2**32,
        numerals.hex_to_long: 2**63,
        numerals.hex_to_amount: 10**38,
    }
    parsed = array(*[parser(value()) for parser in parser_limits])
    expected = [
        [parse_bounded_hex(text, limit) for limit in parser_limits.values()]
        for text in texts
    ]
    assert evaluate_expression(spark, parsed, texts) == expected


def test_formats_hex_without_padding(spark):
    expected = {
        0: "0x0",
        255: "0xff",
        2**63 - 1: "0x7fffffffffffffff",
        -1: None,
        None: None,
    }
    assert_maps(spark, numerals.long_to_hex(value()), expected, LONG)


def test_parse_digits_accepts_only_ascii_digits(spark):
    valid_cases = {"0": 0, "0" * 50 + "12": 12, "9" * 38: 10**38 - 1}
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", "1.9", "1e3", " 1", "1\n", "٣", "1" + "0" * 38]
    )
    assert_maps(
        spark,
        numerals.parse_digits(value(), "decimal(38,0)"),
        valid_cases | invalid_cases,
    )


def test_normalizes_iso_timestamps_to_utc(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    expected = {
        "2024-02-29T12:00:00": noon,
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T17:45:00+05:45": noon,
        "2024-02-28T12:01:00-23:59": noon,
        "2024-02-29T12:00:00.5": noon.replace(microsecond=500_000),
        "2024-02-29T14:00:00.9999999+02:00": noon.replace(microsecond=999_999),
    }
    assert_maps(spark, times.parse_iso_time(value()), expected)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_times = ["24:00:00", "12:60:00", "12:00:60", "12:00"]
    invalid_times += ["12:00:00.", "12:00:00z", "12:00:00+0200"]
    invalid_dates = [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "25-01-01",
        " 2025-01-01",
    ]
    texts = [f"2025-01-01T{time}" for time in invalid_times] + [
        f"{day}T00:00:00" for day in invalid_dates
    ]
    texts += [
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00\n",
        "now",
        "",
        None,
    ]
    assert_maps(spark, times.parse_iso_time(value()), dict.fromkeys(texts))


def test_date_functions_use_utc_before_and_after_epoch(spark):
    date_functions = [times.utc_day, times.utc_week, times.utc_month, times.hour_of_day]
    date_functions.append(times.format_iso_time)
    timestamps = [
        datetime(2025, 2, 28, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    actual = evaluate_expression(
        spark,
        struct(*[func(value()) for func in date_functions]),
        timestamps,
        TIMESTAMP,
    )
    assert [tuple(row.values()) for row in actual] == [
        (date(2025, 2, 28), date(2025, 2, 24), 202502, 23, "2025-02-28T23:59:59"),
        (date(1969, 12, 31), date(1969, 12, 29), 196912, 23, "1969-12-31T23:59:59"),
    ]


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r\n', '{"a":1,"a":2}', '{"a":"]"}']
    invalid = [
        None,
        "",
        "null",
        "7",
        '""',
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    unexpected_chars = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}] x",
        "{}}",
        "﻿{}",
        '{"a":"\t"}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + unexpected_chars, False
    )
    assert_maps(spark, is_json_object(value()), expected)


def test_token_amounts_preserve_38_digit_precision(spark):
    max_amount = Decimal("9" * 38)
    assert evaluate_expression(
        spark, amounts.to_tokens(value()), [Decimal(1), max_amount], RAW_AMOUNT
    ) == [
        Decimal("0.000001"),
        Decimal("9" * 32 + "." + "9" * 6),
    ]
    assert_maps(
        spark,
        amounts.negate_exact(value()),
        {max_amount: max_amount.copy_negate()},
        RAW_AMOUNT,
    )


def test_size_bucket_lower_bounds_are_inclusive(spark):
    buckets = ["micro", "small", "medium", "large", "whale", "mega"]
    expected = {Decimal(0): "micro"}
    for exponent, previous_bucket, bucket in zip(range(7, 12), buckets, buckets[1:]):
        expected |= {
            Decimal(10**exponent - 1): previous_bucket,
            Decimal(10**exponent): bucket,
        }
    assert_maps(spark, amounts.size_bucket(value()), expected, RAW_AMOUNT)


def test_mean_to_cents_rounds_half_to_even(spark):
    midpoints = [
        (cents * 10_000 + 5000, n) for cents in (0, 12, 13, 10**24) for n in (1, 10**7)
    ]
    cases = [
        (midpoint * count + offset, count)
        for midpoint, count in midpoints
        for offset in (-1, 0, 1)
    ]
    cases.append((10**38 - 1, 1))
    rows = [{"raw": Decimal(raw), "count": count} for raw, count in cases]
    mean = amounts.mean_to_cents(amounts.to_tokens(value()["raw"]), value()["count"])
    actual = evaluate_expression(spark, mean, rows, schema(raw=RAW_AMOUNT, count=LONG))
    assert actual == [round(Fraction(raw, count * 10**6), 2) for raw, count in cases]


def test_event_id_is_digest_of_tx_hash_and_log_index(spark):
    expected = {
        (
            "0xabc123",
            7,
        ): "7b299a3c42f749c6335ab93716dd18178cfd8e5192b8c2f9e0d3f24820922991",
        (
            "0xabc123",
            8,
        ): "d6a1183f174e035a2210c5fc2a98d5386919363d50d96317a5ef5416ce072785",
        (
            "0xabcdef",
            99,
        ): "5772715968a95d0654640ea5383ca686b6d51f406e094e4efce8a93b4fda85a1",
        (
            "0xABCDEF",
            99,
        ): "f94719674220e1f2013b59e745bf1755f748ce93fcaab76e397282a76cc40177",
        (None, 7): None,
    }
    digest = identity.event_id(value()["tx_hash"], value()["log_index"])
    assert_maps(spark, digest, expected, schema(tx_hash=STRING, log_index=LONG))
