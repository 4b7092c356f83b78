"""Strict conversions between numbers and hex or decimal strings.

Valid hex is an optional ``0x`` or ``0X`` followed by one or more hex digits. Spark's ``conv``
silently accepts invalid input ("1zz" gives 1), so digits are first extracted with an anchored
regex. Every conversion returns null for malformed or out-of-range input.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_like,
    substring,
    try_add,
    try_multiply,
    when,
)

_LIMB_DIGITS = 16
_LIMB_BASE = Decimal(2**64)


def is_hex(text: Column | str) -> Column:
    """Check whether the text is valid hex of any length."""
    return regexp_like(text, lit(r"\A(?:0[xX])?[0-9a-fA-F]++\z"))


def _significant_digits(text: Column | str, max_digits: int) -> Column:
    """Extract hex digits without zero padding; empty if invalid or longer than ``max_digits``."""
    return regexp_extract(text, rf"\A(?:0[xX])?0*([0-9a-fA-F]{{1,{max_digits}}})\z", 1)


def hex_to_uint32(text: Column | str) -> Column:
    """Parse a hex value below 2^32, such as a log index or epoch seconds, as a bigint."""
    return conv(_significant_digits(text, 8), 16, 10).cast("long")


def hex_to_long(text: Column | str) -> Column:
    """Parse a hex value below 2^63, such as a block number, as a bigint."""
    return conv(_significant_digits(text, _LIMB_DIGITS), 16, 10).try_cast("long")


def hex_to_amount(text: Column | str) -> Column:
    """Parse a hex value below 10^38 as an exact decimal by combining two 64-bit limbs."""
    digits = _significant_digits(text, 2 * _LIMB_DIGITS)
    high = substring(lpad(digits, 2 * _LIMB_DIGITS, "0"), 1, _LIMB_DIGITS)
    low = substring(digits, -_LIMB_DIGITS, _LIMB_DIGITS)
    high_value, low_value = (
        conv(limb, 16, 10).cast("decimal(20,0)") for limb in (high, low)
    )
    return try_add(try_multiply(high_value, lit(_LIMB_BASE)), low_value)


def long_to_hex(number: Column) -> Column:
    """Format a number as unpadded lowercase hex with a ``0x`` prefix; null if negative."""
    return when(number >= 0, concat(lit("0x"), lower(F.hex(number))))


def parse_digits(text: Column, data_type: str) -> Column:
    """Parse a digits-only decimal string. A plain cast would accept signs and round fractions."""
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast(data_type))
