"""Column expressions for event IDs and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, sha2, substring

ADDRESS_DIGITS = 40


def event_id(tx_hash: Column, log_index: Column) -> Column:
    """Return the SHA-256 of ``tx_hash:log_index``, so a transfer has the same ID in every feed.

    ``tx_hash`` is not normalized: the same hash with different casing produces a different ID.
    """
    return sha2(concat(tx_hash, lit(":"), log_index.cast("string")), 256)


def topic_to_address(topic: Column) -> Column:
    """Extract the lowercase address from the last 20 bytes of a 32-byte log topic."""
    return concat(lit("0x"), lower(substring(topic, -ADDRESS_DIGITS, ADDRESS_DIGITS)))


def is_address(text: Column) -> Column:
    """Check whether the text is ``0x`` followed by 40 uppercase or lowercase hex digits."""
    return text.rlike(rf"\A0x[0-9a-fA-F]{{{ADDRESS_DIGITS}}}\z")
