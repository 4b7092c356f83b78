"""Exact token arithmetic. Amounts are summed in raw units and converted once at the end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, try_divide, when

from chaintally.chain import RAW_UNITS_PER_TOKEN

# Inclusive lower bound of each size bucket, in tokens and in descending order.
SIZE_BUCKETS = {
    "mega": 100_000,
    "whale": 10_000,
    "large": 1_000,
    "medium": 100,
    "small": 10,
    "micro": 0,
}

_CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_tokens(raw_amount: Column | str) -> Column:
    """Convert raw units to an exact decimal(38,6) token amount."""
    return _to_column(raw_amount) * lit(Decimal(1) / RAW_UNITS_PER_TOKEN)


def log_tokens(raw_amount: Column | str) -> Column:
    """Return ``ln(1 + tokens)``, for comparing amounts across many orders of magnitude."""
    return log1p(_to_column(raw_amount).cast("double") / RAW_UNITS_PER_TOKEN)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def sum_tokens(raw_amount: Column | str = "amount_raw") -> Column:
    """Return the exact sum of raw amounts in tokens, or 0 when there are none."""
    return to_tokens(total(raw_amount))


def negate_exact(amount: Column | str) -> Column:
    """Negate an amount without precision loss. Spark's unary minus rounds decimals to 34 digits."""
    return lit(0) - _to_column(amount)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded floating-point quotient, or null when the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean_to_cents(volume: Column, count: Column) -> Column:
    """Return ``volume / count`` rounded half to even at two decimal places.

    The exact remainder determines the direction, which avoids double rounding. A quotient already
    rounded to six places or to a double could round the wrong way near a midpoint.
    """
    step = count * lit(_CENT)
    remainder = volume % step
    last_digit_is_odd = volume % (step * 2) >= step
    round_up = (remainder * 2 > step) | ((remainder * 2 == step) & last_digit_is_odd)
    truncated_mean = ((volume - remainder) / count).cast("decimal(36,2)")
    return when(round_up, truncated_mean + lit(_CENT)).otherwise(truncated_mean)


def size_bucket(raw_amount: Column | str) -> Column:
    """Return the size bucket name for a raw amount."""
    *larger_buckets, smallest_bucket = SIZE_BUCKETS
    cases = [
        when(_to_column(raw_amount) >= SIZE_BUCKETS[name] * RAW_UNITS_PER_TOKEN, name)
        for name in larger_buckets
    ]
    return coalesce(*cases, lit(smallest_bucket))
