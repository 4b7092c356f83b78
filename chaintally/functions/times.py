"""UTC calendar arithmetic and strict ISO 8601 timestamp handling.

All calculations are epoch-based, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    month,
    pmod,
    regexp_extract,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def floor_time(moment: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` since the epoch."""
    epoch_seconds = unix_seconds(moment)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(interval_seconds)))


def truncate_to_second(moment: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(moment))


def truncate_to_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_time(moment, HOUR)


def utc_day(moment: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(floor(unix_seconds(moment) / DAY).cast("int"))


def utc_week(moment: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(moment)
    return date_sub(day, weekday(day))


def utc_month(moment: Column | str) -> Column:
    """Return the timestamp's UTC month as a ``yyyyMM`` integer, such as 202502."""
    day = utc_day(moment)
    return year(day) * 100 + month(day)


def hour_of_day(moment: Column | str) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return floor(pmod(unix_seconds(moment), lit(DAY)) / HOUR).cast("int")


def is_weekend(moment: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_day(moment)) >= 5


def has_event_time(column: str = "block_timestamp") -> Column:
    """Check whether the event time is known. Unknown event times are stored as the epoch."""
    return col(column) > lit(EPOCH)


def in_period(column: str, since: date | None, until: date | None) -> Column:
    """Check whether a date or timestamp is in ``[since, until)``. None means unbounded."""
    meets_lower_bound = col(column) >= since if since else lit(True)
    return meets_lower_bound & (col(column) < until) if until else meets_lower_bound


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:MM|-HH:MM]``, returning null for anything else.

    A missing offset means UTC, and the fraction is truncated to microseconds. A cast would also
    accept partial dates and zone names, and would default to the session time zone.
    """

    def hh_mm_to_seconds(position: int) -> Column:
        hours, minutes = (
            substring(text, position + offset, 2).cast("long") for offset in (0, 3)
        )
        return hours * HOUR + minutes * MINUTE

    epoch_days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    local_seconds = (
        epoch_days * DAY + hh_mm_to_seconds(12) + substring(text, 18, 2).cast("long")
    )
    sign = substring(text, -6, 1)
    utc_offset = (
        when(sign == "+", hh_mm_to_seconds(-5))
        .when(sign == "-", -hh_mm_to_seconds(-5))
        .otherwise(0)
    )
    micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0").cast("long")
    timestamp = timestamp_micros(
        (local_seconds - utc_offset) * MICROS_PER_SECOND + micros
    )
    return when(text.rlike(_ISO_TIME_PATTERN), timestamp)


def format_iso_time(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, without a fraction or offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(moment), epoch)
    return replace(utc_timestamp.cast("string"), lit(" "), lit("T"))


def get_time_bounds(df: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """Return the min and max of a timestamp column in UTC, or None if it has no values."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    if min_micros is None:
        return None
    return EPOCH + timedelta(microseconds=min_micros), EPOCH + timedelta(
        microseconds=max_micros
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the max of a timestamp column in UTC, or None if it has no values."""
    bounds = get_time_bounds(df, column)
    return bounds[1] if bounds else None
