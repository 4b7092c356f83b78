"""Models for staging, enrichment, and the fact, hourly and daily marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower

from chaintally.functions.amounts import safe_divide, size_bucket, to_tokens, sum_tokens
from chaintally.functions.sketches import count_distinct_values
from chaintally.functions.times import utc_day, truncate_to_hour
from chaintally.operators.membership import KeyFilter
from chaintally.operators.versions import latest_versions
from chaintally.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TOKEN_AMOUNT,
    TRANSFER,
    TRANSFER_COLUMNS,
    schema,
)
from chaintally.sources.tables import read_table

_ACTIVITY_METRICS = schema(
    transfer_count=LONG, volume_tokens=TOKEN_AMOUNT, unique_senders=LONG
)

ENRICHED_TRANSFER = schema(TRANSFER, amount_tokens=TOKEN_AMOUNT, size_bucket=STRING)
HOURLY_ACTIVITY = schema(schema(hour=TIMESTAMP), _ACTIVITY_METRICS)
DAILY_SUMMARY = schema(schema(day=DATE), _ACTIVITY_METRICS, avg_amount_tokens=DOUBLE)


def lowercase_addresses(transfers: DataFrame) -> DataFrame:
    """Lowercase both address columns so that each account has a single key."""
    return transfers.withColumns(
        {name: lower(name) for name in ("from_address", "to_address")}
    )


def stg_transfers(landed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Deduplicate transfers to their latest version and lowercase the addresses.

    With ``dedupe=False``, all landed rows are kept, including duplicates from replays.
    """
    return lowercase_addresses(
        latest_versions(landed) if dedupe else landed.select(*TRANSFER_COLUMNS)
    )


def stg_transfers_where(landed: DataFrame, condition: Column) -> DataFrame:
    """Stage the transfers matching a selective condition without deduplicating the whole table.

    A matching row may be superseded by a non-matching version, so the filter cannot simply be
    pushed down. Instead, deduplication considers every version of each ID with a matching row.
    """
    candidate_keys = KeyFilter(lowercase_addresses(landed).filter(condition))
    return stg_transfers(candidate_keys.matching(landed)).filter(condition)


def read_transfers(
    spark: SparkSession, data_dir: str, dedupe: bool = True
) -> DataFrame:
    """Read and stage the transfers in a data directory."""
    return stg_transfers(read_table(spark, data_dir, "raw_transfers"), dedupe)


def int_transfers_enriched(transfers: DataFrame) -> DataFrame:
    """Add the exact amount in tokens and the size bucket."""
    return transfers.withColumns(
        {
            "amount_tokens": to_tokens("amount_raw"),
            "size_bucket": size_bucket("amount_raw"),
        }
    )


def filter_nonzero(transfers: DataFrame) -> DataFrame:
    """Keep only non-zero transfers. Anyone can spoof a zero-value transfer from another address."""
    return transfers.filter(col("amount_raw") != 0)


def fct_transfers(transfers: DataFrame) -> DataFrame:
    """Build the fact mart of enriched non-zero transfers."""
    return int_transfers_enriched(filter_nonzero(transfers))


def _aggregate_activity(
    transfers: DataFrame, period: Column, approximate: bool, *more: Column
) -> DataFrame:
    return transfers.groupBy(period).agg(
        count("*").alias("transfer_count"),
        sum_tokens().alias("volume_tokens"),
        count_distinct_values("from_address", approximate).alias("unique_senders"),
        *more,
    )


def fct_hourly_activity(
    transfers: DataFrame, approximate: bool = False, more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate transfer count, volume and unique senders by UTC hour, in ascending order.

    Zero-value transfers are included. Pass additional aggregate expressions in ``more``.
    """
    hour = truncate_to_hour("block_timestamp").alias("hour")
    return _aggregate_activity(transfers, hour, approximate, *more).orderBy("hour")


def fct_daily_summary(
    transfers: DataFrame, approximate: bool = False, more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate transfer count, volume, unique senders and mean amount by UTC day.

    Days are sorted in ascending order. Zero-value transfers are included.
    """
    return (
        _aggregate_activity(
            transfers, utc_day("block_timestamp").alias("day"), approximate, *more
        )
        .withColumn("avg_amount_tokens", safe_divide("volume_tokens", "transfer_count"))
        .orderBy("day")
    )
