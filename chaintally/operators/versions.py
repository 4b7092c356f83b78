"""Deduplicate transfers by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from chaintally.schemas import TRANSFER_COLUMNS


def version_rank(keys: Sequence[str] = ("event_id",)) -> Column:
    """Build a struct of a transfer's non-key columns that sorts highest for the latest version.

    Versions are ordered by ``ingested_at``. Ties are broken by the remaining columns in table
    order, so the result is deterministic regardless of partitioning or input order.
    """
    tiebreakers = [
        name for name in TRANSFER_COLUMNS if name not in (*keys, "ingested_at")
    ]
    return struct("ingested_at", *tiebreakers)


def latest_versions(
    rows: DataFrame, keys: Sequence[str] = ("event_id",), **aggregates: Column
) -> DataFrame:
    """Return the latest version per key, with optional aggregates over all rows for that key.

    Using an aggregation instead of a window reduces duplicates before the shuffle, so a heavily
    replayed ID shuffles only one row per input partition.
    """
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.max(version_rank(keys)).alias("winner"), *extra_aggs)
        .select(*keys, "winner.*", *aggregates)
        .select(*dict.fromkeys([*TRANSFER_COLUMNS, *keys, *aggregates]))
    )
