"""Distinguish transfers on the canonical chain from those orphaned by a reorg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, lower, struct, when

from chaintally.decoding.logs import decode_transfers
from chaintally.functions.numerals import hex_to_long
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

FINALITY_DEPTH = 7200


def get_canonical_hashes(headers: DataFrame) -> DataFrame:
    """Return each block's latest fetched hash as ``canonical_hash``, taking the maximum on ties."""
    latest = F.max(struct("fetched_at", lower("block_hash").alias("hash")))
    return (
        headers.filter(isnotnull("block_hash"))
        .groupBy(hex_to_long("block_number").alias("block_number"))
        .agg(latest["hash"].alias("canonical_hash"))
    )


def finality(head: int | None, depth: int = FINALITY_DEPTH) -> Column:
    """Return the finality status of a row with ``block_hash`` and ``canonical_hash`` columns.

    The status is ``unverified`` if either hash is null, ``orphaned`` if the hashes differ,
    ``final`` if the block is at least ``depth`` blocks behind ``head``, and ``pending`` otherwise.
    """
    has_finality_depth = (
        lit(False) if head is None else col("block_number") <= head - depth
    )
    return (
        when(isnull("block_hash") | isnull("canonical_hash"), "unverified")
        .when(col("block_hash") != col("canonical_hash"), "orphaned")
        .when(has_finality_depth, "final")
        .otherwise("pending")
    )


def with_finality(
    logs: DataFrame, headers: DataFrame, head: int | None, depth: int = FINALITY_DEPTH
) -> DataFrame:
    """Return one row per distinct (transfer, block) pair, with its :func:`finality` status."""
    transfers = checkpoint(
        decode_transfers(logs, lower("block_hash").alias("block_hash"))
        .groupBy("event_id", "block_number", "block_hash")
        .agg(F.max("amount_raw").alias("amount_raw"))
    )
    canonical_hashes = get_canonical_hashes(headers)
    joined = salted_join(
        transfers,
        canonical_hashes,
        ["block_number"],
        ["event_id", "block_hash"],
        "left",
    )
    return joined.select(*transfers.columns, finality(head, depth).alias("finality"))


def drop_orphaned_transfers(transfers: DataFrame) -> DataFrame:
    """Drop the transfers known to have been orphaned by a reorg."""
    return transfers.filter(col("finality") != "orphaned")
