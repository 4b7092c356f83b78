"""Block rate measurement and block timestamp interpolation from landed transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from chaintally.functions.amounts import safe_divide
from chaintally.functions.times import MINUTE, has_event_time, utc_day
from chaintally.operators.frames import union_all
from chaintally.operators.ordered import partition_ordered
from chaintally.operators.skew import salted_join
from chaintally.plans.polls import HOURLY_LOOKBACK
from chaintally.scratch import checkpoint


def _dated_blocks(landed: DataFrame) -> DataFrame:
    """Return the last ingested ``block_timestamp`` per block, skipping rows with no event time."""
    latest = F.max(struct("ingested_at", "block_timestamp"))
    return (
        landed.filter(has_event_time())
        .groupBy("block_number")
        .agg(latest["block_timestamp"].alias("block_timestamp"))
    )


def block_pace_by_day(landed: DataFrame, lookback: int = HOURLY_LOOKBACK) -> DataFrame:
    """Return the observed daily block rate and the minutes that ``lookback`` blocks cover.

    If ``lookback_minutes`` is below 60, hourly runs are guaranteed to leave gaps.
    """
    point = struct("block_number", unix_seconds("block_timestamp").alias("seconds"))
    first, last = F.min(point), F.max(point)
    rate = safe_divide(
        last["block_number"] - first["block_number"], last["seconds"] - first["seconds"]
    )
    return (
        _dated_blocks(landed)
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            first["block_number"].alias("first_block"),
            last["block_number"].alias("last_block"),
            rate.alias("blocks_per_second"),
            safe_divide(lit(lookback / MINUTE), rate).alias("lookback_minutes"),
        )
    )


def interpolate_block_times(
    known_blocks: DataFrame, target_blocks: DataFrame
) -> DataFrame:
    """Linearly interpolate ``estimated_at`` for each block in either input, floored to the second.

    ``known_blocks`` has one ``block_timestamp`` per block. Each estimate uses the nearest known
    blocks, ``block_below`` and ``block_above``, which both equal the block itself if it is known.
    Blocks outside the known range are not extrapolated and get a null estimate.
    """
    blocks = (
        union_all([known_blocks, target_blocks.select("block_number")])
        .groupBy("block_number")
        .agg(unix_seconds(F.max("block_timestamp")).alias("seconds"))
    )
    block = col("block_number")
    seconds = col("seconds")
    point = when(seconds.isNotNull(), struct(block.alias("block"), seconds))
    with_lower = partition_ordered(blocks, [block]).max_before(below=point).to_frame()
    with_bounds = (
        partition_ordered(with_lower, [block.desc()]).min_before(above=point).to_frame()
    )

    lower = coalesce(point, "below")
    upper = coalesce(point, "above")
    numerator = (upper["seconds"] - lower["seconds"]).cast("decimal(17,0)") * (
        block - lower["block"]
    )
    block_gap = greatest(upper["block"] - lower["block"], lit(1))
    offset_seconds = call_function(
        "div", numerator - pmod(numerator, block_gap), block_gap
    )
    return with_bounds.select(
        block,
        lower["block"].alias("block_below"),
        upper["block"].alias("block_above"),
        timestamp_seconds(lower["seconds"] + offset_seconds).alias("estimated_at"),
    )


def estimate_times(undated: DataFrame, landed: DataFrame) -> DataFrame:
    """Estimate missing event times from timestamped rows using :func:`interpolate_block_times`."""
    transfers = checkpoint(undated.select("event_id", "block_number"))
    block_times = interpolate_block_times(_dated_blocks(landed), transfers)
    estimated = salted_join(transfers, block_times, ["block_number"], ["event_id"])
    return estimated.select("event_id", *block_times.columns)
