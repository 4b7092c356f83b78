"""Derive block spans from a log of chain head polls.

The poll log has one row per scheduled run regardless of data volume, so unpartitioned windows
over it are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from chaintally.functions.numerals import hex_to_long
from chaintally.operators.ranges import join_blocks_to_ranges
from chaintally.plans.spans import HOURLY
from chaintally.scratch import checkpoint

HOURLY_LOOKBACK = HOURLY.lookback_blocks()


def get_max_head(polls_df: DataFrame) -> int | None:
    """Return the highest block reported by any poll, or None if no poll succeeded."""
    return polls_df.agg(F.max(hex_to_long("head_block"))).first()[0]


def get_latest_successful_poll(polls_df: DataFrame) -> DataFrame:
    """Return the latest poll that reported a head block, if any."""
    return (
        polls_df.filter(hex_to_long("head_block").isNotNull())
        .orderBy(desc("polled_at"))
        .limit(1)
    )


def _successful_polls(polls_df: DataFrame) -> DataFrame:
    return polls_df.select(
        "polled_at", hex_to_long("head_block").alias("end_block")
    ).dropna()


def _previous_max_head() -> Column:
    preceding_window = Window.orderBy("polled_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.max("end_block").over(preceding_window)


def lookback_spans(polls_df: DataFrame, lookback: int = HOURLY_LOOKBACK) -> DataFrame:
    """Return each run's block span, using a fixed lookback from its polled head."""
    start = greatest(col("end_block") - lookback, lit(0))
    return _successful_polls(polls_df).select(
        "polled_at", start.alias("start_block"), "end_block"
    )


def catch_up_spans(polls_df: DataFrame, lookback: int = HOURLY_LOOKBACK) -> DataFrame:
    """Return non-overlapping spans that cover the blocks of all fixed-lookback runs."""
    after_previous_head = lag("end_block").over(Window.orderBy("end_block")) + 1
    return (
        lookback_spans(polls_df, lookback)
        .select(
            greatest("start_block", after_previous_head).alias("start_block"),
            "end_block",
        )
        .filter(col("start_block") <= col("end_block"))
    )


def cursor_spans(
    polls_df: DataFrame, cursor: int | None, lookback: int = HOURLY_LOOKBACK
) -> DataFrame:
    """Return the span of each poll that advances the cursor (the last block read).

    If there is no cursor yet, the first successful poll uses a fixed lookback like an hourly run.
    """
    last_read = greatest(_previous_max_head(), lit(cursor).cast("long"))
    return (
        lookback_spans(polls_df, lookback)
        .withColumn("last_read", coalesce(last_read, col("start_block") - 1))
        .filter(col("end_block") > col("last_read"))
        .select("polled_at", (col("last_read") + 1).alias("start_block"), "end_block")
    )


def run_coverage(
    polls_df: DataFrame, landed_df: DataFrame, lookback: int = HOURLY_LOOKBACK
) -> DataFrame:
    """Count skipped blocks, overlapping blocks and missed transfers per fixed-lookback run."""
    start = col("start_block")
    end = col("end_block")
    previous_max = col("reached")
    spans_df = lookback_spans(polls_df, lookback)
    runs_df = checkpoint(spans_df.withColumn("reached", _previous_max_head()))
    gaps_df = runs_df.filter(previous_max < start - 1).select(
        "polled_at",
        (previous_max + 1).alias("start_block"),
        (start - 1).alias("end_block"),
    )
    gap_counts_df = (
        join_blocks_to_ranges(landed_df, gaps_df, col("block_number"))
        .groupBy("polled_at")
        .agg(count_distinct("event_id").alias("gap_transfers"))
    )
    return runs_df.join(gap_counts_df, "polled_at", "left").select(
        "polled_at",
        start,
        end,
        greatest(start - 1 - previous_max, lit(0)).alias("gap_blocks"),
        when(previous_max >= start, least(end, previous_max) - start + 1)
        .otherwise(0)
        .alias("overlap_blocks"),
        zeroifnull("gap_transfers").alias("gap_transfers"),
    )
