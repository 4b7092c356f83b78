"""Freshness and ingestion lag metrics for landed transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from chaintally.functions.amounts import total
from chaintally.functions.times import MINUTE, has_event_time, utc_day
from chaintally.operators.frames import explode_alternatives, union_all
from chaintally.operators.ordered import partition_ordered

MAX_EVENT_AGE = timedelta(hours=2)
WAIT_FOR_DATA = timedelta(seconds=600)
LAG_SERVICE_LEVEL_SECONDS = 90 * MINUTE
LAG_PERCENTILES = (50, 95, 99)


def freshness_at_polls(landed: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the ``recent_rows`` visible to each poll's run by the end of its wait period.

    Each row counts as recent during one time interval. To avoid a range join to the polls, emit
    +1 at the start of each interval and -1 at its end, then take a running sum.
    """
    start = col("ingested_at") - WAIT_FOR_DATA
    end = col("block_timestamp") + (MAX_EVENT_AGE + timedelta.resolution)
    deltas = landed.filter(start < end).select(
        explode_alternatives(
            {"moment": start, "step": lit(1)}, {"moment": end, "step": lit(-1)}
        )
    )
    timeline = (
        union_all([deltas, polls.select(col("polled_at").alias("moment"))])
        .groupBy("moment")
        .agg(total("step").alias("step"), bool_or(isnull("step")).alias("is_poll"))
    )
    recent_rows = col("before") + col("step")
    return (
        partition_ordered(timeline, ["moment"])
        .sum_before(before=col("step"))
        .to_frame()
        .filter("is_poll")
        .select(
            col("moment").alias("polled_at"),
            recent_rows.alias("recent_rows"),
            (recent_rows > 0).alias("is_fresh"),
        )
    )


def ingestion_lag_by_day(landed: DataFrame) -> DataFrame:
    """Return exact percentiles of the seconds from event time to first ingestion, per event day.

    Ranking runs on a range-partitioned lag histogram. Only one total count per day is broadcast.
    """
    first_ingestion = F.min(struct("ingested_at", "block_timestamp")).alias("first")
    lag_seconds = unix_seconds("first.ingested_at") - unix_seconds(
        "first.block_timestamp"
    )
    histogram = (
        landed.filter(has_event_time())
        .groupBy("event_id")
        .agg(first_ingestion)
        .groupBy(
            utc_day("first.block_timestamp").alias("day"), lag_seconds.alias("lag")
        )
        .count()
    )
    lag, count = col("lag"), col("count")
    ordered = partition_ordered(histogram, ["lag"], keys=["day"])
    daily_counts = (
        ordered.to_frame().groupBy("day").agg(F.sum(count).alias("transfer_count"))
    )
    cumulative_count = col("quicker") + count
    transfer_count = col("transfer_count")
    percentiles = [
        F.min(when(cumulative_count * 100 >= transfer_count * p, lag)).alias(
            f"p{p}_seconds"
        )
        for p in LAG_PERCENTILES
    ]
    return (
        ordered.sum_before(quicker=count)
        .to_frame()
        .join(broadcast(daily_counts), "day")
        .groupBy("day", "transfer_count")
        .agg(
            *percentiles,
            F.max(lag).alias("max_seconds"),
            total(when(lag > LAG_SERVICE_LEVEL_SECONDS, count)).alias("late_count"),
        )
    )
