"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle or sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from chaintally.analytics.addresses import to_ledger_entries
from chaintally.functions.amounts import to_tokens
from chaintally.functions.sketches import estimate_union, build_hll_sketch
from chaintally.functions.times import (
    hour_of_day,
    has_event_time,
    utc_day,
    truncate_to_hour,
)
from chaintally.marts.models import lowercase_addresses, filter_nonzero
from chaintally.operators.frames import explode_alternatives
from chaintally.schemas import BINARY, TIMESTAMP, schema
from chaintally.scratch import checkpoint

HOURLY_SKETCH_SCHEMA = schema(hour=TIMESTAMP, senders=BINARY)
TRAILING_DAYS = (1, 7, 14)
QUANTILES = {"p50_tokens": 0.5, "p90_tokens": 0.9, "p99_tokens": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Tracking this many addresses bounds the error of each count to 0.03% of the total row count.
_MAX_TRACKED_ADDRESSES = 10_000
_MERGE_TASKS = 256


def build_hourly_sender_sketches(raw_transfers: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``senders`` per hour. Replayed rows do not affect the sketches."""
    hour = truncate_to_hour("block_timestamp").alias("hour")
    return raw_transfers.groupBy(hour).agg(
        build_hll_sketch(lower("from_address")).alias("senders")
    )


def estimate_unique_senders_by_grain(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per hour, per day and overall, using only the hourly sketches."""
    day = utc_day("hour").cast("string")
    buckets = explode_alternatives(
        {
            "grain": lit("hour"),
            "bucket": format_string("%s %02d", day, hour_of_day("hour")),
        },
        {"grain": lit("day"), "bucket": day},
        {"grain": lit("all"), "bucket": lit("all")},
    )
    return (
        sketches.select(buckets, "senders")
        .groupBy("grain", "bucket")
        .agg(estimate_union("senders").alias("unique_senders"))
    )


def estimate_rolling_active_addresses(raw_transfers: DataFrame) -> DataFrame:
    """Estimate distinct addresses over the trailing 1, 7 and 14 days for each active day.

    Rows are aggregated into one sketch per day, so only the sketches are exploded across windows.
    """
    payments = lowercase_addresses(
        filter_nonzero(raw_transfers).filter(has_event_time())
    )
    age_days = col("age")
    estimates = [
        estimate_union(when(age_days < days, col("addresses"))).alias(f"active_{days}d")
        for days in TRAILING_DAYS
    ]
    return (
        to_ledger_entries(payments, utc_day("block_timestamp").alias("active_on"))
        .groupBy("active_on")
        .agg(build_hll_sketch("address").alias("addresses"))
        .withColumn("age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1))))
        .groupBy(date_add("active_on", age_days).alias("day"))
        .agg(F.min(age_days).alias("age"), *estimates)
        .filter(age_days == 0)
        .drop("age")
    )


def estimate_amount_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate the daily median and tail quantiles, returning amounts that occur in the data.

    Spark's quantile sketch stores doubles, which lose precision for large raw amounts. A second pass
    therefore selects, among the amounts that round to the estimate, the one nearest the target rank.
    The estimates, one row per day, are broadcast for that pass.
    """
    amount = col("amount_raw")
    estimate = col("estimate")
    amounts = checkpoint(
        filter_nonzero(transfers).select(
            utc_day("block_timestamp").alias("day"), amount
        )
    )
    probabilities = list(QUANTILES.values())
    daily_estimates = amounts.groupBy("day").agg(
        count("*").alias("transfer_count"),
        percentile_approx(
            amount.cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias("estimate"),
    )
    exploded_estimates = inline(arrays_zip(lit(probabilities).alias("share"), estimate))

    quantile_keys = ["day", "transfer_count", "share"]
    # Amounts below the estimate are grouped into one row with a null candidate, which sorts first.
    rank = F.sum("count").over(Window.partitionBy(*quantile_keys).orderBy("candidate"))
    rank_shortfall = greatest(col("share") * col("transfer_count") - rank, lit(0))
    candidates = (
        amounts.join(broadcast(daily_estimates), "day")
        .select("day", "transfer_count", amount, exploded_estimates)
        .filter(amount.cast("double") <= estimate)
        .groupBy(
            *quantile_keys,
            when(amount.cast("double") == estimate, amount).alias("candidate"),
        )
        .count()
        .withColumn("choice", struct(rank_shortfall, "candidate"))
        .filter(isnotnull("candidate"))
    )
    quantile_aggs = [
        to_tokens(
            F.min(when(col("share") == probability, col("choice")))["candidate"]
        ).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return candidates.groupBy("day", "transfer_count").agg(*quantile_aggs)


def find_heavy_hitters(
    raw_transfers: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find senders and receivers estimated to appear in at least ``min_share`` of all rows.

    A single scan builds a frequent-items sketch per task. The sketches are merged in two stages so
    that no single task has to merge all of them.
    """
    side = when(col("sent"), "sender").otherwise("receiver").alias("side")
    top_k = int(2 / min_share)
    partial_sketch = expr(f"approx_top_k_accumulate(address, {_MAX_TRACKED_ADDRESSES})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ADDRESSES})")
    return (
        to_ledger_entries(
            lowercase_addresses(raw_transfers), spark_partition_id().alias("task")
        )
        .groupBy(side, col("task") % _MERGE_TASKS)
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("side")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select("side", "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= col("rows") * min_share)
        .select("side", col("item").alias("address"), col("count").alias("row_count"))
    )
