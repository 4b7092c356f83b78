"""Address activity and token supply metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    median,
    row_number,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from chaintally.analytics.addresses import to_ledger_entries, sum_tokens_where
from chaintally.chain import ZERO_ADDRESS
from chaintally.functions.amounts import safe_divide, to_tokens
from chaintally.functions.times import (
    HOUR,
    hour_of_day,
    has_event_time,
    is_weekend,
    utc_day,
    truncate_to_hour,
    utc_week,
)
from chaintally.marts.models import filter_nonzero, stg_transfers_where
from chaintally.operators.ordered import partition_ordered
from chaintally.scratch import checkpoint

ANOMALY_SCORE_THRESHOLD = 6


def daily_participants(transfers: DataFrame) -> DataFrame:
    """Compute daily transfer count, volume, and distinct sender, receiver, active and new addresses."""
    is_sent = col("sent")
    first_day = F.min("day").over(Window.partitionBy("address"))
    return (
        to_ledger_entries(
            transfers.filter(has_event_time()), utc_day("block_timestamp").alias("day")
        )
        .groupBy("address", "day")
        .agg(
            count_if(is_sent).alias("sent_count"),
            sum_tokens_where(is_sent).alias("sent_tokens"),
            bool_or(~is_sent).alias("received"),
        )
        .withColumn("is_new", col("day") == first_day)
        .groupBy("day")
        .agg(
            F.sum("sent_count").alias("transfer_count"),
            F.sum("sent_tokens").alias("volume_tokens"),
            count_if(col("sent_count") > 0).alias("unique_senders"),
            count_if("received").alias("unique_receivers"),
            count("*").alias("active_addresses"),
            count_if("is_new").alias("new_addresses"),
        )
    )


def _aggregate_daily_sender_volume(transfers: DataFrame) -> DataFrame:
    """Sum ``volume`` in raw units by day and sender."""
    return (
        filter_nonzero(transfers)
        .groupBy(
            utc_day("block_timestamp").alias("day"), col("from_address").alias("sender")
        )
        .agg(F.sum("amount_raw").alias("volume"))
    )


def daily_top_senders(transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top senders by volume, with their overall rank on the previous day.

    This avoids ranking a full day. Spark keeps only the top N rows of each partition before the
    shuffle, and the previous rank is a count of the senders ranked at or above the sender. Each
    broadcast has at most ``top_n`` rows per day.
    """
    volumes = checkpoint(_aggregate_daily_sender_volume(transfers))
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("volume"), "sender")
    )
    top_senders = checkpoint(
        volumes.withColumn("place", rank).filter(col("place") <= top_n)
    )

    previous_volumes = volumes.withColumn("day", date_add("day", 1))
    top_sender_previous_volumes = previous_volumes.join(
        broadcast(top_senders), ["day", "sender"], "left_semi"
    )
    ranks_at_or_above = (col("rival_volume") > col("volume")) | (
        (col("rival_volume") == col("volume")) & (col("rival") <= col("sender"))
    )
    previous_ranks = (
        previous_volumes.toDF("day", "rival", "rival_volume")
        .join(broadcast(top_sender_previous_volumes), "day")
        .filter(ranks_at_or_above)
        .groupBy("day", "sender")
        .agg(count("*").alias("previous_place"))
    )
    return top_senders.join(previous_ranks, ["day", "sender"], "left").select(
        "day",
        col("place").cast("long"),
        "sender",
        to_tokens("volume").alias("volume_tokens"),
        "previous_place",
    )


def volume_concentration(transfers: DataFrame) -> DataFrame:
    """Compute the daily top 1% share, Gini coefficient and sender count covering half the volume.

    Each day's senders are ranked across range partitions. Only the daily totals, one row per day,
    are broadcast.
    """
    volume = col("volume")
    volume_above = col("volume_above")
    rank = col("senders_above")
    sender_count = col("sender_count")
    day_volume = col("day_volume")
    ordered = partition_ordered(
        _aggregate_daily_sender_volume(transfers),
        [desc("volume"), "sender"],
        keys=["day"],
    )
    daily_totals = (
        ordered.to_frame()
        .groupBy("day")
        .agg(count("*").alias("sender_count"), F.sum(volume).alias("day_volume"))
    )
    return (
        ordered.sum_before(senders_above=lit(1), volume_above=volume)
        .to_frame()
        .join(broadcast(daily_totals), "day")
        .groupBy("day", "sender_count")
        .agg(
            safe_divide(
                F.sum(when(rank * 100 < sender_count, volume)), F.sum(volume)
            ).alias("top_share"),
            (
                F.sum((sender_count - 1 - 2 * rank) * safe_divide(volume, day_volume))
                / sender_count
            ).alias("gini"),
            count_if(volume_above < day_volume - volume_above).alias(
                "half_volume_senders"
            ),
        )
    )


def build_retention_cohorts(transfers: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by the week of first payment."""
    first_week = F.min("week").over(Window.partitionBy("from_address"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_nonzero(transfers)
        .filter(has_event_time())
        .select("from_address", utc_week("block_timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_senders"))
        .withColumn(
            "cohort_size",
            F.max("active_senders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", safe_divide("active_senders", "cohort_size"))
    )


def mint_burn_supply(raw_transfers: DataFrame) -> DataFrame:
    """Compute daily mints, burns and cumulative supply change from the landing table."""
    is_mint = col("from_address") == ZERO_ADDRESS
    is_burn = col("to_address") == ZERO_ADDRESS
    net_minted = col("minted_tokens") - col("burned_tokens")
    return (
        filter_nonzero(stg_transfers_where(raw_transfers, is_mint | is_burn))
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            count_if(is_mint).alias("mint_count"),
            count_if(is_burn).alias("burn_count"),
            sum_tokens_where(is_mint).alias("minted_tokens"),
            sum_tokens_where(is_burn).alias("burned_tokens"),
        )
        .withColumn("supply_change", F.sum(net_minted).over(Window.orderBy("day")))
    )


def count_hourly_transfers(transfers: DataFrame) -> DataFrame:
    """Count transfers per hour between the first and last valid event times, filling gaps with 0."""
    hourly_counts = checkpoint(
        transfers.filter(has_event_time())
        .groupBy(truncate_to_hour("block_timestamp").alias("hour"))
        .agg(count("*").alias("transfer_count"))
    )
    first_hour = unix_seconds(F.min("hour"))
    last_hour = unix_seconds(F.max("hour"))
    return (
        hourly_counts.agg(sequence(first_hour, last_hour, lit(HOUR)).alias("starts"))
        .select(explode("starts").alias("start"))
        .select(timestamp_seconds("start").alias("hour"))
        .join(hourly_counts, "hour", "left")
        .fillna({"transfer_count": 0})
    )


def detect_hourly_anomalies(transfers: DataFrame) -> DataFrame:
    """Score each hour's transfer count against the weekday or weekend median for that hour of day."""
    baseline_window = Window.partitionBy("clock_hour", "weekend")
    deviation = col("transfer_count") - col("usual_count")
    return (
        count_hourly_transfers(transfers)
        .withColumns({"clock_hour": hour_of_day("hour"), "weekend": is_weekend("hour")})
        .withColumn("usual_count", median("transfer_count").over(baseline_window))
        .withColumn("spread", median(F.abs(deviation)).over(baseline_window))
        .withColumn("score", deviation / greatest("spread", lit(1)))
        .withColumn("is_anomaly", F.abs("score") > ANOMALY_SCORE_THRESHOLD)
        .drop("clock_hour", "weekend")
    )
