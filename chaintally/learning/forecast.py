"""Forecast hourly transfer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    sqrt,
    unix_seconds,
)

from chaintally.analytics.activity import count_hourly_transfers
from chaintally.functions.times import HOUR, hour_of_day, is_weekend
from chaintally.scratch import checkpoint

HORIZON_HOURS = 168

# Counts are clipped to this many Poisson standard deviations around their seasonal bucket's median.
_CLIP_DEVIATIONS = 2


def forecast_last_week(
    transfers: DataFrame, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return ``actual_count`` and ``forecast_count`` for each of the last ``horizon_hours`` hours.

    The model is a seasonal profile trained on all earlier hours, bucketed by hour of day and
    weekday or weekend. Buckets with no training data fall back to the overall training median.
    """
    bucket_columns = {"clock_hour": hour_of_day("hour"), "weekend": is_weekend("hour")}
    hourly_counts = checkpoint(
        count_hourly_transfers(transfers).withColumns(bucket_columns)
    )
    last_hour_start = hourly_counts.agg(unix_seconds(F.max("hour"))).first()[0] or 0
    is_training = unix_seconds("hour") <= last_hour_start - horizon_hours * HOUR

    train_df = hourly_counts.filter(is_training)
    overall_median = train_df.agg(F.median("transfer_count")).scalar()
    return (
        hourly_counts.filter(~is_training)
        .join(
            _compute_winsorized_means(train_df, list(bucket_columns)),
            list(bucket_columns),
            "left",
        )
        .select(
            "hour",
            col("transfer_count").alias("actual_count"),
            coalesce("level", overall_median).alias("forecast_count"),
        )
        .filter(isnotnull("forecast_count"))
    )


def _compute_winsorized_means(train_df: DataFrame, bucket_keys: list[str]) -> DataFrame:
    """Return each bucket's mean count after clipping outliers (outages, spikes) around its median."""
    median = F.median("transfer_count").over(Window.partitionBy(*bucket_keys))
    margin = _CLIP_DEVIATIONS * sqrt(median + 1)
    clipped = least(greatest("transfer_count", median - margin), median + margin)
    return (
        train_df.withColumn("level", clipped)
        .groupBy(*bucket_keys)
        .agg(avg("level").alias("level"))
    )
