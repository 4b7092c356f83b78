"""Metrics for the dashboard panels.

Headline KPIs read the raw landing table, including replayed rows. All other metrics read a mart.
Window functions here run over one row per day or size bucket, so they need no partitioning.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from chaintally.functions.amounts import mean_to_cents, safe_divide, total, sum_tokens
from chaintally.functions.sketches import count_distinct_values
from chaintally.functions.times import hour_of_day, in_period, start_of_day
from chaintally.marts.store import Marts
from chaintally.operators.frames import explode_alternatives, union_all
from chaintally.schemas import DOUBLE
from chaintally.warehouse.tables import Table, filter_by_period

TOP_ADDRESSES = 10
TRAILING_WINDOW_HOURS = (1, 24, 168, 336)


def headline_kpis(landed: DataFrame, approximate: bool = False) -> DataFrame:
    """Aggregate landed rows into one row of volume, transfer count, unique senders and mean size."""
    return landed.agg(
        sum_tokens().alias("total_volume"),
        count("*").alias("total_transfers"),
        count_distinct_values("from_address", approximate).alias("unique_senders"),
    ).withColumn("avg_transfer_size", safe_divide("total_volume", "total_transfers"))


def trailing_window_kpis(
    landing: Table, now: datetime, window_hours: Sequence[int] = TRAILING_WINDOW_HOURS
) -> DataFrame:
    """Compute volume, transfer count and unique senders per window ending at ``now`` (exclusive).

    All windows share one scan of the widest window's months and one shuffle by sender.
    """
    sender_aggs, window_metrics = [], []
    for hours in window_hours:
        in_window = col("block_timestamp") >= now - timedelta(hours=hours)
        sender_aggs += [
            F.sum(when(in_window, col("amount_raw"))).alias(f"volume_{hours}"),
            count_if(in_window).alias(f"rows_{hours}"),
        ]
        window_metrics.append(
            struct(
                lit(hours).alias("window_hours"),
                sum_tokens(f"volume_{hours}").alias("total_volume"),
                total(f"rows_{hours}").alias("total_transfers"),
                count_if(col(f"rows_{hours}") > 0).alias("unique_senders"),
            )
        )
    return (
        landing.read_period(now - timedelta(hours=max(window_hours)), now)
        .groupBy("from_address")
        .agg(*sender_aggs)
        .agg(array(*window_metrics).alias("windows"))
        .select(inline("windows"))
    )


def peak_hourly_volume(hourly: DataFrame) -> DataFrame:
    """Return the highest hourly volume and its hour, breaking ties by earliest hour."""
    sort_key = struct("volume_tokens", -unix_seconds("hour"))
    return hourly.agg(
        max_by("hour", sort_key).alias("hour"),
        zeroifnull(F.max("volume_tokens")).alias("volume_tokens"),
    )


def activity_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    """Sum transfer count and volume by UTC hour of day across all days."""
    return (
        hourly.groupBy(hour_of_day("hour").alias("hour_of_day"))
        .agg(*[F.sum(name).alias(name) for name in ("transfer_count", "volume_tokens")])
        .orderBy("hour_of_day")
    )


def _count_and_volume(fact: DataFrame, group_key: Column) -> DataFrame:
    return fact.groupBy(group_key).agg(
        count("*").alias("transfer_count"), sum_tokens().alias("volume_tokens")
    )


def size_bucket_shares(fact: DataFrame) -> DataFrame:
    """Compute transfer count, volume and their percentages per size bucket, highest volume first."""

    def pct_of_total(column: str) -> Column:
        return 100 * safe_divide(column, F.sum(column).over(Window.partitionBy()))

    shares = {
        "count_pct": pct_of_total("transfer_count"),
        "volume_pct": pct_of_total("volume_tokens"),
    }
    buckets = _count_and_volume(fact, col("size_bucket"))
    return buckets.withColumns(shares).orderBy(desc("volume_tokens"), "size_bucket")


def _top_addresses(
    fact: DataFrame, address_col: str, output_col: str, limit: int
) -> DataFrame:
    totals = _count_and_volume(fact, col(address_col).alias(output_col))
    return totals.orderBy(desc("volume_tokens"), output_col).limit(limit)


def top_senders(fact: DataFrame, limit: int = TOP_ADDRESSES) -> DataFrame:
    """Return the top senders by volume with their mean size, breaking ties by lowest address."""
    senders = _top_addresses(fact, "from_address", "sender", limit)
    return senders.withColumn(
        "avg_size", safe_divide("volume_tokens", "transfer_count")
    )


def top_receivers(fact: DataFrame, limit: int = TOP_ADDRESSES) -> DataFrame:
    """Return the top receivers by volume, breaking ties by lowest address."""
    return _top_addresses(fact, "to_address", "receiver", limit)


def cumulative_volume(daily: DataFrame) -> DataFrame:
    """Compute the running total of volume by day."""
    running_total = F.sum("volume_tokens").over(Window.orderBy("day"))
    return daily.select("day", running_total.alias("cumulative_volume")).orderBy("day")


def daily_summary_table(daily: DataFrame) -> DataFrame:
    """Format the daily mart for display: latest day first, with mean size rounded to cents."""
    avg_size = mean_to_cents(col("volume_tokens"), col("transfer_count")).cast("double")
    return daily.select(
        "day",
        "volume_tokens",
        "transfer_count",
        "unique_senders",
        avg_size.alias("avg_size"),
    ).orderBy(desc("day"))


def _unpivot_panels(metrics: DataFrame, label: Column, **panels: str) -> DataFrame:
    """Unpivot each row of ``metrics`` into one row per panel. ``panels`` maps names to columns."""
    projections = [
        {
            "panel": lit(name),
            "label": label.cast("string"),
            "reading": col(column).cast(DOUBLE),
        }
        for name, column in panels.items()
    ]
    return metrics.select(explode_alternatives(*projections))


def build_all_panels(
    landed: DataFrame,
    marts: Marts,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build all thirteen panels in a single query, as ``panel``, ``label`` and ``reading``.

    Panels use the current mart version and only the landed rows it covers. They span the full
    history by default, or the UTC days from ``since`` (inclusive) to ``until`` (exclusive).
    """
    version = marts.current()
    time_bounds = [day and start_of_day(day) for day in (since, until)]
    landed = version.covered(filter_by_period(landed, "block_timestamp", *time_bounds))
    fact = version.fact.read_period(*time_bounds)
    hourly = version.hourly.read().filter(in_period("hour", *time_bounds))
    daily = version.daily.read().filter(in_period("day", since, until))

    overall_label, day = lit("all"), col("day")
    return union_all(
        [
            _unpivot_panels(
                headline_kpis(landed),
                overall_label,
                total_volume="total_volume",
                total_transfers="total_transfers",
                unique_senders="unique_senders",
                avg_transfer_size="avg_transfer_size",
            ),
            _unpivot_panels(
                peak_hourly_volume(hourly),
                overall_label,
                peak_hourly_volume="volume_tokens",
            ),
            _unpivot_panels(
                activity_by_hour_of_day(hourly),
                col("hour_of_day"),
                volume_by_hour="volume_tokens",
                count_by_hour="transfer_count",
            ),
            _unpivot_panels(
                size_bucket_shares(fact),
                col("size_bucket"),
                count_by_bucket="transfer_count",
                volume_by_bucket="volume_tokens",
            ),
            _unpivot_panels(
                top_senders(fact), col("sender"), top_senders="volume_tokens"
            ),
            _unpivot_panels(
                top_receivers(fact), col("receiver"), top_receivers="volume_tokens"
            ),
            _unpivot_panels(
                cumulative_volume(daily), day, cumulative_volume="cumulative_volume"
            ),
            _unpivot_panels(daily_summary_table(daily), day, daily_summary="avg_size"),
        ]
    )
