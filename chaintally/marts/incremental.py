"""A daily mart that is refreshed incrementally by overwriting only the affected day partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    struct,
    when,
    zeroifnull,
)

from chaintally.functions.times import utc_day
from chaintally.marts import models
from chaintally.operators.frames import distinct_values
from chaintally.operators.membership import KeyFilter
from chaintally.operators.versions import version_rank
from chaintally.schemas import TRANSFER_COLUMNS
from chaintally.warehouse.tables import Table


class IncrementalDailyMart(Table):
    """The daily summary table, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, models.DAILY_SUMMARY, partition_by=["day"])

    def build(self, landed: DataFrame) -> None:
        """Fully rebuild the mart from ``landed``."""
        self.replace(models.fct_daily_summary(models.stg_transfers(landed)))

    def apply(self, existing: DataFrame, incoming: DataFrame) -> list[date]:
        """Merge ``incoming`` rows into a mart built from ``existing``; return the days overwritten.

        Affected days are fully recomputed rather than adjusted, so the operation is idempotent.
        """
        days = find_affected_days(existing, incoming)
        if days:
            landed = existing.select(*TRANSFER_COLUMNS).union(
                incoming.select(*TRANSFER_COLUMNS)
            )
            transfers = models.stg_transfers_where(
                landed, utc_day("block_timestamp").isin(days)
            )
            self.replace_partitions(models.fct_daily_summary(transfers), scope=days)
        return days


def find_affected_days(existing: DataFrame, incoming: DataFrame) -> list[date]:
    """Return the days of incoming inserts and updates, and of the versions they supersede."""

    def max_version_rank(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("event_id").agg(F.max(version_rank()).alias(alias))

    matched_existing = KeyFilter(incoming, also_in=existing).matching(existing)
    days = array(utc_day("new.block_timestamp"), utc_day("old.block_timestamp"))
    changes = (
        max_version_rank(incoming, "new")
        .join(max_version_rank(matched_existing, "old"), "event_id", "left")
        .filter(isnull("old") | (col("new") > col("old")))
    )
    return distinct_values(changes, explode(array_compact(days)))


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare daily count and volume between two mart snapshots and add a ``change_kind``."""

    def select_metrics(mart: DataFrame, alias: str) -> DataFrame:
        return mart.select(
            "day", struct("transfer_count", "volume_tokens").alias(alias)
        )

    change_kind = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(col("before") != col("after"), "updated")
        .otherwise("unchanged")
    )
    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), "day", "full"
    )
    return joined.select(
        "day",
        zeroifnull("before.transfer_count").alias("count_before"),
        zeroifnull("before.volume_tokens").alias("volume_before"),
        zeroifnull("after.transfer_count").alias("count_after"),
        zeroifnull("after.volume_tokens").alias("volume_after"),
        change_kind.alias("change_kind"),
    )
