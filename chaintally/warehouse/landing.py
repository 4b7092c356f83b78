"""The landing table: raw transfer records from every feed, including duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from chaintally.functions.times import utc_day
from chaintally.operators.frames import empty_frame, isin_names, union_all
from chaintally.schemas import INT, LONG, STRING, TIMESTAMP, TRANSFER, schema
from chaintally.warehouse.tables import LOAD_ID_COLUMN, MONTH_COLUMN, LoadTable

HISTORY_FEED = "history"
SORT_KEY = ("from_address", "block_timestamp", "event_id")

# The last three columns identify the source message and are null for feeds other than the topic.
LANDED = schema(
    TRANSFER, feed=STRING, appended_at=TIMESTAMP, msg_partition=INT, msg_offset=LONG
)


class LandingTable(LoadTable):
    """Raw transfers, partitioned by event month and load, and sorted by sender, time and id.

    The table can be seeded with the ``history`` of an earlier table. Those rows are read in place
    as an immutable load, so even a large table needs no copying.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ) -> None:
        super().__init__(
            spark, path, LANDED, month_of="block_timestamp", sort_by=SORT_KEY
        )
        self._history = history

    def land(self, transfers: DataFrame, feed: str, load_id: str) -> None:
        """Append one load of transfers from a feed."""
        self.append(self._as_landed(transfers, feed), load_id)

    def land_loads(self, transfers: DataFrame, feed: str, load_id: Column) -> None:
        """Append multiple loads of transfers in one pass."""
        self.append_loads(
            self._as_landed(transfers, feed).withColumn(LOAD_ID_COLUMN, load_id)
        )

    def separate_loads(self) -> set[str]:
        """Return the ids of unmerged loads, including any history that is read in place."""
        return super().separate_loads() | (
            set() if self._history is None else {HISTORY_FEED}
        )

    def old_loads(self, max_age: timedelta) -> set[str]:
        """Return unmerged loads whose last ingestion date is over ``max_age`` before the latest."""
        unmerged = self.read().filter(
            isin_names(LOAD_ID_COLUMN, super().separate_loads())
        )
        last_day_by_load = dict(
            unmerged.groupBy(LOAD_ID_COLUMN)
            .agg(F.max(utc_day("ingested_at")))
            .collect()
        )
        latest_day = max(last_day_by_load.values(), default=None)
        return {
            load_id
            for load_id, day in last_day_by_load.items()
            if latest_day - day > max_age
        }

    def _as_landed(self, transfers: DataFrame, feed: str) -> DataFrame:
        with_feed = transfers.withColumn("feed", lit(feed))
        return union_all([empty_frame(self.spark, LANDED), with_feed])

    def _scan(self, folders: list[str]) -> DataFrame:
        loads = super()._scan(folders)
        if self._history is None:
            return loads
        history = self._with_month(self._history.select(*TRANSFER.names))
        lineage_cols = dict.fromkeys(["feed", LOAD_ID_COLUMN], lit(HISTORY_FEED))
        return union_all([loads, history.withColumns(lineage_cols)])


def summarize_feeds(landed: DataFrame) -> DataFrame:
    """Summarize rows, distinct events, volume and exclusive events per feed and month.

    An event is exclusive if no other feed has it in any month.
    """
    # The first aggregation leaves one row per event, feed and month, so window partitions are small.
    event_window = Window.partitionBy("event_id")
    return (
        landed.groupBy("event_id", "feed", MONTH_COLUMN)
        .agg(count("*").alias("copies"), F.sum("amount_raw").alias("amount_raw"))
        .withColumn(
            "exclusive",
            F.min("feed").over(event_window) == F.max("feed").over(event_window),
        )
        .groupBy("feed", MONTH_COLUMN)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_events"),
            F.sum("amount_raw").alias("volume_raw"),
            count_if("exclusive").alias("only_here"),
        )
    )
