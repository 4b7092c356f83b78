"""Incremental event-time rollups that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from chaintally.functions.amounts import safe_divide, to_tokens, sum_tokens
from chaintally.functions.sketches import build_hll_sketch
from chaintally.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    has_event_time,
    utc_day,
    truncate_to_hour,
)
from chaintally.operators.frames import union_all
from chaintally.schemas import BINARY, DATE, LONG, RAW_AMOUNT, TIMESTAMP, schema
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable, deduplicate_stream

_TOTALS = schema(transfer_count=LONG, volume_raw=RAW_AMOUNT)


def _transfer_aggregates() -> list:
    return [
        count("amount_raw").alias("transfer_count"),
        F.sum("amount_raw").alias("volume_raw"),
    ]


def _sum_columns(*names: str) -> list:
    return [F.sum(name).alias(name) for name in names]


class HourlyRollup(StreamJob):
    """Transfer count, volume and approximate distinct senders per hour.

    Uses HLL sketches because summing per-batch distinct counts would double-count senders.
    """

    INPUT_COLUMNS = ("block_timestamp", "from_address", "amount_raw")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        rollup_schema = schema(schema(hour=TIMESTAMP), _TOTALS, senders=BINARY)
        self._rollup = BatchTable(spark, f"{path}/rollup", rollup_schema, self._merge)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's hourly totals and sender sketches."""
        by_hour = batch.groupBy(truncate_to_hour("block_timestamp").alias("hour"))
        sender_sketch = build_hll_sketch("from_address").alias("senders")
        self._rollup.write(
            by_hour.agg(*_transfer_aggregates(), sender_sketch), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current hourly rollup."""
        estimate = hll_sketch_estimate("senders")
        return (
            self._rollup.read().withColumn("unique_senders", estimate).drop("senders")
        )

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        sender_sketch = hll_union_agg("senders").alias("senders")
        return partials.groupBy("hour").agg(
            *_sum_columns(*_TOTALS.names), sender_sketch
        )


class DailyRollup(StreamJob):
    """Transfer count, volume, mean amount and exact distinct senders per day."""

    INPUT_COLUMNS = ("block_timestamp", "from_address", "amount_raw")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        rollup_schema = schema(schema(day=DATE), _TOTALS, unique_senders=LONG)
        self._rollup = BatchTable(spark, f"{path}/rollup", rollup_schema, self._merge)

    def prepare(self, landed: DataFrame) -> DataFrame:
        """Union all amounts with senders deduplicated per day. Both are additive across batches."""
        transfers = landed.withColumn("day", utc_day("block_timestamp"))
        new_senders = deduplicate_stream(transfers, ["day", "from_address"])
        return union_all([transfers.select("day", "amount_raw"), new_senders])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's partial aggregates per day."""
        new_sender_count = count("from_address").alias("unique_senders")
        self._rollup.write(
            batch.groupBy("day").agg(*_transfer_aggregates(), new_sender_count),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current daily rollup."""
        mean = safe_divide("volume_raw", "transfer_count")
        return self._rollup.read().withColumn("avg_amount_raw", mean)

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("day").agg(
            *_sum_columns(*_TOTALS.names, "unique_senders")
        )


class SlidingVolume(StreamJob):
    """Deduplicated count, volume and maximum amount per one-hour window, sliding every 15 minutes.

    Rows are pre-aggregated into 15-minute panes; only the panes are exploded into four windows each.
    """

    INPUT_COLUMNS = ("event_id", "block_timestamp", "amount_raw")
    WINDOW_SECONDS = HOUR
    SLIDE_SECONDS = 15 * MINUTE

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        pane_schema = schema(schema(pane=TIMESTAMP), _TOTALS, largest_raw=RAW_AMOUNT)
        self._panes = BatchTable(spark, f"{path}/panes", pane_schema, self._merge)

    def prepare(self, landed: DataFrame) -> DataFrame:
        """Keep rows with an event time and deduplicate on event id, timestamp and amount."""
        return deduplicate_stream(landed.filter(has_event_time()), self.INPUT_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's partial aggregates per 15-minute pane."""
        by_pane = batch.groupBy(
            floor_time("block_timestamp", self.SLIDE_SECONDS).alias("pane")
        )
        max_amount = F.max("amount_raw").alias("largest_raw")
        self._panes.write(by_pane.agg(*_transfer_aggregates(), max_amount), batch_id)

    def read(self) -> DataFrame:
        """Return the current aggregates for every non-empty window."""
        offset = explode(lit(list(range(0, self.WINDOW_SECONDS, self.SLIDE_SECONDS))))
        window_start = timestamp_seconds(unix_seconds("pane") - col("lead"))
        return (
            self._panes.read()
            .withColumn("lead", offset)
            .groupBy(window_start.alias("window_start"))
            .agg(
                *_sum_columns("transfer_count"),
                sum_tokens("volume_raw").alias("volume_tokens"),
                to_tokens(F.max("largest_raw")).alias("largest_tokens"),
            )
        )

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        max_amount = F.max("largest_raw").alias("largest_raw")
        return partials.groupBy("pane").agg(*_sum_columns(*_TOTALS.names), max_amount)
