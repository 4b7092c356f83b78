"""Hourly and daily rollups of the landing table in raw units, without deduplication.

Partial aggregates are stored per load id, so an update reads only that load, replays are
idempotent, and feeds can update the rollups concurrently. They are merged on read. A bucket's
distinct sender count is exact if it comes from one load, and estimated from HLL sketches otherwise.
"""

import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, lit, when

from chaintally.concurrency import run_together
from chaintally.functions.amounts import safe_divide
from chaintally.functions.sketches import estimate_union, build_hll_sketch
from chaintally.functions.times import DAY, HOUR, floor_time
from chaintally.operators.frames import isin_names, union_all
from chaintally.schemas import BINARY, LONG, RAW_AMOUNT, TIMESTAMP, schema
from chaintally.warehouse.landing import HISTORY_FEED, LandingTable
from chaintally.warehouse.tables import LOAD_ID_COLUMN, LoadTable

LOAD_TOTALS = schema(
    bucket_start=TIMESTAMP,
    transfer_count=LONG,
    volume_raw=RAW_AMOUNT,
    unique_senders=LONG,
    senders=BINARY,
)

_BUCKET_SECONDS = {"hour": HOUR, "day": DAY}
_ADDITIVE_COLUMNS = ("transfer_count", "volume_raw")


def _aggregate_by_load(landed: DataFrame, grain: str) -> DataFrame:
    """Aggregate by load and time bucket. Input without a load id column is treated as history."""
    load_id = (
        col(LOAD_ID_COLUMN) if LOAD_ID_COLUMN in landed.columns else lit(HISTORY_FEED)
    )
    bucket = floor_time("block_timestamp", _BUCKET_SECONDS[grain])
    return (
        landed.groupBy(
            load_id.alias(LOAD_ID_COLUMN), bucket.alias("bucket_start"), "from_address"
        )
        .agg(
            count("*").alias("transfer_count"), F.sum("amount_raw").alias("volume_raw")
        )
        .groupBy(LOAD_ID_COLUMN, "bucket_start")
        .agg(
            *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
            count("from_address").alias("unique_senders"),
            build_hll_sketch("from_address").alias("senders"),
        )
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    exact_sender_count = when(count("*") == 1, F.max("unique_senders"))
    return totals.groupBy("bucket_start").agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
        exact_sender_count.otherwise(estimate_union("senders")).alias("unique_senders"),
        hll_union_agg("senders").alias("senders"),
    )


def _finalize_rollup(totals: DataFrame) -> DataFrame:
    mean = safe_divide("volume_raw", "transfer_count")
    return _merge_totals(totals).drop("senders").withColumn("avg_amount_raw", mean)


def build_raw_rollup(landed: DataFrame, grain: str) -> DataFrame:
    """Compute count, volume, exact distinct senders and mean amount per event ``hour`` or ``day``."""
    return _finalize_rollup(_aggregate_by_load(landed.drop(LOAD_ID_COLUMN), grain))


class Rollups:
    """The hourly and daily rollup tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.tables = {
            grain: LoadTable(
                spark, f"{path}/{folder}", LOAD_TOTALS, sort_by=["bucket_start"]
            )
            for grain, folder in (("hour", "hourly"), ("day", "daily"))
        }

    def bootstrap(self, landed: DataFrame) -> list[str]:
        """Populate each empty rollup from all of ``landed``; return the grains populated."""
        empty_grains = [
            grain for grain, table in self.tables.items() if table.is_empty()
        ]
        run_together(
            self.spark, *[partial(self._store, landed, grain) for grain in empty_grains]
        )
        return empty_grains

    def add(self, load: DataFrame) -> None:
        """Aggregate a load's landed rows into both rollups."""
        run_together(
            self.spark, *[partial(self._store, load, grain) for grain in self.tables]
        )

    def refresh(self, landing: LandingTable) -> None:
        """Backfill loads missing from a rollup, e.g. after an interruption. Only those are read."""
        if load_ids := landing.separate_loads():
            for grain in self.tables.keys() - self.bootstrap(landing.read()):
                if missing_ids := self.tables[grain].unknown_among(load_ids):
                    self._store(
                        landing.read().filter(isin_names(LOAD_ID_COLUMN, missing_ids)),
                        grain,
                    )

    def merge_loads(self, load_ids: Collection[str], file_bytes: int) -> None:
        """Compact the totals of the given loads into one row per bucket."""
        merged_load_id = lit(f"merged-{uuid.uuid4().hex}")

        def combine_totals(totals: DataFrame) -> DataFrame:
            return _merge_totals(totals).withColumn(LOAD_ID_COLUMN, merged_load_id)

        for table in self.tables.values():
            table.merge_loads(load_ids, file_bytes, combine_totals)

    def read(self) -> DataFrame:
        """Return both rollups with a ``grain`` column. Hourly rows have a null mean amount."""
        hourly, daily = (
            _finalize_rollup(table.read()).select(lit(grain).alias("grain"), "*")
            for grain, table in self.tables.items()
        )
        return union_all([daily, hourly.drop("avg_amount_raw")])

    def _store(self, landed: DataFrame, grain: str) -> None:
        self.tables[grain].append_loads(_aggregate_by_load(landed, grain))
