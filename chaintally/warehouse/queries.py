"""Table maintenance queries, run on a data folder's landing table in a scratch warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, to_date

from chaintally.functions.times import utc_day, utc_week
from chaintally.schemas import TRANSFER
from chaintally.scratch import scratch_path, scratch_scope
from chaintally.sources.tables import read_table
from chaintally.warehouse.canonical import CanonicalTable, compact
from chaintally.warehouse.landing import HISTORY_FEED, LandingTable
from chaintally.warehouse.layout import MERGE_AFTER, MERGED_FILE_BYTES
from chaintally.warehouse.rollups import Rollups
from chaintally.warehouse.tables import LOAD_ID_COLUMN, MONTH_COLUMN, LoadTable

logger = logging.getLogger(__name__)


def upsert_canonical_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rows one ingestion week at a time and return the canonical table."""
    landed = read_table(spark, data_dir, "raw_transfers")
    table = CanonicalTable(spark, scratch_path(spark, "canonical"))
    with scratch_scope(spark):
        weekly_loads = LoadTable(spark, scratch_path(spark, "weekly-loads"), TRANSFER)
        weekly_loads.append_loads(
            landed.withColumn(LOAD_ID_COLUMN, utc_week("ingested_at").cast("string"))
        )
        for week in sorted(weekly_loads.separate_loads()):
            table.merge(weekly_loads.read_load(week))
    return table.read().drop(MONTH_COLUMN)


def merge_landing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact old daily loads, replay the first and last day, and summarize by month and load."""
    landed = read_table(spark, data_dir, "raw_transfers")
    landing = LandingTable(spark, scratch_path(spark, "landing"))
    load_day = utc_day("ingested_at").cast("string")
    landing.land_loads(landed, HISTORY_FEED, load_day)
    days = sorted(landing.separate_loads())
    report = landing.merge_loads(landing.old_loads(MERGE_AFTER), MERGED_FILE_BYTES)
    logger.info(
        "Merging turned %d files into %d", report.files_before, report.files_after
    )
    for day in days[:1] + days[-1:]:
        landing.land(landed.filter(load_day == day), HISTORY_FEED, day)

    merged = (
        landing.read_merged()
        .select(LOAD_ID_COLUMN, lit(True).alias("merged"))
        .distinct()
    )
    return (
        landing.read()
        .groupBy(MONTH_COLUMN, LOAD_ID_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            F.sum("amount_raw").alias("volume_raw"),
        )
        .join(merged, LOAD_ID_COLUMN, "left")
        .select(
            MONTH_COLUMN,
            to_date(LOAD_ID_COLUMN).alias("load_day"),
            "row_count",
            "distinct_events",
            "volume_raw",
            isnotnull("merged").alias("merged"),
        )
    )


def compact_by_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table compacted to the latest row per sender, event time and id."""
    landed = read_table(spark, data_dir, "raw_transfers")
    return compact(landed, scratch_path(spark, "compacted")).read().drop(MONTH_COLUMN)


def bootstrap_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the hourly and daily rollups twice and return them. The second run is a no-op."""
    landed = read_table(spark, data_dir, "raw_transfers")
    rollups = Rollups(spark, scratch_path(spark, "rollups"))
    rollups.bootstrap(landed)
    rollups.bootstrap(landed)
    return rollups.read()
