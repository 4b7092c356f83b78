"""Queries that compute the models and dashboard metrics from a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chaintally.functions.times import EPOCH, get_max_timestamp
from chaintally.marts import dashboard, models
from chaintally.marts.drill import simulate_publish_failure
from chaintally.marts.incremental import IncrementalDailyMart, compare_days
from chaintally.marts.models import read_transfers
from chaintally.marts.redating import RedatedMarts
from chaintally.marts.store import Marts
from chaintally.scratch import checkpoint, scratch_path
from chaintally.sources.tables import read_table
from chaintally.warehouse.layout import Warehouse


def stg_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transfer, with lowercase addresses."""
    return read_transfers(spark, data_dir)


def int_transfers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transfers with token amount and size bucket, including zero amounts."""
    return models.int_transfers_enriched(read_transfers(spark, data_dir))


def fct_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated non-zero transfers with token amount and size bucket."""
    return models.fct_transfers(read_transfers(spark, data_dir))


def fct_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer count, volume and unique senders by UTC hour."""
    return models.fct_hourly_activity(read_transfers(spark, data_dir))


def fct_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer count, volume, unique senders and mean amount by UTC day."""
    return models.fct_daily_summary(read_transfers(spark, data_dir))


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all marts in ``target`` (default: a scratch path); return control totals per model."""
    marts = Marts(spark, target or scratch_path(spark, "marts"))
    return marts.rebuild(read_table(spark, data_dir, "raw_transfers")).control_totals()


def _split_by_ingestion(
    landed: DataFrame, holdout: timedelta
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = (
        col("ingested_at")
        < (get_max_timestamp(landed, "ingested_at") or EPOCH) - holdout
    )
    return landed.filter(is_before_cutoff), landed.filter(~is_before_cutoff)


def publish_mart_versions(
    spark: SparkSession, data_dir: str, holdout: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the mart totals readers see after a failed rebuild and the next successful one."""
    loads = _split_by_ingestion(read_table(spark, data_dir, "raw_transfers"), holdout)
    warehouse = Warehouse.scratch(spark)
    return simulate_publish_failure(*loads, warehouse.landing, warehouse.marts)


def redate_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the fact mart with missing timestamps backfilled from known or estimated times."""
    marts = RedatedMarts(spark, target or scratch_path(spark, "warehouse"))
    headers = read_table(spark, data_dir, "block_headers")
    marts.rebuild(read_table(spark, data_dir, "raw_transfers"), headers)
    return marts.fact.read().select(
        "event_id", "block_number", "block_timestamp", "amount_tokens", "time_source"
    )


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, holdout: timedelta = timedelta(days=7)
) -> DataFrame:
    """Apply recently ingested rows (default: the last week) to a daily mart and diff it by day."""
    landed = read_table(spark, data_dir, "raw_transfers")
    existing, incoming = _split_by_ingestion(landed, holdout)
    mart = IncrementalDailyMart(spark, scratch_path(spark, "daily-mart"))
    mart.build(existing)
    before = checkpoint(mart.read())
    mart.apply(existing, incoming)
    return compare_days(before, mart.read())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landing table volume, transfer count, unique senders and mean size, with replays."""
    return dashboard.headline_kpis(read_table(spark, data_dir, "raw_transfers"))


def trailing_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for the hour, day, week and two weeks before the latest poll."""
    now = get_max_timestamp(read_table(spark, data_dir, "chain_heads"), "polled_at")
    warehouse = Warehouse.scratch(spark)
    warehouse.import_history(read_table(spark, data_dir, "raw_transfers"))
    kpis = dashboard.trailing_window_kpis(warehouse.landing, now or EPOCH)
    return kpis.filter(lit(now is not None))


def peak_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the highest volume."""
    return dashboard.peak_hourly_volume(fct_hourly_activity(spark, data_dir))


def activity_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transfer count and volume by UTC hour of day over the full history."""
    return dashboard.activity_by_hour_of_day(fct_hourly_activity(spark, data_dir))


def size_bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer count, volume and their percentages of the total per size bucket."""
    return dashboard.size_bucket_shares(fct_transfers(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by volume."""
    return dashboard.top_senders(fct_transfers(spark, data_dir))


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten receivers by volume."""
    return dashboard.top_receivers(fct_transfers(spark, data_dir))


def cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of volume by day."""
    return dashboard.cumulative_volume(fct_daily_summary(spark, data_dir))


def daily_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format daily metrics for display: latest day first, with mean size rounded to cents."""
    return dashboard.daily_summary_table(fct_daily_summary(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and all dashboard panels from a single file listing of the landing table."""
    landed = read_table(spark, data_dir, "raw_transfers")
    marts = Marts(spark, scratch_path(spark, "marts"))
    marts.rebuild(landed)
    return dashboard.build_all_panels(landed, marts)
