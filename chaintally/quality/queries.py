"""Data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.times import has_event_time
from chaintally.marts.models import stg_transfers_where
from chaintally.quality import audits, block_clock, freshness
from chaintally.quality.reconciliation import reconcile
from chaintally.sources.tables import read_table


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each hourly run, whether an event from the last two hours landed in time."""
    landed = read_table(spark, data_dir, "raw_transfers")
    return freshness.freshness_at_polls(
        landed, read_table(spark, data_dir, "chain_heads")
    )


def ingestion_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and the number of transfers with a lag over 90 minutes."""
    return freshness.ingestion_lag_by_day(read_table(spark, data_dir, "raw_transfers"))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event ids that would fail the uniqueness check without deduplication."""
    return audits.duplicate_event_ids(read_table(spark, data_dir, "raw_transfers"))


def raw_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed rows with wrong or conflicting ids, malformed addresses or invalid times."""
    return audits.find_integrity_violations(
        read_table(spark, data_dir, "raw_transfers")
    )


def replay_inflation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much replayed and superseded rows inflate daily row counts and volume."""
    return audits.replay_inflation_by_day(read_table(spark, data_dir, "raw_transfers"))


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key skew and out-of-order messages for each topic partition."""
    return audits.topic_order_audit(read_table(spark, data_dir, "transfer_messages"))


def reconcile_source_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra events in the landing table for each successfully fetched range."""
    responses = read_table(spark, data_dir, "rpc_responses")
    return reconcile(responses, read_table(spark, data_dir, "raw_transfers"))


def block_pace_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed blocks per second for each day, to validate lookback settings."""
    return block_clock.block_pace_by_day(read_table(spark, data_dir, "raw_transfers"))


def estimate_undated_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate an event time from neighbouring blocks for each transfer still missing one."""
    landed = read_table(spark, data_dir, "raw_transfers")
    return block_clock.estimate_times(
        stg_transfers_where(landed, ~has_event_time()), landed
    )
