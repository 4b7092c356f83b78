"""Marts with missing transfer timestamps imputed from block times or flagged as estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from chaintally.concurrency import run_together
from chaintally.decoding.headers import block_times
from chaintally.functions.times import has_event_time
from chaintally.marts import models
from chaintally.operators.frames import union_all
from chaintally.operators.skew import salted_join
from chaintally.quality.block_clock import interpolate_block_times
from chaintally.schemas import LONG, STRING, schema
from chaintally.scratch import materialize, scratch_scope
from chaintally.warehouse.tables import Table

ESTIMATED = "estimated"


def _known_block_times(landed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each block's header time, or else its latest landed time, with ``time_source``."""
    header_times_df = block_times(headers_df).select(
        "block_number",
        timestamp_seconds("header_seconds").alias("block_timestamp"),
        lit(True).alias("by_header"),
    )
    preferred = F.max(struct("by_header", "block_timestamp"))
    return (
        union_all(
            [header_times_df, landed_df.select("block_number", "block_timestamp")]
        )
        .filter(has_event_time())
        .groupBy("block_number")
        .agg(
            preferred["block_timestamp"].alias("block_timestamp"),
            when(preferred["by_header"], "header")
            .otherwise("landed")
            .alias("time_source"),
        )
    )


def impute_timestamps(landed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the staged transfers with missing timestamps imputed and a ``time_source`` column.

    The source is ``own``, ``header``, ``landed``, ``estimated`` (interpolated between the nearest
    known blocks) or ``undated``. Only transfers without an event time are joined to block times.
    """
    transfers_df = materialize(models.stg_transfers(landed_df), "staged")
    known_times_df = materialize(
        _known_block_times(landed_df, headers_df), "block-times"
    )
    undated_df = transfers_df.filter(~has_event_time())
    sources_df = known_times_df.drop("block_timestamp")
    times_df = interpolate_block_times(known_times_df, undated_df).join(
        sources_df, "block_number", "left"
    )
    fallback_source = when(isnull("estimated_at"), "undated").otherwise(ESTIMATED)
    imputed_df = salted_join(
        undated_df, times_df, ["block_number"], ["event_id"]
    ).withColumns(
        {
            "block_timestamp": coalesce("estimated_at", "block_timestamp"),
            "time_source": coalesce("time_source", fallback_source),
        }
    )
    dated_df = transfers_df.filter(has_event_time()).withColumn(
        "time_source", lit("own")
    )
    return dated_df.unionByName(
        materialize(imputed_df.select(*dated_df.columns), "redated")
    )


class RedatedMarts:
    """The three marts with imputed timestamps, stored beside the standard marts under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, path = spark, f"{root}/redated_marts"
        fact_schema = schema(models.ENRICHED_TRANSFER, time_source=STRING)
        hourly_schema = schema(models.HOURLY_ACTIVITY, estimated_count=LONG)
        daily_schema = schema(models.DAILY_SUMMARY, estimated_count=LONG)
        self.fact = Table(
            spark, f"{path}/fct_transfers", fact_schema, month_of="block_timestamp"
        )
        self.hourly = Table(spark, f"{path}/fct_hourly_activity", hourly_schema)
        self.daily = Table(spark, f"{path}/fct_daily_summary", daily_schema)

    def rebuild(self, landed_df: DataFrame, headers_df: DataFrame) -> None:
        """Overwrite all three marts without modifying the landing table."""
        extra_aggs = [
            count_if(col("time_source") == ESTIMATED).alias("estimated_count")
        ]
        with scratch_scope(self.spark):
            transfers_df = impute_timestamps(landed_df, headers_df)
            run_together(
                self.spark,
                lambda: self.fact.replace(models.fct_transfers(transfers_df)),
                lambda: self.hourly.replace(
                    models.fct_hourly_activity(transfers_df, more=extra_aggs)
                ),
                lambda: self.daily.replace(
                    models.fct_daily_summary(transfers_df, more=extra_aggs)
                ),
            )
