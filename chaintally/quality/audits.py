"""Data quality audits for the landing table and the transfer topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from chaintally.decoding.messages import judge_messages, extract_valid_transfers
from chaintally.functions.amounts import total, sum_tokens
from chaintally.functions.identity import event_id, is_address
from chaintally.functions.times import has_event_time, utc_day
from chaintally.marts.models import lowercase_addresses, filter_nonzero
from chaintally.operators.ordered import partition_ordered
from chaintally.operators.versions import latest_versions
from chaintally.schemas import TRANSFER_COLUMNS
from chaintally.scratch import checkpoint, materialize


def duplicate_event_ids(landed: DataFrame) -> DataFrame:
    """Return event ids with multiple non-zero rows. ``variants == 1`` indicates pure replays."""
    value_cols = [
        name for name in TRANSFER_COLUMNS if name not in ("event_id", "ingested_at")
    ]
    return (
        lowercase_addresses(filter_nonzero(landed))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(*value_cols).alias("variants"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(col("row_count") > 1)
    )


def find_integrity_violations(landed: DataFrame) -> DataFrame:
    """Count the rows that violate each integrity rule, per event id."""
    key_cols = ["lower_hash", "log_index"]
    df = landed.withColumn("lower_hash", lower("tx_hash"))
    # Keys with multiple event ids are rare. Materializing them gives Spark size statistics, so it
    # can broadcast a small result instead of shuffling the landing table a second time.
    conflicting_keys = materialize(
        df.groupBy(*key_cols)
        .agg((F.min("event_id") != F.max("event_id")).alias("is_split"))
        .filter("is_split"),
        "split-identities",
    )
    rules = {
        "id_mismatch": col("event_id") != event_id(col("tx_hash"), col("log_index")),
        "split_identity": col("is_split"),
        "malformed_address": ~(
            is_address(col("from_address")) & is_address(col("to_address"))
        ),
        "undated": ~has_event_time(),
        "ingested_before_event": col("ingested_at") < col("block_timestamp"),
    }
    violated_rule = explode(array(*[when(cond, name) for name, cond in rules.items()]))
    return (
        df.join(conflicting_keys, key_cols, "left")
        .select("event_id", violated_rule.alias("rule_name"))
        .filter(isnotnull("rule_name"))
        .groupBy("event_id", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def replay_inflation_by_day(landed: DataFrame) -> DataFrame:
    """Return daily rows and volume before and after deduplication, and the excess row share."""

    def aggregate_by_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(utc_day("block_timestamp").alias("day")).agg(
            F.count("*").alias(f"{prefix}_rows"), sum_tokens().alias(f"{prefix}_tokens")
        )

    excess_rows = col("landed_rows") - col("kept_rows")
    return (
        aggregate_by_day(landed, "landed")
        .join(aggregate_by_day(latest_versions(landed), "kept"), "day", "left")
        .withColumns({name: zeroifnull(name) for name in ("kept_rows", "kept_tokens")})
        .withColumn("excess_share", excess_rows / col("landed_rows"))
    )


def feed_agreement(landed: DataFrame) -> DataFrame:
    """Count events shared with other feeds, and those with mismatched values, per feed and field.

    Uses each feed's latest version of an event and compares addresses case-insensitively.
    """
    # Window partitions are tiny because there is only one row per feed and event.
    event_window = Window.partitionBy("event_id")

    def has_multiple_values(column: str) -> Column:
        return F.min(column).over(event_window) != F.max(column).over(event_window)

    comparisons = [
        struct(lit(field).alias("field"), has_multiple_values(field).alias("disputed"))
        for field in (
            "block_number",
            "block_timestamp",
            "from_address",
            "to_address",
            "amount_raw",
        )
    ]
    return (
        lowercase_addresses(latest_versions(landed, ["event_id", "feed"]))
        .withColumns(
            {"shared": has_multiple_values("feed"), "verdicts": array(*comparisons)}
        )
        .filter("shared")
        .select("event_id", "feed", inline("verdicts"))
        .groupBy("feed", "field")
        .agg(
            F.count("*").alias("shared_events"),
            count_if("disputed").alias("disputed_events"),
            F.min(when(col("disputed"), col("event_id"))).alias("example_event_id"),
        )
    )


def topic_order_audit(messages: DataFrame) -> DataFrame:
    """Return key skew and out-of-order block statistics for each topic partition."""
    audit = _key_skew_stats(messages).join(
        _out_of_order_stats(messages), "msg_partition", "left"
    )
    return audit.fillna({"out_of_order": 0, "max_blocks_behind": 0})


def _key_skew_stats(messages: DataFrame) -> DataFrame:
    count = col("count")
    has_key = isnotnull("msg_key")
    return (
        messages.groupBy("msg_partition", "msg_key")
        .count()
        .groupBy("msg_partition")
        .agg(
            F.sum(count).alias("message_count"),
            total(when(~has_key, count)).alias("null_keys"),
            count_if(has_key).alias("distinct_keys"),
            F.max(when(has_key, count).otherwise(0)).alias("top_key_messages"),
        )
    )


def _out_of_order_stats(messages: DataFrame) -> DataFrame:
    valid_transfers = extract_valid_transfers(judge_messages(messages))
    blocks = checkpoint(
        valid_transfers.select("msg_partition", "msg_offset", "block_number")
    )
    blocks_behind = col("highest") - col("block_number")
    return (
        partition_ordered(blocks, ["msg_offset"], keys=["msg_partition"])
        .max_before(highest=col("block_number"))
        .to_frame()
        .filter(blocks_behind > 0)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("out_of_order"),
            F.max(blocks_behind).alias("max_blocks_behind"),
        )
    )
