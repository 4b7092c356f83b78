"""Aggregations by address, address pair and address class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    unix_micros,
    when,
)

from chaintally.functions.amounts import total, sum_tokens
from chaintally.functions.times import has_event_time, utc_day
from chaintally.marts.models import filter_nonzero
from chaintally.operators.frames import explode_alternatives
from chaintally.operators.skew import salted_join

UNLABELED = "unlabeled"


def to_ledger_entries(transfers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each transfer into a sender row and a receiver row, distinguished by ``sent``."""
    sides = explode_alternatives(
        {"address": col("from_address"), "sent": lit(True)},
        {"address": col("to_address"), "sent": lit(False)},
    )
    return transfers.select(sides, "amount_raw", *extra_cols)


def sum_tokens_where(condition: Column) -> Column:
    """Sum the token amounts of rows matching ``condition``, returning 0 if none match."""
    return sum_tokens(when(condition, col("amount_raw")))


def get_latest_labels(address_labels: DataFrame) -> DataFrame:
    """Return the latest ``label`` for each lowercased address, breaking ties by smallest label."""
    latest = F.min(struct(-unix_micros("labeled_at"), "label"))
    return (
        address_labels.filter(isnotnull("label"))
        .groupBy(lower("address").alias("address"))
        .agg(latest["label"].alias("label"))
    )


def aggregate_address_pairs(transfers: DataFrame) -> DataFrame:
    """Aggregate the flow in each direction per unordered address pair, smaller address first."""
    is_a_to_b = col("from_address") <= col("to_address")
    is_b_to_a = col("from_address") > col("to_address")
    seen_at = when(has_event_time(), col("block_timestamp"))
    return transfers.groupBy(
        least("from_address", "to_address").alias("address_a"),
        greatest("from_address", "to_address").alias("address_b"),
    ).agg(
        count_if(is_a_to_b).alias("a_to_b_count"),
        count_if(is_b_to_a).alias("b_to_a_count"),
        sum_tokens_where(is_a_to_b).alias("a_to_b_tokens"),
        sum_tokens_where(is_b_to_a).alias("b_to_a_tokens"),
        F.min(seen_at).alias("first_seen"),
        F.max(seen_at).alias("last_seen"),
    )


def counterparty_netting(transfers: DataFrame) -> DataFrame:
    """Compute the net flow from ``address_a`` to ``address_b`` for pairs that paid each other."""
    return (
        aggregate_address_pairs(filter_nonzero(transfers))
        .filter((col("a_to_b_count") > 0) & (col("b_to_a_count") > 0))
        .withColumn("net_tokens", col("a_to_b_tokens") - col("b_to_a_tokens"))
        .drop("first_seen", "last_seen")
    )


def dim_addresses(transfers: DataFrame, address_labels: DataFrame) -> DataFrame:
    """Build the address dimension: sent/received totals, counterparties, first/last seen and label.

    Pairs are aggregated first, so counting counterparties needs no distinct count.
    """

    def build_side_columns(side: str, other_side: str) -> dict[str, Column]:
        return {
            "address": col(f"address_{side}"),
            "sent_count": col(f"{side}_to_{other_side}_count"),
            "sent_tokens": col(f"{side}_to_{other_side}_tokens"),
            "received_count": col(f"{other_side}_to_{side}_count"),
            "received_tokens": col(f"{other_side}_to_{side}_tokens"),
            "counterparties": (col("address_a") != col("address_b")).cast("long"),
        }

    _, *metric_names = build_side_columns("a", "b")
    return (
        aggregate_address_pairs(transfers)
        .select(
            explode_alternatives(
                build_side_columns("a", "b"), build_side_columns("b", "a")
            ),
            "first_seen",
            "last_seen",
        )
        .groupBy("address")
        .agg(
            *[F.sum(name).alias(name) for name in metric_names],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(get_latest_labels(address_labels), "address", "left")
    )


def compute_daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running balance per address for days with non-zero transfers."""
    is_sent = col("sent")
    running_window = Window.partitionBy("address").orderBy("day")
    balance = F.sum(col("inflow_tokens") - col("outflow_tokens")).over(running_window)
    return (
        to_ledger_entries(
            filter_nonzero(transfers), utc_day("block_timestamp").alias("day")
        )
        .groupBy("address", "day")
        .agg(
            sum_tokens_where(~is_sent).alias("inflow_tokens"),
            sum_tokens_where(is_sent).alias("outflow_tokens"),
        )
        .withColumn("balance_tokens", balance)
    )


def flows_between_classes(
    transfers: DataFrame,
    address_labels: DataFrame,
    pre_dedup_transfers: DataFrame | None = None,
) -> DataFrame:
    """Aggregate daily transfer count and volume by sender class and receiver class.

    If ``pre_dedup_transfers`` is given, hot senders are detected from a single column of it, so
    only the join itself depends on the deduplication.
    """
    latest_labels = get_latest_labels(address_labels)
    payments = filter_nonzero(transfers).withColumn("day", utc_day("block_timestamp"))
    sender_classes = latest_labels.toDF("from_address", "from_class")
    # Pre-aggregate by day and sender class so that hot receivers do not skew the second join.
    return (
        salted_join(
            payments,
            sender_classes,
            ["from_address"],
            ["event_id"],
            "left",
            pre_dedup_transfers,
        )
        .groupBy("day", "from_class", "to_address")
        .agg(count("*").alias("transfers"), F.sum("amount_raw").alias("amount_raw"))
        .join(latest_labels.toDF("to_address", "to_class"), "to_address", "left")
        .fillna(UNLABELED, ["from_class", "to_class"])
        .groupBy("day", "from_class", "to_class")
        .agg(
            total("transfers").alias("transfer_count"),
            sum_tokens().alias("volume_tokens"),
        )
    )
