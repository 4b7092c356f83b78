"""Per-address history reports: label history and fund holding times.

Both range-partition the ordered rows of a hot address, such as an exchange, to avoid task skew.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    unix_seconds,
    when,
)

from chaintally.analytics.addresses import to_ledger_entries, sum_tokens_where
from chaintally.chain import ZERO_ADDRESS
from chaintally.functions.amounts import safe_divide, total
from chaintally.functions.times import has_event_time
from chaintally.marts.models import filter_nonzero
from chaintally.operators.frames import union_all
from chaintally.operators.membership import KeyFilter
from chaintally.operators.ordered import partition_ordered
from chaintally.operators.skew import split_by_hot_keys
from chaintally.scratch import checkpoint

_CHAIN_ORDER = ("block_number", "log_index", "event_id")


def build_label_periods(address_labels: DataFrame) -> DataFrame:
    """Build SCD Type 2 label periods per lowercased address; the current one has a null ``valid_to``."""
    deduped_labels = (
        address_labels.filter(isnotnull("label"))
        .groupBy(
            lower("address").alias("address"), col("labeled_at").alias("valid_from")
        )
        .agg(F.min("label").alias("label"))
    )
    changes = (
        partition_ordered(deduped_labels, ["valid_from"], ["address"])
        .max_before(previous=struct("valid_from", "label"))
        .to_frame()
        .filter(~col("previous.label").eqNullSafe(col("label")))
        .select("address", "label", "valid_from")
    )
    changes_desc = partition_ordered(changes, [desc("valid_from")], ["address"])
    return changes_desc.min_before(valid_to=col("valid_from")).to_frame()


def build_label_history(transfers: DataFrame, address_labels: DataFrame) -> DataFrame:
    """Add sent and received totals to each period from :func:`build_label_periods`."""
    periods = checkpoint(build_label_periods(address_labels))
    is_sent = col("sent")
    entries = to_ledger_entries(
        transfers, col("block_timestamp").alias("moment"), "event_id"
    )
    period_starts = periods.select(
        "address",
        col("valid_from").alias("moment"),
        struct("valid_from", "valid_to", "label").alias("starting"),
    )
    timeline = checkpoint(
        union_all([period_starts, KeyFilter(periods, "address").matching(entries)])
    )
    # A period start has a null event_id, so it sorts before transfers with the same timestamp.
    return (
        partition_ordered(timeline, ["moment", "event_id", "sent"], ["address"])
        .max_before(running=col("starting"))
        .to_frame()
        .groupBy("address", coalesce("starting", "running").alias("period"))
        .agg(
            count_if(is_sent).alias("sent_count"),
            sum_tokens_where(is_sent).alias("sent_tokens"),
            count_if(~is_sent).alias("received_count"),
            sum_tokens_where(~is_sent).alias("received_tokens"),
        )
        .filter(isnotnull("period"))
        .select(
            "address",
            "period.label",
            "period.valid_from",
            "period.valid_to",
            *(
                f"{direction}_{metric}"
                for direction in ("sent", "received")
                for metric in ("count", "tokens")
            ),
        )
    )


def _compute_fifo_intervals(entries: DataFrame, cut: bool) -> DataFrame:
    """Compute each entry's ``start`` and ``stop`` offsets in its address's cumulative inflow.

    A receipt appends units and a payment consumes the oldest unspent ones. The cumulative unfunded
    amount equals the largest overdraft of the unadjusted running balance so far.
    """
    is_sent = col("sent")
    amount = col("amount_raw")
    outflow = when(is_sent, amount).otherwise(0)
    inflow = when(~is_sent, amount).otherwise(0)
    prior_outflow = col("paid_before")
    prior_inflow = col("got_before")
    consumed = prior_outflow - greatest("worst_overdraft", lit(0))
    start = when(is_sent, consumed).otherwise(prior_inflow)
    stop = when(is_sent, least(consumed + amount, prior_inflow)).otherwise(
        prior_inflow + amount
    )
    return (
        partition_ordered(entries, _CHAIN_ORDER, ["address"], cut)
        .sum_before(paid_before=outflow, got_before=inflow)
        .max_before(worst_overdraft=prior_outflow + outflow - prior_inflow - inflow)
        .to_frame()
        .withColumns({"start": start, "stop": stop})
        .select("address", is_sent, "event_id", amount, "seconds", "start", "stop")
    )


def _match_payments_to_receipts(intervals: DataFrame, cut: bool) -> DataFrame:
    """Return one row per payment, aggregating the receipts whose FIFO intervals overlap its own."""
    is_sent = col("sent")
    interval = struct("start", "stop", "event_id", "seconds")
    has_units = col("start") < col("stop")
    payment_interval = when(is_sent & has_units, interval)
    receipt_interval = when(~is_sent, interval)
    payment = coalesce(when(is_sent, interval), "payment")
    receipt = coalesce(receipt_interval, "receipt")
    overlap = least(payment["stop"], receipt["stop"]) - col("start")
    # Overlapping intervals are matched exactly once, on the row of the one that starts later.
    # A payment's own row carries its amount, so it is kept even if no receipt matches.
    matches = (
        partition_ordered(
            intervals.filter(is_sent | has_units),
            ["start", "sent", "event_id"],
            ["address"],
            cut,
        )
        .max_before(payment=payment_interval, receipt=receipt_interval)
        .to_frame()
        .filter(is_sent | (payment.isNotNull() & (overlap > 0)))
        .select(
            "address",
            payment["event_id"].alias("event_id"),
            when(is_sent, col("amount_raw")).alias("amount_raw"),
            when(overlap > 0, overlap).alias("units"),
            (payment["seconds"] - receipt["seconds"]).alias("held"),
        )
    )
    unit_seconds = F.sum(col("units").cast("double") * col("held"))
    return matches.groupBy("event_id", col("address").alias("sender")).agg(
        total("units").alias("funded_raw"),
        (total("amount_raw") - total("units")).alias("unfunded_raw"),
        count("units").alias("receipts_used"),
        safe_divide(unit_seconds, total("units")).alias("mean_held_seconds"),
    )


def compute_holding_times(transfers: DataFrame) -> DataFrame:
    """Compute holding times by matching each payment to its funding receipts in FIFO order.

    An address is hot if it exceeds a tenth of a partition's rows, since several such addresses can
    hash to the same partition. Hot addresses are range-partitioned; for the rest, every step reuses
    a single shuffle.
    """
    payments = filter_nonzero(transfers).filter(
        has_event_time() & (col("from_address") != col("to_address"))
    )
    epoch_seconds = unix_seconds("block_timestamp").alias("seconds")
    entries = to_ledger_entries(payments, *_CHAIN_ORDER, epoch_seconds).filter(
        col("address") != ZERO_ADDRESS
    )
    observation = Observation()
    entries = checkpoint(entries.observe(observation, count("*").alias("rows")))
    # Non-hot rows go through two sorts and an aggregation in one task, so triple the partition count.
    num_partitions = 3 * max(entries.rdd.getNumPartitions(), 1)
    hot_entries, other_entries = split_by_hot_keys(
        entries, ["address"], above=observation.get["rows"] // num_partitions // 10
    )
    return union_all(
        [
            _match_payments_to_receipts(
                checkpoint(_compute_fifo_intervals(hot_entries, cut=True)), cut=True
            ),
            _match_payments_to_receipts(
                _compute_fifo_intervals(
                    other_entries.repartition(num_partitions, "address"), cut=False
                ),
                cut=False,
            ),
        ]
    )
