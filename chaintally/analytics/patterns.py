"""Payment patterns: batches, bursts, forwarding, subscriptions and address poisoning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    left,
    length,
    lit,
    max_by,
    right,
    struct,
    timestamp_seconds,
    try_divide,
    try_multiply,
    unix_seconds,
    when,
    zeroifnull,
)

from chaintally.analytics.addresses import to_ledger_entries, sum_tokens_where
from chaintally.functions.amounts import negate_exact, to_tokens, total
from chaintally.functions.identity import ADDRESS_DIGITS
from chaintally.functions.times import HOUR, has_event_time, truncate_to_hour
from chaintally.marts.models import filter_nonzero
from chaintally.operators.ordered import partition_ordered
from chaintally.operators.skew import salted_join

CHAIN_ORDER = ("block_number", "log_index", "event_id")

# A transfer is a pass-through if at most 1/20 (5%) of the received amount is retained.
_SAMPLE_ONE_IN = 20
_MIN_RECURRING_PAYMENTS = 4

# Lengths of the address prefix (including 0x) and suffix that a wallet displays.
_SHOWN_HEAD, _SHOWN_TAIL = 6, 4


def _filter_dated_payments(transfers: DataFrame) -> DataFrame:
    """Keep non-zero transfers with a valid event time, and add that time as epoch ``seconds``."""
    payments = filter_nonzero(transfers).filter(has_event_time())
    return payments.withColumn("seconds", unix_seconds("block_timestamp"))


def transaction_net_payments(transfers: DataFrame) -> DataFrame:
    """Aggregate each transaction into one payment, netting out legs through intermediaries."""
    is_sent, net = col("sent"), col("net")

    def get_most_negative_address(amount: Column) -> Column:
        return F.min(when(amount < 0, struct(amount, "address")))["address"]

    return (
        to_ledger_entries(filter_nonzero(transfers), "tx_hash")
        .groupBy("tx_hash", "address")
        .agg(
            count_if(is_sent).alias("legs"),
            sum_tokens_where(is_sent).alias("paid"),
            (sum_tokens_where(~is_sent) - sum_tokens_where(is_sent)).alias("net"),
        )
        .groupBy("tx_hash")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("paid").alias("gross_tokens"),
            total(when(net > 0, net)).alias("net_tokens"),
            count_if(net > 0).alias("payee_count"),
            get_most_negative_address(net).alias("payer"),
            get_most_negative_address(negate_exact(net)).alias("payee"),
        )
    )


def find_velocity_peaks(transfers: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Find each sender's peak transfer count and peak volume over a rolling window.

    Each sender's transfers are aggregated per second and bucketed into periods of the window length.
    Each period also gets a copy of the previous one, so a window partition never exceeds two periods
    of per-second rows.
    """
    event_period = floor(col("seconds") / window_seconds)
    period_window = Window.partitionBy("sender", "period").orderBy("seconds")

    def rolling_sum(column: str) -> Column:
        """Subtract two running sums, since Spark would recompute a sliding frame for every row."""
        cumulative_frame = period_window.rangeBetween(Window.unboundedPreceding, 0)
        expired_frame = period_window.rangeBetween(
            Window.unboundedPreceding, -window_seconds
        )
        return F.sum(column).over(cumulative_frame) - zeroifnull(
            F.sum(column).over(expired_frame)
        )

    peak_count_at = max_by("seconds", struct("transfers", -col("seconds")))
    return (
        _filter_dated_payments(transfers)
        .groupBy(col("from_address").alias("sender"), "seconds")
        .agg(count("*").alias("transfers"), F.sum("amount_raw").alias("volume"))
        .withColumn("period", explode(array(event_period, event_period + 1)))
        .withColumns(
            {"transfers": rolling_sum("transfers"), "volume": rolling_sum("volume")}
        )
        .filter(col("period") == event_period)
        .groupBy("sender")
        .agg(
            F.max("transfers").alias("peak_count"),
            timestamp_seconds(peak_count_at).alias("peak_count_at"),
            to_tokens(F.max("volume")).alias("peak_tokens"),
        )
    )


def pass_through_transfers(
    transfers: DataFrame, max_held_seconds: int = HOUR
) -> DataFrame:
    """Find transfers that forward 95-100% of the sender's latest receipt within ``max_held_seconds``."""
    payments = _filter_dated_payments(transfers).filter(
        col("from_address") != col("to_address")
    )
    entries = to_ledger_entries(payments, *CHAIN_ORDER, "seconds")
    receipt = when(~col("sent"), struct(*CHAIN_ORDER, "seconds", "amount_raw"))

    received_amount = col("receipt.amount_raw")
    held_seconds = col("seconds") - col("receipt.seconds")
    retained_amount = received_amount - col("amount_raw")
    return (
        partition_ordered(entries, CHAIN_ORDER, keys=["address"])
        .max_before(receipt=receipt)
        .to_frame()
        .filter(col("sent") & held_seconds.between(0, max_held_seconds))
        .filter(
            try_multiply(retained_amount, lit(_SAMPLE_ONE_IN)).between(
                0, received_amount
            )
        )
        .select(
            col("event_id").alias("out_event_id"),
            col("receipt.event_id").alias("in_event_id"),
            "address",
            held_seconds.alias("held_seconds"),
            retained_amount.alias("kept_raw"),
        )
    )


def recurring_payments(transfers: DataFrame) -> DataFrame:
    """Find series of payments with the same sender, receiver and amount at regular intervals.

    Gaps must be at least an hour and vary by at most 10%. Two payments in the same clock hour
    disqualify a series, so it is aggregated to one row per hour before gaps are measured. This bounds
    its window partition by the number of hours, regardless of the number of payments.
    """
    series_keys = ["sender", "receiver", "amount_raw"]
    gap = col("first") - lag("first").over(
        Window.partitionBy(*series_keys).orderBy("first")
    )
    duration = F.max("first") - F.min("first")
    is_regular = (
        bool_and(col("first") == col("last"))
        & (F.min("gap") >= HOUR)
        & (F.max("gap") * 10 <= F.min("gap") * 11)
    )
    return (
        _filter_dated_payments(transfers)
        .withColumnsRenamed({"from_address": "sender", "to_address": "receiver"})
        .groupBy(*series_keys, truncate_to_hour("block_timestamp"))
        .agg(F.min("seconds").alias("first"), F.max("seconds").alias("last"))
        .withColumn("gap", gap)
        .groupBy(*series_keys)
        .agg(
            count("*").alias("payments"),
            timestamp_seconds(F.min("first")).alias("first_at"),
            timestamp_seconds(F.max("first")).alias("last_at"),
            try_divide(duration, count("gap")).alias("mean_gap_seconds"),
            is_regular.alias("is_steady"),
        )
        .filter(col("is_steady") & (col("payments") >= _MIN_RECURRING_PAYMENTS))
        .drop("is_steady")
    )


def lookalike_zero_transfers(
    transfers: DataFrame, pre_dedup_transfers: DataFrame | None = None
) -> DataFrame:
    """Find zero-value transfers to an address with the same prefix and suffix as a previous payee.

    Zero-value transfers and payments are sorted by block per sender and abbreviated address, which
    avoids a pairwise join. The imitated payment is the latest one or, if that went to the lookalike
    address itself, the latest one to a different address.

    If ``pre_dedup_transfers`` is given, candidate senders are identified from three of its columns.
    Any extra candidates this adds produce no output rows.
    """
    receiver = col("to_address")
    is_payment = col("amount_raw") != 0
    short_address = concat(
        left(receiver, lit(_SHOWN_HEAD)), right(receiver, lit(_SHOWN_TAIL))
    )
    group_keys = ["from_address", "look"]

    def with_short_address(df: DataFrame) -> DataFrame:
        return df.filter(length(receiver) == len("0x") + ADDRESS_DIGITS).select(
            "event_id",
            "from_address",
            receiver,
            "block_number",
            "amount_raw",
            short_address.alias("look"),
        )

    key_source = with_short_address(
        transfers if pre_dedup_transfers is None else pre_dedup_transfers
    )
    zero_transfer_keys = key_source.filter(~is_payment).select(*group_keys).distinct()
    candidates = salted_join(
        with_short_address(transfers),
        zero_transfer_keys,
        group_keys,
        ["event_id"],
        "left_semi",
        key_source,
    )

    # The minimum of this struct is the latest block, with ties broken by smallest address.
    payment = struct((-col("block_number")).alias("minus_block"), receiver)
    receiver_differs = col("latest.to_address") != receiver
    return (
        partition_ordered(
            candidates,
            ["block_number", is_payment, receiver.desc(), "event_id"],
            keys=group_keys,
        )
        .min_before(latest=when(is_payment, payment))
        .min_before(displaced=when(is_payment & receiver_differs, col("latest")))
        .to_frame()
        .withColumn(
            "original",
            when(receiver_differs, col("latest")).otherwise(col("displaced")),
        )
        .filter(~is_payment & isnotnull("original"))
        .select(
            "event_id",
            col("from_address").alias("victim"),
            receiver.alias("lookalike"),
            col("original.to_address").alias("imitated"),
            (col("block_number") + col("original.minus_block")).alias("blocks_later"),
        )
    )
