"""Anomaly scoring for transfers based on sender and receiver history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    struct,
    try_divide,
    var_pop,
    when,
)

from chaintally.functions.amounts import log_tokens, to_tokens
from chaintally.functions.times import hour_of_day, has_event_time
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

_CLOCK_HOURS = 24

# Weight of the global prior, as a pseudo-count of transfers.
_PRIOR_WEIGHT = 3
# Down-weight receiver history, since receivers do not control incoming transfers.
_RECEIVER_WEIGHT = 0.5


def score_transfers(transfers: DataFrame) -> DataFrame:
    """Return each transfer's non-negative ``score``, its four components and ``main_reason``.

    Each component is a surprisal in nats, relative to a typical transfer. Three measure the
    amount, hour of day and counterparty against the sender's history; the fourth measures the
    sender and amount against the receiver's history. Baselines are leave-one-out, so an outlier
    cannot mask itself. Addresses with little history are scored mostly against the global prior.
    """
    features = checkpoint(
        transfers.select(
            "event_id",
            col("from_address").alias("sender"),
            col("to_address").alias("receiver"),
            "block_timestamp",
            to_tokens("amount_raw").alias("amount_tokens"),
            log_tokens("amount_raw").alias("size"),
            when(has_event_time(), hour_of_day("block_timestamp")).alias("clock_hour"),
        )
    )
    mean, variance = features.agg(avg("size"), var_pop("size")).first()
    global_stats = mean or 0.0, variance or 1.0
    receiver_surprisal = _amount_surprisal(
        "receiver", *global_stats
    ) + _counterparty_surprisal("receiver")
    surprisals = {
        "amount_surprise": _amount_surprisal("sender", *global_stats),
        "hour_surprise": _hour_surprisal(),
        "counterparty_surprise": _counterparty_surprisal("sender"),
        "receiver_surprise": _RECEIVER_WEIGHT * receiver_surprisal,
    }
    components = [
        struct(
            col(name).alias("nats"), lit(name.removesuffix("_surprise")).alias("part")
        )
        for name in surprisals
    ]
    return (
        _with_history_features(features)
        .withColumns(surprisals)
        .select(
            *features.drop("size", "clock_hour").columns,
            *surprisals,
            sum(map(col, surprisals)).alias("score"),
            greatest(*components)["part"].alias("main_reason"),
        )
    )


def _with_history_features(df: DataFrame) -> DataFrame:
    """Add sender-receiver pair counts and per-sender and per-receiver aggregates."""
    pair_stats = checkpoint(
        df.groupBy("sender", "receiver").agg(
            F.count("*").alias("pair_count"),
            F.sum("size").alias("size_sum"),
            F.sum(col("size") ** 2).alias("size_squares"),
        )
    )
    count = col("pair_count")
    history = pair_stats.select("sender", "receiver", count)
    for side, other_side in (("sender", "receiver"), ("receiver", "sender")):
        aggregates = struct(
            (F.sum(count) - 1).alias("others"),
            F.sum("size_sum").alias("size_sum"),
            F.sum("size_squares").alias("size_squares"),
            (F.sum(count * log(count)) / F.sum(count)).alias("familiarity"),
        )
        address_stats = pair_stats.groupBy(side).agg(aggregates.alias(f"{side}_habits"))
        history = checkpoint(salted_join(history, address_stats, [side], [other_side]))
    hour_counts = [count_if(col("clock_hour") == hour) for hour in range(_CLOCK_HOURS)]
    hour_histograms = df.groupBy("sender").agg(array(*hour_counts).alias("by_hour"))
    history = salted_join(history, hour_histograms, ["sender"], ["receiver"])
    return salted_join(df, history, ["sender", "receiver"], ["event_id"])


def _amount_surprisal(side: str, global_mean: float, global_variance: float) -> Column:
    """Return the log amount's Student's t surprisal; degrees of freedom grow with history."""
    log_amount = col("size")
    stats = col(f"{side}_habits")
    n_others = stats["others"]
    dof = n_others + _PRIOR_WEIGHT
    mean = coalesce(
        try_divide(stats["size_sum"] - log_amount, n_others), lit(global_mean)
    )
    sum_sq_dev = greatest(
        stats["size_squares"] - log_amount**2 - n_others * mean**2, lit(0)
    )
    variance = (sum_sq_dev + _PRIOR_WEIGHT * global_variance) / dof
    return (dof + 1) / 2 * log1p((log_amount - mean) ** 2 / variance / dof)


def _hour_surprisal() -> Column:
    """Return the surprisal of the hour of day (+/- 1 hour) relative to the sender's average."""
    offsets = (-1, 0, 1)
    hours = [pmod(col("clock_hour") + offset, lit(_CLOCK_HOURS)) for offset in offsets]
    observed = sum(get("by_hour", hour) for hour in hours) - 1
    expected = col("sender_habits.others") * len(offsets) / _CLOCK_HOURS
    return greatest(log((expected + 1) / (observed + 1)), lit(0.0))


def _counterparty_surprisal(side: str) -> Column:
    """Return the surprisal of this address pair relative to a typical transfer for ``side``.

    It decays logarithmically with the pair count, so a second transfer to a new counterparty
    only slightly lowers the score.
    """
    mean_log_count = col(f"{side}_habits")["familiarity"]
    return greatest(mean_log_count - log("pair_count"), lit(0.0))
