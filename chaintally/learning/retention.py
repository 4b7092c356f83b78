"""Predict sender retention."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
)

from chaintally.functions.amounts import total
from chaintally.functions.times import DAY, WEEK, has_event_time
from chaintally.scratch import checkpoint

# Half-lives of the exponentially decayed transfer counts that measure recent activity.
_HALF_LIVES_DAYS = (2, 7)


def predict_return(transfers: DataFrame, horizon_seconds: int = WEEK) -> DataFrame:
    """Predict the probability that each sender seen by the cutoff sends again.

    The cutoff is one horizon before the last transfer. To avoid leakage, the model is trained one
    horizon earlier, so features and labels both precede the cutoff, then applied to features as of
    the cutoff. A short history is split in half instead, and the odds are scaled to the full
    horizon. ``sent_again`` is the observed outcome.
    """
    sends = checkpoint(
        transfers.filter(has_event_time()).select(
            col("from_address").alias("sender"),
            unix_seconds("block_timestamp").alias("seconds"),
        )
    )
    min_time, max_time = (
        bound or 0 for bound in sends.agg(F.min("seconds"), F.max("seconds")).first()
    )
    cutoff = max_time - horizon_seconds
    train_horizon = max(min(horizon_seconds, (cutoff - min_time) // 2), 1)
    history = sends.filter(col("seconds") <= cutoff)
    train_df = checkpoint(_build_sender_features(history, cutoff - train_horizon))

    row_count, positive_count = train_df.agg(count("*"), count_if("sent_again")).first()
    if 0 < positive_count < row_count:
        log_odds = _fit_log_odds(train_df) + math.log(horizon_seconds / train_horizon)
    else:
        # Fitting requires both classes. Fall back to the decayed transfer count as the odds.
        log_odds = log(greatest("recent_count", lit(1e-300)))
    probability = 1 / (1 + exp(-log_odds))
    return _build_sender_features(sends, cutoff).select(
        "sender", "earlier_count", "sent_again", probability.alias("probability")
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    The fitted model's ``transform`` serializes its training summary, including the session, to
    the executors, which fails in any session that has used an ``Observation``.
    """
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        col("sent_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(get("features", i) * w for i, w in enumerate(weights))


def _build_sender_features(sends: DataFrame, cutoff: int) -> DataFrame:
    """Build ``features`` as of the cutoff and the ``sent_again`` label for senders seen by then."""
    in_history = col("seconds") <= cutoff
    age_days = when(in_history, (cutoff - col("seconds")) / DAY)
    decayed_counts = [
        total(F.pow(0.5, age_days / half_life)) for half_life in _HALF_LIVES_DAYS
    ]
    features = [
        count_if(in_history),
        F.min(age_days),
        F.max(age_days) - F.min(age_days),
        *decayed_counts,
    ]
    return (
        sends.groupBy("sender")
        .agg(
            count_if(in_history).alias("earlier_count"),
            bool_or(~in_history).alias("sent_again"),
            decayed_counts[-1].alias("recent_count"),
            array(*map(log1p, features)).alias("features"),
        )
        .filter(col("earlier_count") > 0)
    )
