"""Classify addresses by account type using behavioural features."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    substring,
    weekday,
    when,
    zeroifnull,
)

from chaintally.analytics.addresses import (
    UNLABELED,
    get_latest_labels,
    to_ledger_entries,
)
from chaintally.chain import RAW_UNITS_PER_TOKEN
from chaintally.functions.amounts import log_tokens, safe_divide
from chaintally.functions.times import hour_of_day, has_event_time, is_weekend, utc_day
from chaintally.scratch import checkpoint

# Labelled addresses that end in one of these digits, about a quarter, are held out for testing.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

_TRAINING_ROWS_PER_PARTITION = 500_000
_SEED = 7


def _build_directional_features(direction: str, condition: Column) -> list[Column]:
    """Build an address's feature aggregates for one direction, given one row per counterparty."""

    def masked(column: str) -> Column:
        return when(condition, col(column))

    transfers = F.sum(masked("transfers"))
    counterparties = count_if(condition)
    features = {
        "transfers": transfers,
        "counterparties": counterparties,
        "transfers_per_counterparty": safe_divide(transfers, counterparties),
        "volume": log_tokens(F.sum(masked("amount_raw"))),
        "mean_size": safe_divide(F.sum(masked("sizes")), transfers),
        "smallest_size": F.min(masked("smallest")),
        "size_range": F.max(masked("largest")) - F.min(masked("smallest")),
        "cent_share": safe_divide(F.sum(masked("in_cents")), transfers),
        "weekend_share": safe_divide(F.sum(masked("on_weekends")), transfers),
        "clock_hours": bit_count(bit_or(masked("hour_bits"))),
        "weekdays": bit_count(bit_or(masked("weekday_bits"))),
    }
    return [
        zeroifnull(value).alias(f"{direction}_{name}")
        for name, value in features.items()
    ]


def build_behaviour_features(transfers: DataFrame) -> DataFrame:
    """Build frequency, amount, timing and counterparty features per address, sent and received.

    All sums are over integers, so the features do not depend on row order.
    """

    def build_bitmask(position: Column) -> Column:
        return bit_or(
            when(has_event_time(), call_function("shiftleft", lit(1), position))
        )

    is_sent = col("sent")
    event_time = col("block_timestamp")
    scaled_log_amount = F.round(log_tokens("amount_raw") * 1000).cast("long")
    pair_stats = transfers.groupBy("from_address", "to_address").agg(
        count("*").alias("transfers"),
        F.sum("amount_raw").alias("amount_raw"),
        F.sum(scaled_log_amount).alias("sizes"),
        F.min(scaled_log_amount).alias("smallest"),
        F.max(scaled_log_amount).alias("largest"),
        count_if(col("amount_raw") % (RAW_UNITS_PER_TOKEN // 100) == 0).alias(
            "in_cents"
        ),
        count_if(is_weekend(event_time)).alias("on_weekends"),
        build_bitmask(hour_of_day(event_time)).alias("hour_bits"),
        build_bitmask(weekday(utc_day(event_time))).alias("weekday_bits"),
    )
    return (
        to_ledger_entries(pair_stats, *pair_stats.drop("amount_raw").columns)
        .groupBy("address")
        .agg(
            *_build_directional_features("sent", is_sent),
            *_build_directional_features("received", ~is_sent),
        )
    )


def classify_addresses(transfers: DataFrame, address_labels: DataFrame) -> DataFrame:
    """Return each address with its ``known_label``, ``role`` and random forest prediction."""
    features = build_behaviour_features(transfers)
    role = (
        when(isnull("known_label"), UNLABELED)
        .when(substring("address", -1, 1).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    labels = get_latest_labels(address_labels).withColumnRenamed("label", "known_label")
    addresses = checkpoint(
        features.join(labels, "address", "left").withColumn("role", role)
    )
    predictions = _predict(addresses, features.drop("address").columns)
    return predictions.select("address", "known_label", "role", "predicted_label")


def _predict(addresses: DataFrame, feature_names: list[str]) -> DataFrame:
    train_df = addresses.filter(col("role") == "train").withColumnRenamed(
        "known_label", "taught"
    )
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min("taught"), F.max("taught")
    ).first()
    if min_label == max_label:
        return addresses.withColumn("predicted_label", lit(min_label).cast("string"))

    # Random forest sampling depends on row position, so repartition and sort for reproducibility.
    parallelism = addresses.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, row_count // _TRAINING_ROWS_PER_PARTITION)
    sorted_train_df = train_df.repartition(
        num_partitions, "address"
    ).sortWithinPartitions("address")
    stages = [
        # handleInvalid="keep" adds a class, forcing a multiclass model. A binary model references
        # the session and cannot be serialized to executors once it has used an Observation.
        StringIndexer(inputCol="taught", outputCol="label", handleInvalid="keep"),
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        RandomForestClassifier(
            numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=_SEED
        ),
    ]
    indexer, assembler, forest = (
        Pipeline(stages=stages).fit(checkpoint(sorted_train_df)).stages
    )
    predicted_label = get(lit(indexer.labels), col("prediction").cast("int"))
    return forest.transform(assembler.transform(addresses)).withColumn(
        "predicted_label", predicted_label
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if the test set is empty."""
    is_correct = (col("predicted_label").eqNullSafe(col("known_label"))).cast("double")
    return predictions.filter(col("role") == "test").agg(avg(is_correct)).first()[0]
