"""Train and apply models on the transfers in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chaintally.learning import classification, segments
from chaintally.learning.forecast import forecast_last_week
from chaintally.learning.retention import predict_return
from chaintally.learning.unusual import score_transfers
from chaintally.marts.models import read_transfers
from chaintally.sources.tables import read_table

logger = logging.getLogger(__name__)


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each address and log the holdout accuracy."""
    labels = read_table(spark, data_dir, "address_labels")
    predictions = classification.classify_addresses(
        read_transfers(spark, data_dir), labels
    )
    logger.info(
        "Accuracy on held-out labels: %s",
        classification.compute_holdout_accuracy(predictions),
    )
    return predictions


def segment_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into five segments by activity."""
    return segments.segment_addresses(read_transfers(spark, data_dir))


def forecast_hourly_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's hourly transfer counts with their week-ahead forecast."""
    return forecast_last_week(read_transfers(spark, data_dir))


def predict_sender_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's probability of sending again in the last week, and the actual outcome."""
    return predict_return(read_transfers(spark, data_dir))


def score_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer by how anomalous its amount, hour and receiver are for its sender."""
    return score_transfers(read_transfers(spark, data_dir))
