"""Cluster addresses by the count and volume of their sent and received transfers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, lit, log1p, stddev_pop, struct

from chaintally.analytics.addresses import to_ledger_entries, sum_tokens_where
from chaintally.scratch import checkpoint

_MEASURES = ("sent_count", "received_count", "sent_tokens", "received_tokens")
_SEED = 7


def segment_addresses(transfers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each address with its four totals and a k-means ``segment``.

    The totals are log-transformed and standardized for clustering.
    """
    is_sent = F.col("sent")
    totals = checkpoint(
        to_ledger_entries(transfers)
        .groupBy("address")
        .agg(
            count_if(is_sent).alias("sent_count"),
            count_if(~is_sent).alias("received_count"),
            sum_tokens_where(is_sent).alias("sent_tokens"),
            sum_tokens_where(~is_sent).alias("received_tokens"),
        )
    )
    log_features = [log1p(name) for name in _MEASURES]
    # MLlib fails if k exceeds the number of distinct points.
    num_clusters = totals.select(*log_features).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return totals.withColumn("segment", lit(0))

    stats = totals.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    z_scores = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = totals.withColumn("features", array_to_vector(array(*z_scores)))
    k_means = KMeans(
        k=num_clusters, predictionCol="segment", maxIter=40, tol=0.002, seed=_SEED
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
