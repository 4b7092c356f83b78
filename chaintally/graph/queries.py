"""Graph reports over the transfers in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from chaintally.chain import ZERO_ADDRESS
from chaintally.graph import components, ranking
from chaintally.graph.payments import PaymentGraph
from chaintally.graph.tracing import trace_funds
from chaintally.marts.models import read_transfers


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment graph's connected components: the main network and isolated clusters."""
    return components.connected_components(
        PaymentGraph.of(read_transfers(spark, data_dir))
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address groups with payment cycles. Low external flow suggests self-dealing."""
    return components.find_circular_flow_groups(
        PaymentGraph.of(read_transfers(spark, data_dir))
    )


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address's importance in the payment graph using 20 iterations of PageRank."""
    return ranking.pagerank(PaymentGraph.of(read_transfers(spark, data_dir)))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly pay one another."""
    return ranking.detect_communities(PaymentGraph.of(read_transfers(spark, data_dir)))


def trace_minted_funds(
    spark: SparkSession, data_dir: str, sources: Collection[str] = (ZERO_ADDRESS,)
) -> DataFrame:
    """Find when funds from the mint, or other ``sources``, could first have reached each address."""
    return trace_funds(read_transfers(spark, data_dir), sources)
