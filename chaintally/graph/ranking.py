"""PageRank and label propagation, both weighted by transfer count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from chaintally.functions.amounts import total
from chaintally.graph.iteration import add_reverse_edges, save_step_with_metric
from chaintally.graph.payments import PaymentGraph
from chaintally.operators.frames import union_all
from chaintally.operators.ordered import with_row_index
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

# Label propagation reads state once per iteration with no convergence check, so several share a job.
_ITERATIONS_PER_CHECKPOINT = 3


def pagerank(
    graph: PaymentGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each address's PageRank ``score``. Dangling nodes spread theirs over all addresses."""
    node_count = max(graph.nodes.size, 1)
    score, out_weight = col("score"), col("sent")
    dangling_metric = total(when(out_weight == 0, score))
    initial_state = (
        add_reverse_edges(graph.edges)
        .groupBy(col("source").alias("node"))
        .agg(total(when(col("forward"), col("transfers"))).alias("sent"))
        .withColumn("score", lit(1 / node_count))
    )
    state, dangling_mass = save_step_with_metric(initial_state, 1, dangling_metric)

    with graph.hubs.sending_along(graph.edges.drop("amount_raw")) as send_messages:
        for step in range(1, iterations + 1):
            contribution = (score * col("transfers") / out_weight).alias("arriving")
            messages = send_messages(state.filter(out_weight > 0)).select(
                col("target").alias("node"), contribution
            )
            base_score = (1 - damping + damping * dangling_mass) / node_count
            next_state = (
                union_all([state.select("node", "sent"), messages])
                .groupBy("node")
                .agg(
                    F.max(out_weight).alias("sent"),
                    (base_score + damping * total("arriving")).alias("score"),
                )
            )
            state, dangling_mass = save_step_with_metric(
                next_state, step, dangling_metric
            )
    return state.join(graph.nodes.table, "node").select("address", "score")


def detect_communities(graph: PaymentGraph, iterations: int = 10) -> DataFrame:
    """Return each address's ``community`` and its size, using synchronous label propagation.

    Each address also votes for its own label with its maximum edge weight, which prevents pairs
    from swapping labels indefinitely. Ties are broken by the smallest address.
    """
    # Labels are row indexes in address order: they sort like addresses but are cheaper to shuffle.
    indexed_nodes = checkpoint(with_row_index(graph.nodes.table, ["address"], "label"))
    grouped_edges = add_reverse_edges(graph.edges).groupBy("source", "target")
    weighted_edges = checkpoint(grouped_edges.agg(F.sum("transfers").alias("weight")))
    self_loops = weighted_edges.groupBy("source", col("source").alias("target")).agg(
        F.max("weight")
    )

    state = indexed_nodes.select("node", "label")
    with graph.hubs.sending_along(weighted_edges.union(self_loops)) as send_messages:
        for step in range(1, iterations + 1):
            state = (
                send_messages(state)
                .groupBy(col("target").alias("node"), "label")
                .agg(F.sum("weight").alias("votes"))
                .groupBy("node")
                .agg(F.min(struct(-col("votes"), "label"))["label"].alias("label"))
            )
            if step % _ITERATIONS_PER_CHECKPOINT == 0 or step == iterations:
                state = checkpoint(state)

    communities = (
        state.groupBy("label")
        .agg(count("*").alias("community_size"))
        .join(indexed_nodes.select("label", col("address").alias("community")), "label")
    )
    return (
        salted_join(state, communities, ["label"], ["node"])
        .join(graph.nodes.table, "node")
        .select("address", "community", "community_size")
    )
