"""Trace funds forward in time."""

from collections.abc import Collection, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct

from chaintally.graph.iteration import Hubs, save_step_with_metric
from chaintally.graph.payments import Nodes
from chaintally.marts.models import filter_nonzero
from chaintally.operators.frames import union_all
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

# Most traces converge within this many hops. The rest follow long paths and use shortcut edges.
PLAIN_STEPS = 20


def trace_funds(transfers: DataFrame, sources: Collection[str]) -> DataFrame:
    """Return the earliest chain position at which funds from ``sources`` could reach each address.

    Each transfer in a path must come strictly after the previous one. Path length is unbounded.
    """
    sender = col("from_address")
    receiver = col("to_address")
    source_addresses = [address.lower() for address in sources]
    eligible_transfers = checkpoint(
        filter_nonzero(transfers)
        .filter((sender != receiver) & ~receiver.isin(source_addresses))
        .select(sender, receiver, struct("block_number", "log_index").alias("position"))
    )
    nodes = Nodes.of(eligible_transfers)
    eligible_transfers = nodes.with_ends(eligible_transfers)
    # An edge reaches its target at ``arrives`` if its source was reached before ``departs``.
    edges = eligible_transfers.select(
        "source",
        "target",
        col("position").alias("departs"),
        col("position").alias("arrives"),
    )
    initial_state = (
        eligible_transfers.filter(sender.isin(source_addresses))
        .groupBy(col("target").alias("node"))
        .agg(F.min("position").alias("reached"), lit(True).alias("changed"))
    )

    state, converged = _propagate_arrivals(
        checkpoint(initial_state), edges, range(1, PLAIN_STEPS + 1)
    )
    if not converged:
        state, _ = _propagate_arrivals(
            state, union_all([edges, *_build_shortcut_edges(edges)]), count(1)
        )
    return state.join(nodes.table, "node").select(
        "address",
        col("reached.block_number").alias("reached_block"),
        col("reached.log_index").alias("reached_log_index"),
    )


def _propagate_arrivals(
    state: DataFrame, edges: DataFrame, steps: Iterable[int]
) -> tuple[DataFrame, bool]:
    """Relax edges from nodes whose arrival improved. Return the state and whether it converged."""
    with Hubs(edges).sending_along(edges) as send_messages:
        for step in steps:
            traversable = send_messages(state.filter("changed")).filter(
                col("departs") > col("reached")
            )
            current_arrival, candidate_arrival = F.min("reached"), F.min("arrives")
            next_state = (
                union_all(
                    [state, traversable.select(col("target").alias("node"), "arrives")]
                )
                .groupBy("node")
                .agg(
                    least(current_arrival, candidate_arrival).alias("reached"),
                    (
                        ~least(current_arrival, candidate_arrival).eqNullSafe(
                            current_arrival
                        )
                    ).alias("changed"),
                )
            )
            state, changed_count = save_step_with_metric(
                next_state, step, count_if("changed")
            )
            if not changed_count:
                return state, True
    return state, False


def _build_shortcut_edges(edges: DataFrame) -> list[DataFrame]:
    """Build shortcuts spanning 1, 2, 4, 8... hops along each node's earliest incoming edge.

    This path doubling traces peel chains through thousands of new addresses in a few iterations.
    """
    levels = []
    shortcuts = (
        edges.groupBy("target")
        .agg(F.min(struct("arrives", "departs", "source")).alias("first"))
        .select("target", "first.*")
    )
    for step in count(1):
        shortcuts, shortcut_count = save_step_with_metric(shortcuts, step, F.count("*"))
        if not shortcut_count:
            break
        levels.append(shortcuts)
        incoming = shortcuts.withColumnsRenamed(
            {"target": "via", "arrives": "arrives_via"}
        )
        outgoing = shortcuts.withColumnsRenamed(
            {"source": "via", "departs": "departs_via"}
        )
        # Salt the join: exchanges and the mint are hot keys, as the first funder of many addresses.
        shortcuts = (
            salted_join(outgoing, incoming, ["via"], ["target"])
            .filter(col("arrives_via") < col("departs_via"))
            .select(*edges.columns)
        )
    return levels
