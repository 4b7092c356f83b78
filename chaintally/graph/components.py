"""Connected components, and strongly connected components for detecting circular fund flows."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from chaintally.analytics.addresses import sum_tokens_where
from chaintally.functions.amounts import total
from chaintally.graph.iteration import Hubs, add_reverse_edges, save_step_with_metric
from chaintally.graph.payments import PaymentGraph
from chaintally.operators.frames import empty_frame, explode_alternatives, union_all
from chaintally.operators.skew import may_have_hot_keys, salted_join
from chaintally.schemas import LONG, schema
from chaintally.scratch import checkpoint, materialize


def _propagate_min_labels(
    edges: DataFrame, hubs: Hubs, **edge_filters: Column
) -> DataFrame:
    """Label each node with the smallest node ID that reaches it, once per named edge filter.

    Propagating along edges alone would take as many iterations as the longest path. Two shortcuts
    make this roughly logarithmic: a node also adopts its label's label (pointer jumping), and sends
    updates directly to its ``anchor``, the node all its labels pointed to one iteration earlier.
    """
    labels = list(edge_filters)
    propagated_labels = [
        when(edge_filters[label], col(label)).alias(label) for label in labels
    ]
    previous_labels = [F.max(when(col("own"), col(label))) for label in labels]
    state_aggregates = [
        *[F.min(label).alias(label) for label in labels],
        when(previous_labels[0] == previous_labels[-1], previous_labels[0]).alias(
            "anchor"
        ),
        (array(*map(F.min, labels)) != array(*previous_labels)).alias("changed"),
    ]
    nodes = checkpoint(edges.select(col("source").alias("node")).distinct())
    state = nodes.withColumns(dict.fromkeys([*labels, "anchor"], col("node")))
    frontier, node_count = state, nodes.count()

    with hubs.sending_along(edges) as send_messages:
        for step in count(1):
            candidates = [
                state.select("node", *labels, lit(True).alias("own")),
                send_messages(frontier).select(
                    col("target").alias("node"), *propagated_labels
                ),
                frontier.select(col("anchor").alias("node"), *labels).dropna(),
                _apply_pointer_jumping(state, labels, node_count),
            ]
            next_state = union_all(candidates).groupBy("node").agg(*state_aggregates)
            state, changed_count = save_step_with_metric(
                next_state, step, count_if("changed")
            )
            if not changed_count:
                break
            frontier = state.filter("changed")
    return state.select("node", *labels)


def _apply_pointer_jumping(
    state: DataFrame, labels: list[str], node_count: int
) -> DataFrame:
    """Look up each label's own label. The join skews in large graphs, where most nodes share one."""
    label_pointers = explode_alternatives(
        *[{"via": col(label), "kind": lit(label)} for label in labels]
    )
    pointers = state.select("node", label_pointers).filter(col("via") != col("node"))
    parents = state.select(col("node").alias("via"), *labels)
    if may_have_hot_keys(node_count):
        joined = salted_join(pointers, parents, ["via"], ["node"])
    else:
        joined = pointers.join(parents, "via")
    parent_labels = [
        when(col("kind") == label, col(label)).alias(label) for label in labels
    ]
    return joined.select("node", *parent_labels)


def find_component_roots(edges: DataFrame, hubs: Hubs | None = None) -> DataFrame:
    """Map each ``node`` of the materialized edges to ``root``, its component's smallest node ID."""
    endpoints = edges.select("source", "target")
    return _propagate_min_labels(
        add_reverse_edges(endpoints), hubs or Hubs(endpoints), root=lit(True)
    )


def connected_components(graph: PaymentGraph) -> DataFrame:
    """Return each address with its ``component`` (the smallest member address) and its size."""
    members = checkpoint(
        find_component_roots(graph.edges, graph.hubs).join(graph.nodes.table, "node")
    )
    components = members.groupBy("root").agg(
        F.min("address").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(members, components, ["root"], ["node"]).drop("root", "node")


def _join_endpoint_values(
    edges: DataFrame, hubs: Hubs, node_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``at_source`` and ``at_target`` by joining a (node, value) DataFrame to each endpoint."""
    for endpoint in ("source", "target"):
        edges = hubs.join(
            edges, node_values.toDF("node", f"at_{endpoint}"), endpoint, how
        )
    return edges


def _trim_sources_and_sinks(edges: DataFrame, hubs: Hubs) -> DataFrame:
    """Drop the edges of nodes that only send or only receive, since they cannot be in a cycle."""
    edges = checkpoint(edges.select("source", "target"))
    internal_nodes = (
        add_reverse_edges(edges)
        .groupBy("source")
        .agg((F.min("forward") != F.max("forward")).alias("passable"))
        .filter("passable")
    )
    return materialize(
        _join_endpoint_values(edges, hubs, internal_nodes).select(*edges.columns),
        "graph-edges",
    )


def strongly_connected_components(graph: PaymentGraph) -> DataFrame:
    """Assign a ``root`` to each node that may be in a cycle. Mutually reachable nodes share one.

    A node whose smallest ancestor is also its smallest descendant belongs to that node's component.
    Nodes that differ in either label cannot share a component, so each pass resolves some components
    and splits the remainder into smaller subgraphs, which the next pass processes together.
    """
    hubs = graph.hubs
    is_resolved = col("ancestor") == col("descendant")
    edge_filters = {"ancestor": col("forward"), "descendant": ~col("forward")}
    resolved = [empty_frame(graph.edges.sparkSession, schema(node=LONG, root=LONG))]
    edges = _trim_sources_and_sinks(graph.edges, hubs)
    while not edges.isEmpty():
        labels = _propagate_min_labels(add_reverse_edges(edges), hubs, **edge_filters)
        resolved.append(
            labels.filter(is_resolved).select("node", col("ancestor").alias("root"))
        )
        unresolved = labels.filter(~is_resolved).select("node", struct(*edge_filters))
        labeled_edges = _join_endpoint_values(edges, hubs, unresolved)
        edges = _trim_sources_and_sinks(
            labeled_edges.filter(col("at_source") == col("at_target")), hubs
        )
    return union_all(resolved)


def find_circular_flow_groups(graph: PaymentGraph) -> DataFrame:
    """Return each group of mutually reachable addresses with its internal and external flow."""
    roots = strongly_connected_components(graph)
    groups = (
        roots.join(graph.nodes.table, "node")
        .groupBy("root")
        .agg(F.min("address").alias("group_id"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    is_internal = col("at_source").eqNullSafe(col("at_target"))
    flows = (
        _join_endpoint_values(graph.edges, graph.hubs, roots, "left")
        .withColumn("root", explode(array_distinct(array("at_source", "at_target"))))
        .groupBy("root")
        .agg(
            total(when(is_internal, col("transfers"))).alias("inner_count"),
            sum_tokens_where(is_internal).alias("inner_tokens"),
            sum_tokens_where(~is_internal).alias("outer_tokens"),
        )
    )
    return groups.join(flows, "root").drop("root")
