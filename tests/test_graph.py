"""Tests comparing graph algorithms with brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import length

from chaintally.chain import ZERO_ADDRESS
from chaintally.graph import components, iteration, payments, ranking, tracing
from chaintally.graph.payments import Nodes, PaymentGraph
from tests.builders import ALICE, BOB, CAROL, address, make_dataframe, transfer
from tests.support import (
    largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)

HUB = address(1)


def as_transfers(edges) -> list[dict]:
    return [transfer(n, *edge, amount=(n + 1) * 10**6) for n, edge in enumerate(edges)]


def generate_payment_pairs() -> list[tuple[str, str]]:
    """Generate sparse random edges, a hub, a long cycle with a tail, and cycles linked one way."""
    rng = Random(3)
    random_edges = [tuple(rng.sample(range(10, 70), 2)) for _ in range(85)]
    hub_edges = [(1, node) for node in range(100, 130)] + [(100, 1), (101, 1)]
    cycle_with_tail = list(pairwise([*range(200, 230), 200, *range(300, 312)]))
    linked_cycles = [
        (400, 401),
        (401, 400),
        (401, 402),
        (402, 403),
        (403, 402),
        (500, 501),
    ]
    edges = (
        random_edges + random_edges[:20] + hub_edges + cycle_with_tail + linked_cycles
    )
    return [(address(source), address(target)) for source, target in edges]


PAIRS = generate_payment_pairs()
ADDRESSES = sorted({node for edge in PAIRS for node in edge})


@pytest.fixture
def graph(spark, as_on_a_cluster):
    non_payment_transfers = [
        transfer("zero", HUB, address(500), 0),
        transfer("self", ALICE, ALICE),
        transfer("mint", ZERO_ADDRESS, HUB),
        transfer("burn", address(500), ZERO_ADDRESS),
    ]
    return PaymentGraph.of(
        make_dataframe(spark, as_transfers(PAIRS) + non_payment_transfers)
    )


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records each iteration an algorithm runs."""
    recorded_steps = []
    save_step = iteration.save_step

    def spy_on_save_step(state, step):
        recorded_steps.append(step)
        return save_step(state, step)

    monkeypatch.setattr(iteration, "save_step", spy_on_save_step)
    return recorded_steps


def find_reachable(edges, start: str) -> set[str]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {target for source, target in edges if source in frontier} - visited
    return visited


def test_connected_components(graph):
    undirected_edges = PAIRS + [edge[::-1] for edge in PAIRS]
    component_by_node = {
        node: find_reachable(undirected_edges, node) for node in ADDRESSES
    }
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert collect_sorted_tuples(components.connected_components(graph)) == expected


def test_circular_flow_groups(graph):
    reachable = {node: find_reachable(PAIRS, node) for node in ADDRESSES}
    groups = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    expected = []
    for group in (group for group in groups if len(group) > 1):
        edge_overlaps = [
            (len(group & set(edge)), n + 1) for n, edge in enumerate(PAIRS)
        ]
        internal_amounts = [
            tokens for endpoint_count, tokens in edge_overlaps if endpoint_count == 2
        ]
        boundary_amounts = [
            tokens for endpoint_count, tokens in edge_overlaps if endpoint_count == 1
        ]
        expected.append(
            (
                min(group),
                len(group),
                len(internal_amounts),
                sum(internal_amounts),
                sum(boundary_amounts),
            )
        )
    assert collect_sorted_tuples(components.find_circular_flow_groups(graph)) == sorted(
        expected
    )


@pytest.mark.parametrize("shape", ["ring", "two-way chain"])
def test_strongly_connected_components_converge_quickly_on_long_paths(
    spark, steps, shape
):
    path_edges = list(pairwise(address(number) for number in range(1, 1001)))
    back_edges = (
        [(address(1000), address(1))]
        if shape == "ring"
        else [edge[::-1] for edge in path_edges]
    )
    long_graph = PaymentGraph.of(
        make_dataframe(spark, as_transfers(path_edges + back_edges))
    )
    roots_df = components.strongly_connected_components(long_graph)
    assert collect_sorted_tuples(roots_df.groupBy("root").count(), "count") == [(1000,)]
    assert len(steps) < 50


def test_pagerank(graph):
    out_degree = Counter(source for source, _ in PAIRS)
    node_count = len(ADDRESSES)
    scores = dict.fromkeys(ADDRESSES, 1 / node_count)
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(ADDRESSES, dangling_mass / node_count)
        for source, target in PAIRS:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / node_count + 0.85 * score
            for node, score in contributions.items()
        }
    assert dict(collect_sorted_tuples(ranking.pagerank(graph))) == pytest.approx(
        scores, rel=1e-10
    )


def test_communities(graph):
    weights = defaultdict(Counter)
    for source, target in PAIRS:
        weights[source][target] += 1
        weights[target][source] += 1

    def select_label(node: str, labels: dict[str, str]) -> str:
        votes = Counter({labels[node]: max(weights[node].values())})
        for neighbour, weight in weights[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in ADDRESSES}
    for _ in range(10):
        labels = {node: select_label(node, labels) for node in ADDRESSES}
    sizes = Counter(labels.values())
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert collect_sorted_tuples(ranking.detect_communities(graph)) == expected


def reference_temporal_trace(rows: list[dict], sources: list[str]) -> list[tuple]:
    earliest_arrival = dict.fromkeys(sources, (-1, -1))
    for row in sorted(rows, key=lambda row: (row["block_number"], row["log_index"])):
        position = (row["block_number"], row["log_index"])
        if earliest_arrival.get(row["from_address"], position) < position:
            earliest_arrival.setdefault(row["to_address"], position)
    return sorted(
        (node, *position)
        for node, position in earliest_arrival.items()
        if node not in sources
    )


@pytest.mark.parametrize("plain_steps", [1, 20])
def test_traces_funds_only_forward_in_time(
    spark, as_on_a_cluster, monkeypatch, plain_steps
):
    monkeypatch.setattr(tracing, "PLAIN_STEPS", plain_steps)
    rng = Random(4)
    accounts = [ALICE, BOB, *map(address, range(1, 60))]
    rows = [
        transfer(
            n,
            *rng.choices(accounts, k=2),
            block_number=rng.randrange(9),
            log_index=n % 2
        )
        for n in range(330)
    ]
    actual = collect_sorted_tuples(
        tracing.trace_funds(make_dataframe(spark, rows), [ALICE.upper(), BOB])
    )
    assert 10 < len(actual) < 59 and actual == reference_temporal_trace(
        rows, [ALICE, BOB]
    )


def test_traces_long_peel_chain_in_few_iterations(spark, steps):
    hops = pairwise([CAROL, *map(address, range(1, 1001))])
    rows = [transfer(n, *hop, block_number=10 * n) for n, hop in enumerate(hops)]
    rows[900]["block_number"] = rows[899]["block_number"]
    rows.append(transfer("entry", ALICE, address(100), block_number=995))
    actual = collect_sorted_tuples(
        tracing.trace_funds(make_dataframe(spark, rows), [ALICE])
    )
    assert len(actual) == 801 and actual == reference_temporal_trace(rows, [ALICE])
    assert len(steps) < 50


def test_node_ids_stay_unique_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(payments, "_hashed", lambda column: length(column).cast("long"))
    transfers_df = make_dataframe(spark, as_transfers([(ALICE, BOB), (CAROL, "0x1")]))
    assert len(set(collect_sorted_tuples(Nodes.of(transfers_df).table, "node"))) == 4
    actual = collect_sorted_tuples(
        components.connected_components(PaymentGraph.of(transfers_df)),
        "address",
        "component",
    )
    assert dict(actual) == {ALICE: ALICE, BOB: ALICE, CAROL: "0x1", "0x1": "0x1"}
    assert collect_sorted_tuples(
        tracing.trace_funds(transfers_df, [ALICE]), "address"
    ) == [(BOB,)]


def test_cycles_pagerank_and_communities_are_correct_when_all_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(
        payments, "_hashed", lambda column: length(column).cast("long") * 0
    )
    edges = [(ALICE, BOB), (BOB, ALICE), (CAROL, "0x1"), ("0x1", CAROL)]
    graph = PaymentGraph.of(make_dataframe(spark, as_transfers(edges)))
    groups = collect_sorted_tuples(
        components.find_circular_flow_groups(graph),
        "group_id",
        "members",
        "inner_tokens",
    )
    assert set(groups) == {(ALICE, 2, 3), ("0x1", 2, 7)}
    expected_labels = {ALICE: ALICE, BOB: ALICE, CAROL: "0x1", "0x1": "0x1"}
    assert dict(collect_sorted_tuples(ranking.pagerank(graph))) == pytest.approx(
        dict.fromkeys(expected_labels, 0.25)
    )
    assert set(collect_sorted_tuples(ranking.detect_communities(graph))) == {
        (*pair, 2) for pair in expected_labels.items()
    }


def test_shortcut_edges_through_hub_avoid_partition_skew(spark, as_on_a_cluster):
    endpoint_exprs = "least(id - 1, 2) AS source", "id AS target"
    edges_df = spark.range(1, 603).selectExpr(
        *endpoint_exprs, "id AS departs", "id AS arrives"
    )
    _, two_hop_df = tracing._build_shortcut_edges(edges_df)
    assert two_hop_df.count() == 601 and largest_partition_share(two_hop_df) < 0.35


def test_iteration_shuffles_only_node_state_and_avoids_hub_skew(spark, as_on_a_cluster):
    edges_df = spark.range(600).selectExpr("least(id, 1) AS source", "id AS target")
    with iteration.Hubs(edges_df).sending_along(edges_df) as send_messages:
        messages_df = send_messages(spark.range(2).toDF("node"))
        join_tree = get_physical_plan(messages_df).split("ShuffledHashJoin")[1]
        assert "Exchange" not in join_tree.split("InMemoryTableScan")[0]
        assert (
            messages_df.count() == 600 and largest_partition_share(messages_df) < 0.35
        )
