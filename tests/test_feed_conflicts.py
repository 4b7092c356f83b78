"""Tests for resolving feed conflicts without recomputation. All transfers are synthetic."""

from pyspark.sql.functions import lit

from chaintally.jobs import loads
from chaintally.operators.membership import broadcast_if_small
from chaintally.sources.node import RecordedNode
from chaintally.warehouse.conflicts import FeedResolution
from chaintally.warehouse.landing import LANDED
from tests.builders import (
    ALICE,
    CAROL,
    at,
    make_dataframe,
    log,
    reply,
    transfer,
    write_data_folder,
)
from tests.support import collect_sorted_tuples


def test_rebuild_resolves_nulls_duplicates_and_ties_and_clears_on_empty_input(
    spark, tmp_path
):
    later_timestamp = at(hours=5)
    rows = [
        transfer("alone", amount=1, feed="node"),
        *[transfer("alone", amount=2, feed="node", ingested_at=later_timestamp)] * 2,
        transfer("agreed", feed="topic"),
        transfer("agreed", feed="node"),
        transfer("agreed", ALICE.upper(), feed="history"),
        transfer("disputed", amount=7, feed="topic", ingested_at=later_timestamp),
        transfer("disputed", amount=7, feed="history"),
        transfer("disputed", receiver=CAROL, amount=8, feed="node"),
        {**transfer("", feed="node"), "event_id": None},
        {**transfer("", amount_raw=None, feed=None), "event_id": None},
    ]
    resolution = FeedResolution(spark, str(tmp_path))
    resolution.rebuild(make_dataframe(spark, rows, LANDED))
    resolved_columns = (
        "event_id",
        "amount_raw",
        "winning_feed",
        "feed_count",
        "disputed_fields",
    )
    assert collect_sorted_tuples(resolution.resolved.read(), *resolved_columns) == [
        (None, 1_000_000, "node", 2, "amount_raw"),
        ("agreed", 1_000_000, "node", 3, ""),
        ("alone", 2, "node", 1, ""),
        ("disputed", 7, "topic", 3, "to_address,amount_raw"),
    ]
    conflict_columns = "event_id", "amount_raw", "feed", "disputed_fields"
    assert collect_sorted_tuples(resolution.conflicts.read(), *conflict_columns) == [
        (None, None, None, "amount_raw"),
        ("disputed", 8, "node", "to_address,amount_raw"),
    ]

    resolution.rebuild(make_dataframe(spark, [], LANDED))
    assert resolution.resolved.is_empty() and resolution.conflicts.is_empty()


def test_both_writes_reuse_cached_version_comparison(spark, tmp_path, monkeypatch):
    resolution = FeedResolution(spark, str(tmp_path))
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())

    for table in (resolution.resolved, resolution.conflicts):
        monkeypatch.setattr(table, "replace", capture_plan)
    resolution.rebuild(
        make_dataframe(spark, [transfer(1)]).withColumn("feed", lit("node"))
    )
    assert len(plans) == 2
    for plan in plans:
        uncached_plan, _, cached_plan = plan.partition("InMemoryRelation")
        assert "array_distinct" in cached_plan and "array_distinct" not in uncached_plan


def test_finds_unused_attempts_without_rescanning_logs(spark, tmp_path, monkeypatch):
    scanned_files = []

    def spy_on_broadcast(unused_attempts_df):
        scanned_files.append(unused_attempts_df.inputFiles())
        return broadcast_if_small(unused_attempts_df)

    monkeypatch.setattr(loads, "broadcast_if_small", spy_on_broadcast)
    responses = [
        reply(1, [log("0x01"), log("0x02")]),
        *[reply(1, [log("0x03")], attempt=2)] * 2,
        reply(2, None),
        reply(3, [log("0x04", block_timestamp=None)]),
        reply(3, [log("0x05")], attempt=2),
        reply(None, [log("0x06")]),
    ]
    node = RecordedNode(spark, write_data_folder(tmp_path, rpc_responses=responses))
    load = loads.NodeLoad.fetch(node, span=None)
    assert collect_sorted_tuples(load.logs, "tx_hash") == [
        ("0x01",),
        ("0x02",),
        ("0x06",),
    ]
    assert collect_sorted_tuples(load.failed_ranges(), "reason") == [
        ("bad_json",),
        ("missing_header",),
    ]
    assert scanned_files == [[]]
