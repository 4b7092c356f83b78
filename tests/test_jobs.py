"""Tests for the end-to-end jobs: side effects, quality gates and idempotency."""

from datetime import timedelta

import pytest
from chaintally.jobs import ingest, queries
from chaintally.jobs.backfill import backfill_indexer, backfill_node
from chaintally.jobs.loads import NodeLoad
from chaintally.jobs.retry import retry_from_indexer
from chaintally.plans.spans import BlockSpan
from chaintally.quality.gates import GateFailed
from chaintally.schemas import BLOCK_RANGE, MESSAGE
from chaintally.sources.indexer import RecordedIndexer
from chaintally.sources.node import RecordedNode
from chaintally.sources.topic import FolderTopic
from chaintally.streaming.consumers import TopicConsumer
from chaintally.warehouse.layout import Warehouse
from tests.builders import (
    MONDAY,
    at,
    event,
    make_dataframe,
    header,
    make_event_id,
    log,
    message,
    page,
    page_body,
    payload,
    poll,
    reply,
    transfer,
    write_data_folder,
)
from tests.support import list_data_files, collect_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_history(make_dataframe(spark, [transfer("history")]))
    return warehouse


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def record(spark, tmp_path_factory):
    """Return a factory that builds a RecordedNode from the given tables."""
    return lambda **tables: RecordedNode(
        spark, write_data_folder(tmp_path_factory.mktemp("recording"), **tables)
    )


def test_produce_range_returns_count_and_quarantines_invalid_logs(
    record, topic, warehouse
):
    logs = [
        log("early", 9),
        log("first", 10),
        log("last", 20),
        log("bad", 15, log_data="0x"),
    ]
    node = record(rpc_logs=logs)
    assert ingest.produce_range(node, topic, warehouse, 10, 20) == 2
    assert collect_sorted_tuples(
        warehouse.rejected_logs.read(), "tx_hash", "reason"
    ) == [("bad", "bad_hex")]
    with pytest.raises(ValueError):
        ingest.produce_range(node, topic, warehouse, 21, 20)


def test_reingesting_latest_blocks_leaves_marts_unchanged(record, topic, warehouse):
    logs = [log(f"0x{block}", block) for block in (94, 95, 99, 100)]
    node = record(rpc_logs=logs, chain_heads=[poll(1, 100)])
    for _ in range(2):
        assert ingest.ingest_latest(node, topic, warehouse) == 2
        assert collect_sorted_tuples(
            warehouse.marts.current().fact.read(), "block_number"
        ) == [(95,), (99,), (100,)]
    assert warehouse.landing.read().count() == 5
    assert collect_sorted_tuples(warehouse.rollups.read(), "transfer_count") == [
        (5,),
        (5,),
    ]


def test_stale_hourly_run_lands_rows_without_rebuilding_marts(record, topic, warehouse):
    ingest.hourly_refresh(record(), topic, warehouse, now=at(hours=1))
    published_files = list_data_files(f"{warehouse.root}/marts")

    node = record(rpc_logs=[log()], chain_heads=[poll(3, 100), poll(4, 101)])
    with pytest.raises(GateFailed, match="freshness"):
        ingest.hourly_refresh(node, topic, warehouse, now=at(hours=4))
    assert warehouse.landing.read().count() == 2
    assert (
        published_files
        and list_data_files(f"{warehouse.root}/marts") == published_files
    )
    assert queries.hourly_refresh(node.spark, node.data_dir).isEmpty()


def test_node_backfill_is_idempotent(record, warehouse):
    responses = [
        reply(1, None, http_status=503),
        reply(
            1,
            [log("a"), log("b", block_timestamp=None), log("bad", topics=[])],
            attempt=2,
        ),
        reply(1, [log("answered twice")], attempt=3),
        reply(2, [log("no header", 7, block_timestamp=None)]),
        reply(3, [log("outside")], start_block=900, end_block=904),
    ]
    node = record(rpc_responses=responses, block_headers=[header()])
    for expected_inserted in (2, 0):
        report = backfill_node(node, warehouse, BlockSpan(0, 500))
        assert (report.rows_inserted, report.skipped) == (expected_inserted, 1)
        rollups = collect_sorted_tuples(
            warehouse.rollups.read(), "bucket_start", "transfer_count"
        )
        assert rollups == [(MONDAY, 3)] * 2
    assert collect_sorted_tuples(
        warehouse.marts.current().daily.read(), "transfer_count"
    ) == [(3,)]
    assert collect_sorted_tuples(warehouse.failures.read(), "unit_id", "reason") == [
        (2, "missing_header")
    ]
    assert collect_sorted_tuples(warehouse.rejected_logs.read(), "tx_hash") == [
        ("bad",)
    ]


def test_successful_rerun_clears_open_failure(record, warehouse):
    for body, expected_failures in ((None, 1), ([log()], 0)):
        NodeLoad.fetch(
            record(rpc_responses=[reply(1, body)]), BlockSpan(100, 104)
        ).store(warehouse)
        assert warehouse.open_failures().count() == expected_failures


@pytest.mark.parametrize("source", ["node", "indexer"])
def test_rerun_preserves_previously_landed_rows(record, warehouse, source):
    for statuses in ((200, 503), (503, 200)):
        work_units = list(enumerate(zip("AB", statuses)))
        node = record(
            rpc_responses=[
                reply(n, [log(tx)], http_status=status)
                for n, (tx, status) in work_units
            ],
            indexer_pages=[
                page(n, 0, page_body([event(tx)], False), http_status=status)
                for n, (tx, status) in work_units
            ],
        )
        if source == "node":
            backfill_node(node, warehouse, None)
        else:
            backfill_indexer(
                RecordedIndexer(node.spark, node.data_dir), node, warehouse, None
            )
    for table in (warehouse.landing, warehouse.marts.current().fact):
        assert collect_sorted_tuples(table.read(), "tx_hash") == [
            ("0xfeed",),
            ("A",),
            ("B",),
        ]
    assert collect_sorted_tuples(
        warehouse.failures.read(), "source", "http_status"
    ) == [(source, 503)]


def test_interrupted_backfill_is_recovered_without_narrowing_next_span(
    record, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise ConnectionError("made-up loss of the storage")

    recent_range = {"start_block": 99_990, "end_block": 99_994}
    heads = [poll(1, 100_000)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.rollups, "add", raise_storage_error)
        node = record(
            rpc_responses=[reply(1, [log("recent")], **recent_range)], chain_heads=heads
        )
        backfill_node(node, warehouse, timedelta(minutes=1))

    responses = [
        reply(1, None, http_status=503, **recent_range),
        reply(2, [log("old")]),
    ]
    report = backfill_node(
        record(rpc_responses=responses, chain_heads=heads), warehouse
    )
    assert (report.span, report.skipped) == (BlockSpan(0, 99_999), 0)
    assert collect_sorted_tuples(warehouse.landing.read(), "tx_hash") == [
        ("0xfeed",),
        ("old",),
        ("recent",),
    ]
    assert collect_sorted_tuples(warehouse.rollups.read(), "transfer_count") == [
        (3,),
        (3,),
    ]


def test_retry_loads_each_missing_block_once(spark, record, warehouse):
    def make_scan_page(scan_id: int, start: int, end: int, *heights: int) -> dict:
        events = [
            event(f"{scan_id}/{height}", block_height=height) for height in heights
        ]
        return page(
            scan_id, 0, page_body(events, False), start_block=start, end_block=end
        )

    node = record(
        indexer_pages=[
            make_scan_page(1, 0, 12, 9, 12),
            make_scan_page(2, 12, 15, 12, 15),
        ]
    )
    retry_ranges_df = make_dataframe(
        spark, [{"start_block": 10, "end_block": 19}], BLOCK_RANGE
    )
    for _ in range(2):
        retry_from_indexer(
            RecordedIndexer(spark, node.data_dir), warehouse, retry_ranges_df
        )
    assert collect_sorted_tuples(warehouse.landing.read(), "tx_hash") == [
        ("0xfeed",),
        ("1/12",),
        ("2/15",),
    ]
    assert collect_sorted_tuples(warehouse.open_ranges("indexer").read()) == [(16, 19)]


def test_hourly_refresh_waits_for_consumer_with_small_batches(
    spark, record, warehouse, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), batch_messages=2)
    topic.append(
        make_dataframe(
            spark, [message(n, payload(f"event-{n}")) for n in range(4)], MESSAGE
        )
    )
    with pytest.raises(GateFailed, match="consumer gate"):
        ingest.hourly_refresh(
            record(), topic, warehouse, at(hours=1), wait=timedelta(0)
        )

    consumer = TopicConsumer(warehouse).start(
        topic.stream(), interval="200 milliseconds"
    )
    try:
        node = record(rpc_logs=[log()], chain_heads=[poll(1, 100)])
        ingest.hourly_refresh(
            node, topic, warehouse, at(hours=1), wait=timedelta(seconds=90)
        )
        assert consumer.isActive
    finally:
        consumer.stop()
    assert collect_sorted_tuples(
        warehouse.marts.current().loads.read(), "landed_rows"
    ) == [(1,), (1,), (2,), (2,)]


def test_indexer_backfill_reports_aborted_scans_and_rejects_missing_timestamps(
    record, warehouse
):
    pages = [
        page(
            1,
            0,
            page_body([event("good"), event("timeless", block_signed_at=None)], False),
        ),
        page(2, 0, page_body([event("in an aborted scan")], True)),
    ]
    node = record(indexer_pages=pages)
    for expected_inserted in (1, 0):
        report = backfill_indexer(
            RecordedIndexer(node.spark, node.data_dir), node, warehouse, None
        )
        assert (report.rows_inserted, report.skipped) == (expected_inserted, 1)
    published_ids = set(
        collect_sorted_tuples(warehouse.marts.current().fact.read(), "event_id")
    )
    assert published_ids == {("history",), (make_event_id("good", 1),)}
    assert collect_sorted_tuples(
        warehouse.failures.read(), "unit_id", "reply_number"
    ) == [(2, 1)]
    assert collect_sorted_tuples(warehouse.rejected_logs.read(), "tx_hash") == [
        ("timeless",)
    ]
