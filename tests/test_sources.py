"""Tests for live sources, using fake transports to avoid network access."""

import json
from dataclasses import dataclass, field
from http.client import IncompleteRead
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from chaintally.chain import DEFAULT_CONTRACT, TRANSFER_SIGNATURE
from chaintally.decoding.messages import encode_messages
from chaintally.jobs.loads import IndexerLoad, NodeLoad
from chaintally.jobs.queries import scan_logs_by_range
from chaintally.plans.spans import BlockSpan
from chaintally.schemas import BLOCK_RANGE
from chaintally.sources.http import Endpoint, send
from chaintally.sources.indexer import RestIndexer, basic_auth
from chaintally.sources.rpc import NodeError, RpcNode
from chaintally.sources.topic import DeliveryError, FolderTopic, KafkaTopic
from chaintally.streaming.consumers import TopicConsumer
from chaintally.streaming.follower import ChainFollower
from chaintally.warehouse.layout import Warehouse
from tests.builders import (
    MONDAY,
    address,
    event,
    make_dataframe,
    log,
    to_rpc_log,
    page_body,
    transfer,
)
from tests.support import collect_dicts, collect_sorted_tuples


@dataclass
class FakeChain:
    """Fake JSON-RPC transport backed by a list of logs. Tasks share state only via ``calls``."""

    calls: Path
    logs: list[dict]
    head: int | None = 9000
    failures_by_start: dict[int, int] = field(default_factory=dict)
    header_times: dict[int, int] = field(default_factory=dict)

    def __call__(self, request, timeout):
        match json.loads(request.data):
            case [*batch]:
                responses = [
                    {"result": self._header(*call["params"])} for call in batch
                ]
                return 200, json.dumps(responses)
            case {"method": "eth_getLogs", "params": [log_filter]}:
                return self._logs(log_filter)
        return (
            (None, None)
            if self.head is None
            else (200, json.dumps({"result": hex(self.head)}))
        )

    def attempts(self) -> dict[str, int]:
        return {path.name: path.stat().st_size for path in self.calls.glob("*-*")}

    def _header(self, block_number: str, with_transactions: bool) -> dict | None:
        assert not with_transactions
        seconds = self.header_times.get(int(block_number, 16))
        return seconds and {
            "number": block_number,
            "timestamp": hex(seconds),
            "hash": "0xb10c",
        }

    def _logs(self, log_filter: dict):
        assert log_filter["address"] == DEFAULT_CONTRACT
        assert log_filter["topics"] == [TRANSFER_SIGNATURE]
        start = int(log_filter["fromBlock"], 16)
        end = int(log_filter["toBlock"], 16)
        with (self.calls / f"{start}-{end}").open("a") as counter_file:
            counter_file.write(".")
        if self.attempts()[f"{start}-{end}"] <= self.failures_by_start.get(start, 0):
            return 429, "slow down"
        logs_in_range = [
            row for row in self.logs if start <= int(row["block_number"], 16) <= end
        ]
        return 200, json.dumps({"result": [to_rpc_log(row) for row in logs_in_range]})


def endpoint(transport, **overrides) -> Endpoint:
    defaults = {
        "concurrency": 2,
        "requests_per_second": 10_000,
        "first_backoff_seconds": 0,
    }
    return Endpoint(
        "https://node.invalid/made-up-key", transport=transport, **defaults | overrides
    )


def test_scan_retries_failed_range_and_does_not_refetch(spark, tmp_path):
    logs = [log(f"0x{block}", block) for block in (99, 100, 2100, 4500)]
    chain = FakeChain(tmp_path, logs, failures_by_start={2100: 3})
    node = RpcNode(spark, endpoint(chain))
    scanned_df = scan_logs_by_range(
        spark, str(tmp_path), span=BlockSpan(100, 4500), node=node
    )
    expected = [(100, 2099, "0x100"), (2100, 4099, "0x2100"), (4100, 4500, "0x4500")]
    assert (
        collect_sorted_tuples(scanned_df, "start_block", "end_block", "tx_hash")
        == expected
    )
    assert scanned_df.count() == 3
    assert chain.attempts() == {"100-2099": 1, "2100-4099": 4, "4100-4500": 1}


def test_scan_aborts_after_fourth_failure(spark, tmp_path):
    chain = FakeChain(tmp_path, [], failures_by_start={2000: 4})
    spans_df = make_dataframe(
        spark, [{"start_block": 0, "end_block": 2500}], BLOCK_RANGE
    )
    with pytest.raises(
        NodeError, match="2000-2500 ended in http_error at attempt 4.*slow down"
    ):
        RpcNode(spark, endpoint(chain)).scan_spans(spans_df)


def test_live_backfill_repairs_timestamps_and_skips_failed_ranges(spark, tmp_path):
    logs = [log("timed", 1), log("lost", 6), log("shares its range", 16)]
    logs += [
        log("repaired", 11, block_timestamp=None),
        log("no header", 17, block_timestamp=""),
    ]
    chain = FakeChain(
        tmp_path, logs, failures_by_start={0: 2, 5: 3}, header_times={11: 1234}
    )
    batched_endpoint = endpoint(chain, units_per_task=1)
    load = NodeLoad.fetch(RpcNode(spark, batched_endpoint), BlockSpan(0, 19))
    failed_ranges = collect_sorted_tuples(load.failed_ranges(), "start_block", "reason")
    assert failed_ranges == [(5, "http_error"), (15, "missing_header")]
    assert collect_sorted_tuples(load.logs, "tx_hash", "decoded_seconds")[0] == (
        "repaired",
        1234,
    )
    assert collect_sorted_tuples(load.summary()) == [(4, 20, 2, 2, 2, 0)]


def test_rpc_node_skips_already_landed_ranges(spark, tmp_path):
    chain = FakeChain(tmp_path, [])
    landed_df = make_dataframe(
        spark, [{"start_block": 3, "end_block": 14}], BLOCK_RANGE
    )
    RpcNode(spark, endpoint(chain), backfill_range_size=3).replies(
        BlockSpan(0, 19), landed_df
    )
    assert chain.attempts() == {"0-2": 1, "15-17": 1, "18-19": 1}


def test_head_raises_when_node_is_unresponsive(spark, tmp_path):
    assert RpcNode(
        spark, endpoint(FakeChain(tmp_path, []))
    ).polls().first().head_block == hex(9000)
    with pytest.raises(NodeError, match="did not report its head"):
        RpcNode(spark, endpoint(FakeChain(tmp_path, [], head=None))).head()


def test_follower_resumes_from_cursor_on_live_node(spark, tmp_path):
    logs = [log(f"0x{block}", block) for block in (1799, 1800, 9000, 9001)]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for head in (9000, None, 9500):
        node = RpcNode(spark, endpoint(FakeChain(tmp_path, logs, head)))
        follower = ChainFollower(node, warehouse)
        follower.drain(node.poll_stream())
    progress = collect_sorted_tuples(
        follower.progress(), "start_block", "end_block", "log_count"
    )
    assert progress == [(1800, 9000, 2), (9001, 9500, 1)]


def test_retries_use_exponential_backoff_and_shared_rate_limit(monkeypatch):
    delays = []
    monkeypatch.setattr("chaintally.sources.http.time.sleep", delays.append)
    failing_endpoint = endpoint(
        lambda *_: (503, ""), requests_per_second=4, first_backoff_seconds=1
    )
    assert len(failing_endpoint.attempts({}, is_good=bool, limit=4)) == 4
    assert delays == pytest.approx([0.5, 1, 0.5, 2, 0.5, 4, 0.5], abs=0.2)


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, (200, "\ufffd fine")),
        (
            HTTPError("https://node.invalid", 503, "", {}, BytesIO(b"busy")),
            (503, "busy"),
        ),
        (TimeoutError(), (None, None)),
        (IncompleteRead(b""), (None, None)),
    ],
)
def test_http_transport_returns_status_and_body_without_raising(
    monkeypatch, failure, answer
):
    def fake_urlopen(request, timeout):
        if failure:
            raise failure
        return addinfourl(BytesIO(b"\xff fine"), {}, request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert endpoint(send).call()[:2] == answer


def test_endpoint_repr_omits_secrets():
    assert "made-up" not in repr(endpoint(None, headers={"Authorization": "made-up"}))


def fake_indexer(request, timeout):
    """Serve pages: scan 0 ends on a last-page flag, 10 on an empty page, 20 fails on page two."""
    # The header encodes a dummy API key.
    assert request.get_header("Authorization") == "Basic bWFkZS11cDo="
    query = {
        name: int(value) for name, value in parse_qsl(urlsplit(request.full_url).query)
    }
    start = query["starting-block"]
    page_number = query["page-number"]
    assert (query["ending-block"], query["page-size"]) == (start + 9, 1000)
    if (start, page_number) == (20, 1):
        return 500, "oops"
    events = [] if page_number == 2 else [event(f"{start}/{page_number}")]
    return 200, json.dumps(
        page_body(events, False if (start, page_number) == (0, 1) else None)
    )


def test_rest_indexer_paginates_to_end_of_each_scan(spark):
    authenticated_endpoint = endpoint(fake_indexer, headers=basic_auth("made-up"))
    indexer = RestIndexer(spark, authenticated_endpoint, scan_size=10)
    load = IndexerLoad.fetch(indexer, BlockSpan(0, 29))
    outcomes = collect_sorted_tuples(load.units, "unit_id", "ending", "reply_number")
    assert outcomes == [(0, "last_page", 1), (10, "empty_page", 2), (20, "aborted", 1)]
    assert collect_sorted_tuples(load.logs, "tx_hash") == [
        ("0/0",),
        ("0/1",),
        ("10/0",),
        ("10/1",),
    ]


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = encode_messages(
        make_dataframe(spark, [transfer(n, address(n % 20)) for n in range(60)])
    )
    assert topic.publish(messages_df) == 60
    initial_offsets = collect_sorted_tuples(topic.read(), "msg_offset")
    assert topic.publish(messages_df) == 60
    assert topic.publish(messages_df.limit(0)) == 0

    offsets = collect_sorted_tuples(topic.read(), "msg_offset")
    assert len(set(offsets)) == 120 and offsets[:60] == initial_offsets
    key_partitions = set(
        collect_sorted_tuples(topic.read(), "msg_key", "msg_partition")
    )
    assert len(key_partitions) == 20 and {
        partition for _, partition in key_partitions
    } <= set(range(6))


def test_publish_raises_on_undelivered_message(spark, tmp_path):
    class MessageDroppingTopic(FolderTopic):
        def append(self, messages_df):
            messages_df.write.format("noop").mode("append").save()

    with pytest.raises(DeliveryError, match="Sent 1 messages, but 0 arrived"):
        MessageDroppingTopic(spark, str(tmp_path)).publish(
            encode_messages(make_dataframe(spark, [transfer(1)]))
        )


@dataclass
class SingleRecordBroker(DataSourceWriter, SimpleDataSourceStreamReader):
    """Fake broker that stores a single record in a file."""

    file: Path

    def write(self, iterator):
        for record in iterator:
            self.file.write_bytes(record.key + b"\n" + record.value)
        return WriterCommitMessage()

    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        key, value = self.file.read_bytes().split(b"\n")
        return iter([(key, value, "transfers", 3, 41, MONDAY, 0)][start["read"] :]), {
            "read": 1
        }

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class TruncatedLogBroker(DataSourceReader):
    """Fake broker whose earlier records have expired."""

    def read(self, partition):
        for position in [(0, 7), (0, 9), (3, 41)]:
            yield b"", b"", "transfers", *position, MONDAY, 0


class FakeKafkaConnector(DataSource):
    """Mimic the options and schema of Spark's Kafka connector without requiring a broker."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long, "
            "timestamp timestamp, timestampType int"
        )

    def writer(self, schema, overwrite):
        assert (self.options["topic"], self.options["kafka.acks"]) == (
            "transfers",
            "all",
        )
        return SingleRecordBroker(Path(self.options["kafka.bootstrap.servers"]))

    def reader(self, schema):
        assert self.options["subscribe"] == "transfers"
        return TruncatedLogBroker()

    def simpleStreamReader(self, schema):
        assert self.options["subscribe"] == "transfers"
        assert self.options["startingOffsets"] == "earliest"
        return SingleRecordBroker(Path(self.options["kafka.bootstrap.servers"]))


def test_transfer_round_trips_through_kafka_record_format(spark, tmp_path):
    spark.dataSource.register(FakeKafkaConnector)
    topic = KafkaTopic(
        spark, str(tmp_path / "log"), "transfers", connector=FakeKafkaConnector.name()
    )
    assert (
        topic.publish(encode_messages(make_dataframe(spark, [transfer("sent")]))) == 1
    )

    consumer = TopicConsumer(Warehouse(spark, str(tmp_path / "warehouse")))
    consumer.drain(topic.stream())
    metadata = {"appended_at": MONDAY, "msg_partition": 3, "msg_offset": 41}
    assert collect_dicts(consumer.landed()) == [transfer("sent", **metadata)]


def test_kafka_topic_end_uses_offsets_not_record_counts(spark):
    spark.dataSource.register(FakeKafkaConnector)
    topic = KafkaTopic(
        spark, "unused", "transfers", connector=FakeKafkaConnector.name()
    )
    assert collect_sorted_tuples(topic.end()) == [(0, 0, 10), (3, 0, 42)]
