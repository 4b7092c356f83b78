"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds

from chaintally.crosscheck import load_sql
from chaintally.schemas import BLOCK_HEADER, LOG, LONG, MESSAGE, schema
from chaintally.sources.node import RecordedNode
from chaintally.sources.tables import read_table
from chaintally.sources.topic import FolderTopic
from chaintally.streaming.balances import AddressBalances
from chaintally.streaming.consumers import (
    EventTimeRouter,
    StreamDeduplicator,
    TopicConsumer,
)
from chaintally.streaming.drill import FailingConsumer
from chaintally.streaming.follower import ChainFollower
from chaintally.streaming.header_join import LogHeaderJoin
from chaintally.streaming.reorg_marts import ReorgAwareMarts
from chaintally.streaming.replay import iter_replay_batches, split_by_arrival
from chaintally.streaming.rollups import DailyRollup, HourlyRollup, SlidingVolume
from chaintally.streaming.sessions import SenderSessions
from chaintally.streaming.state import BatchTable
from chaintally.warehouse.layout import Warehouse
from chaintally.warehouse.rollups import build_raw_rollup
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    MONDAY,
    at,
    make_dataframe,
    header,
    log,
    message,
    payload,
    write_data_folder,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def crash_after_writing(job, *streams) -> None:
    """Inject a failure after the job writes its next batch, leaving the batch uncommitted."""
    write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "write_batch", write_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.drain(*streams)


def replay_with_a_crash(job, *tables, arrival: str) -> None:
    for batch_index, streams in enumerate(
        iter_replay_batches(*tables, arrival=arrival)
    ):
        if batch_index == 1:
            crash_after_writing(job, *streams)
        else:
            job.drain(*streams)


def shuffled(df):
    """Add a hash-based ``arrival`` timestamp to simulate out-of-order delivery."""
    return df.withColumn("arrival", timestamp_seconds(pmod(F.hash("*"), lit(1000))))


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (DailyRollup, "stream_daily_rollup"),
        (SlidingVolume, "stream_sliding_volume"),
        (SenderSessions, "stream_sender_sessions"),
        (AddressBalances, "stream_address_balances"),
    ],
)
def test_results_match_sql_after_out_of_order_input_and_crash(
    spark, tmp_path, folder, job_type, statement
):
    job = job_type(spark, str(tmp_path))
    raw_df = read_table(spark, folder, "raw_transfers")
    replay_with_a_crash(job, shuffled(raw_df), arrival="arrival")
    assert_same_rows(job.read().toArrow(), run_sql(folder, load_sql(statement)))


def test_hourly_rollup_counts_distinct_senders_across_batches(spark, tmp_path, folder):
    job = HourlyRollup(spark, str(tmp_path))
    raw_df = read_table(spark, folder, "raw_transfers")
    replay_with_a_crash(job, shuffled(raw_df), arrival="arrival")
    exact_rows = collect_sorted_tuples(
        build_raw_rollup(raw_df, "hour").drop("avg_amount_raw")
    )
    for (*totals, approx_senders), (*expected, exact_senders) in zip(
        collect_sorted_tuples(job.read()), exact_rows, strict=True
    ):
        assert totals == expected and abs(approx_senders - exact_senders) <= 2


def test_deduplication_state_recovers_after_crash(spark, tmp_path, folder):
    job = StreamDeduplicator(spark, str(tmp_path))
    replay_with_a_crash(
        job, read_table(spark, folder, "transfer_messages"), arrival="appended_at"
    )
    assert_same_rows(
        job.read().toArrow(), run_sql(folder, load_sql("stream_replay_dedup"))
    )


def test_follower_cursor_recovers_after_crash(spark, tmp_path, folder):
    node = RecordedNode(spark, folder)
    job = ChainFollower(node, Warehouse(spark, str(tmp_path)))
    replay_with_a_crash(job, node.polls(), arrival="polled_at")
    assert_same_rows(
        job.progress().toArrow(), run_sql(folder, load_sql("stream_follow_chain"))
    )
    assert job.cursor() == node.head()


def test_log_is_unmatched_until_header_arrives(spark, tmp_path):
    job = LogHeaderJoin(spark, str(tmp_path / "job"))
    schemas_by_path = {
        str(tmp_path / "logs"): LOG,
        str(tmp_path / "headers"): BLOCK_HEADER,
    }

    def process_batch(*inputs) -> list[tuple]:
        for (path, input_schema), rows in zip(schemas_by_path.items(), inputs):
            make_dataframe(spark, rows, input_schema).write.mode("append").parquet(path)
        job.drain(
            *[
                spark.readStream.schema(schemas_by_path[path]).parquet(path)
                for path in schemas_by_path
            ]
        )
        return collect_sorted_tuples(job.read(), "header_fetched_at")

    late_header = header(fetched_at=at(hours=3, microseconds=1))
    assert process_batch([log(block_timestamp=None)], [late_header]) == [(None,)]
    assert process_batch([], [header(fetched_at=at(hours=-1))]) == [(at(hours=-1),)]


def test_batch_keeps_latest_record_per_id_and_quarantines_malformed_messages(
    spark, tmp_path, topic
):
    values = [
        payload("twice", amount_raw=1),
        payload("twice", amount_raw=2),
        payload("once"),
        "{",
    ]
    topic.append(
        make_dataframe(
            spark, [message(n, value) for n, value in enumerate(values)], MESSAGE
        )
    )
    consumer = TopicConsumer(Warehouse(spark, str(tmp_path / "warehouse")))
    consumer.drain(topic.stream())
    landed = collect_sorted_tuples(
        consumer.landed(), "msg_offset", "event_id", "amount_raw"
    )
    assert landed == [(1, "twice", 2), (2, "once", 1_000_000)]
    quarantined = collect_sorted_tuples(
        consumer.warehouse.rejected_messages.read(), "msg_value", "verdict"
    )
    assert quarantined == [(b"{", "not_object")]


def test_checkpoint_commits_only_after_write(spark, tmp_path, topic):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    commit_file = tmp_path / "warehouse/streams/consumer/checkpoint/commits/0"
    topic.append(
        make_dataframe(
            spark, [message(n, payload(f"event-{n}")) for n in range(10)], MESSAGE
        )
    )

    FailingConsumer(warehouse).drain(topic.stream())
    assert warehouse.landing.read().count() == 10 and not commit_file.exists()
    TopicConsumer(warehouse).drain(topic.stream())
    assert warehouse.landing.read().count() == 10 and commit_file.exists()

    files = list_data_files(warehouse.root)
    topic.append(make_dataframe(spark, [], MESSAGE))
    TopicConsumer(warehouse).drain(topic.stream())
    assert list_data_files(warehouse.root) == files


def test_consumer_with_new_checkpoint_preserves_earlier_loads(spark, tmp_path):
    consumer = TopicConsumer(Warehouse(spark, str(tmp_path / "warehouse")))
    for name in ("first", "second"):
        topic = FolderTopic(spark, str(tmp_path / f"{name}-topic"))
        topic.append(make_dataframe(spark, [message(0, payload(name))], MESSAGE))
        consumer.path = str(tmp_path / f"{name}-progress")
        consumer.drain(topic.stream())
    assert collect_sorted_tuples(consumer.landed(), "event_id") == [
        ("first",),
        ("second",),
    ]


def test_running_consumer_processes_new_messages(spark, tmp_path, topic):
    consumer = TopicConsumer(Warehouse(spark, str(tmp_path / "warehouse")))
    query = consumer.start(topic.stream(), interval="100 milliseconds")
    try:
        for offset in range(2):
            topic.append(
                make_dataframe(spark, [message(offset, payload("replayed"))], MESSAGE)
            )
            query.processAllAvailable()
            assert consumer.landed().count() == offset + 1
    finally:
        query.stop()


def test_router_routes_events_by_event_time_lag(spark, tmp_path, topic):
    seconds = int(MONDAY.timestamp())
    times_by_output = {
        "undated": [0],
        "future": [seconds + 1],
        "late": [seconds - 7201],
    }
    times_by_output["on_time"] = [seconds, seconds - 7200]
    values = [
        payload(name, block_timestamp=time)
        for name in times_by_output
        for time in times_by_output[name]
    ]
    messages = [
        message(n, value, appended_at=at(seconds=0.9)) for n, value in enumerate(values)
    ]
    topic.append(make_dataframe(spark, messages, MESSAGE))

    router = EventTimeRouter(spark, str(tmp_path / "router"))
    router.drain(topic.stream())
    for name, event_times in times_by_output.items():
        assert collect_sorted_tuples(router.output(name), "event_id") == [
            (name,)
        ] * len(event_times)


def test_batch_table_compacts_history_and_ignores_incomplete_batches(spark, tmp_path):
    table_schema = schema(n=LONG)
    table = BatchTable(
        spark,
        str(tmp_path),
        table_schema,
        lambda df: df.agg(F.sum("n").alias("n")),
        fold_every=3,
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        table.write(
            make_dataframe(spark, [{"n": 10**batch_id}], table_schema), batch_id
        )
    (tmp_path / "6").mkdir()

    assert collect_sorted_tuples(table.read()) == [(111_111,)]
    assert collect_sorted_tuples(table.read(before=3)) == [(111,)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "3",
        "4",
        "5",
    }


def test_compaction_removes_old_batches_and_lookup_prunes_buckets(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), schema(id=LONG), lambda df: df, 2, key="id"
    )
    for batch_id in range(9):
        table.write(spark.range(batch_id * 20, batch_id * 20 + 20), batch_id)
    assert {path.name for path in tmp_path.iterdir()} == {"4", "6", "7", "8"}
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(180)]

    keys_df = spark.range(1)
    bucket_dir = (
        tmp_path / "8" / f"bucket={keys_df.selectExpr('pmod(hash(id), 8)').first()[0]}"
    )
    # Corrupt all other files so the lookup fails if it reads any of them.
    for path in list_data_files(tmp_path) - list_data_files(bucket_dir):
        path.write_bytes(b"not parquet")
    assert collect_sorted_tuples(table.look_up(keys_df, before=9)) == [(0,)]


def test_reorgs_propagate_to_mart_after_out_of_order_input_and_crash(
    spark, tmp_path, folder
):
    job = ReorgAwareMarts(spark, str(tmp_path), RecordedNode(spark, folder).head())
    input_dfs = [
        shuffled(read_table(spark, folder, name))
        for name in ("rpc_logs", "block_headers")
    ]
    replay_with_a_crash(job, *input_dfs, arrival="arrival")
    assert_same_rows(
        job.daily.read().toArrow(), run_sql(folder, load_sql("carry_reorgs_to_marts"))
    )


def test_split_by_arrival_yields_each_row_once_in_order(spark):
    messages_df = make_dataframe(
        spark, [message(offset // 2, None) for offset in range(60)], MESSAGE
    )
    batches = [
        collect_sorted_tuples(batch, "msg_offset")
        for batch in split_by_arrival(messages_df, "appended_at", 3)
    ]
    assert sum(batches, []) == collect_sorted_tuples(messages_df, "msg_offset")
    assert all(15 <= len(batch) <= 25 for batch in batches)


def test_starting_stream_preserves_session_config(spark, tmp_path, topic):
    original_conf = spark.conf.getAll
    StreamDeduplicator(spark, str(tmp_path / "job")).drain(topic.stream())
    assert spark.conf.getAll == original_conf
