"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chaintally.catalog import QUERY_PACKAGES, get_all_queries, get_package_queries
from chaintally.chain import BLOCKS_PER_SECOND, DEFAULT_CONTRACT
from chaintally.decoding.messages import judge_messages, extract_valid_transfers
from chaintally.jobs import ingest
from chaintally.jobs.backfill import BackfillScope, backfill_indexer, backfill_node
from chaintally.jobs.retry import retry_from_indexer, retry_from_node
from chaintally.marts.dashboard import build_all_panels
from chaintally.plans.spans import (
    INDEXER_BACKFILL,
    LIVE_RANGE_SIZE,
    NODE_BACKFILL,
    BlockSpan,
    Preset,
)
from chaintally.quality.gates import GateFailed
from chaintally.schemas import BLOCK_RANGE, TRANSFER
from chaintally.scratch import scratch_scope
from chaintally.session import build_session
from chaintally.sources.http import Endpoint
from chaintally.sources.indexer import Indexer, RecordedIndexer, RestIndexer, basic_auth
from chaintally.sources.node import Node, RecordedNode
from chaintally.sources.rpc import NodeError, RpcNode
from chaintally.sources.topic import (
    BATCH_MESSAGES,
    DeliveryError,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from chaintally.streaming.balances import AddressBalances
from chaintally.streaming.consumers import (
    EventTimeRouter,
    StreamDeduplicator,
    TopicConsumer,
)
from chaintally.streaming.follower import ChainFollower
from chaintally.streaming.job import FLUSH_INTERVAL, StreamJob
from chaintally.streaming.rollups import DailyRollup, HourlyRollup, SlidingVolume
from chaintally.streaming.sessions import SenderSessions
from chaintally.warehouse.layout import MERGE_AFTER, MERGED_FILE_BYTES, Warehouse

logger = logging.getLogger(__name__)

# These values contain secrets, so read them from the environment to keep them out of process lists.
NODE_URL_ENV_VAR = "CHAINTALLY_NODE_URL"
INDEXER_URL_ENV_VAR = "CHAINTALLY_INDEXER_URL"
INDEXER_KEY_ENV_VAR = "CHAINTALLY_INDEXER_KEY"

_MESSAGE_JOBS = {"replay-filter": StreamDeduplicator, "event-times": EventTimeRouter}
_TRANSFER_JOBS = {
    "hourly-rollup": HourlyRollup,
    "daily-rollup": DailyRollup,
    "sliding-volume": SlidingVolume,
    "sender-sessions": SenderSessions,
    "address-balances": AddressBalances,
}


class UsageError(Exception):
    """Raised when options or environment variables are missing or inconsistent."""


class RunContext:
    """Parsed CLI options and the Spark session, sources and tables they configure."""

    def __init__(self, options: argparse.Namespace, spark: SparkSession | None) -> None:
        self.options = options
        self._spark = spark

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily for commands that need one."""
        return self._spark or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``--warehouse``, including the ``--history`` table if given."""
        history = (
            self.read_transfers(self.options.history) if self.options.history else None
        )
        return Warehouse(self.spark, self.options.warehouse, history)

    @cached_property
    def node(self) -> Node:
        """The recorded node if ``--recorded`` is set, otherwise the live RPC node."""
        chain_params = (self.options.contract, self.options.blocks_per_second)
        if self.options.recorded:
            return RecordedNode(self.spark, self.options.recorded, *chain_params)
        endpoint = self._endpoint(NODE_URL_ENV_VAR, headers={})
        range_size = self.options.range_size or NODE_BACKFILL.range_size
        return RpcNode(self.spark, endpoint, *chain_params, range_size)

    @cached_property
    def indexer(self) -> Indexer:
        """The recorded indexer if ``--recorded`` is set, otherwise the live REST indexer."""
        if self.options.recorded:
            return RecordedIndexer(self.spark, self.options.recorded)
        endpoint = self._endpoint(
            INDEXER_URL_ENV_VAR, basic_auth(_require_env_var(INDEXER_KEY_ENV_VAR))
        )
        scan_size = self.options.range_size or INDEXER_BACKFILL.range_size
        return RestIndexer(
            self.spark, endpoint, scan_size, since=self.options.from_date
        )

    @cached_property
    def topic(self) -> Topic:
        """The Kafka topic if ``--kafka`` is set, otherwise a file-based topic in the warehouse."""
        if self.options.kafka:
            default_options = {"maxOffsetsPerTrigger": str(self.options.batch_messages)}
            kafka_options = default_options | dict(self.options.kafka_option)
            return KafkaTopic(
                self.spark, self.options.kafka, self.options.topic, kafka_options
            )
        topic_dir = f"{self.warehouse.root}/topics/{self.options.topic}"
        return FolderTopic(
            self.spark, topic_dir, batch_messages=self.options.batch_messages
        )

    def read_transfers(self, path: str) -> DataFrame:
        """Read a Parquet table using the transfer schema."""
        return self.spark.read.schema(TRANSFER).parquet(path)

    def span(self) -> BlockSpan:
        """The blocks from ``--start-block`` through ``--end-block``."""
        start = self.options.start_block
        end = self.options.end_block
        if start is None or end is None or not 0 <= start <= end:
            raise UsageError(
                "give --start-block and --end-block, with 0 <= start <= end"
            )
        return BlockSpan(start, end)

    def scope(self, preset: Preset) -> BackfillScope:
        """Return the block span if one is given, otherwise the lookback period."""
        if self.options.start_block is not None or self.options.end_block is not None:
            return self.span()
        return (
            timedelta(days=self.options.days) if self.options.days else preset.lookback
        )

    def stream(self, job: StreamJob, stream_df: DataFrame) -> None:
        """Run a streaming job until it is interrupted, or with ``--drain`` until it is idle."""
        if self.options.drain:
            job.drain(stream_df)
        else:
            job.start(stream_df, interval=self.options.interval).awaitTermination()

    def emit(self, df: DataFrame) -> None:
        """Write a result to ``--output``, which must not exist yet, or print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.show, truncate=False)

    def _endpoint(self, url_env_var: str, headers: dict[str, str]) -> Endpoint:
        limits = (self.options.concurrency, self.options.requests_per_second)
        return Endpoint(_require_env_var(url_env_var), headers, *limits)


def _require_env_var(name: str) -> str:
    if not os.environ.get(name):
        raise UsageError(f"set {name}, or name a recording with --recorded")
    return os.environ[name]


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _list_queries(run: RunContext) -> None:
    """List the named queries."""
    for package in QUERY_PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name}: {query.__doc__.splitlines()[0]}")


def _query(run: RunContext) -> None:
    """Run a named query against a data directory."""
    query = get_all_queries().get(run.options.name)
    if query is None:
        raise UsageError(f"there is no query {run.options.name}; see list-queries")
    with scratch_scope(run.spark):
        run.emit(query(run.spark, run.options.data))


def _import_history(run: RunContext) -> None:
    """Import a historical landing table from Parquet into the warehouse."""
    run.warehouse.import_history(run.read_transfers(run.options.source))


def _produce(run: RunContext) -> None:
    """Publish the transfers in a block span to the topic."""
    span = run.span()
    range_size = run.options.range_size or LIVE_RANGE_SIZE
    ingest.produce_range(
        run.node, run.topic, run.warehouse, span.start, span.end, range_size
    )


def _consume(run: RunContext) -> None:
    """Stream the topic into the landing table."""
    run.stream(TopicConsumer(run.warehouse), run.topic.stream())


def _stream(run: RunContext) -> None:
    """Run the selected streaming job on the topic."""
    name, df = run.options.job, run.topic.stream()
    job = (_MESSAGE_JOBS | _TRANSFER_JOBS)[name](
        run.spark, run.warehouse.stream_path(name)
    )
    run.stream(
        job,
        df if name in _MESSAGE_JOBS else extract_valid_transfers(judge_messages(df)),
    )


def _follow_chain(run: RunContext) -> None:
    """Ingest new blocks as the chain head advances, without gaps or overlaps."""
    run.stream(ChainFollower(run.node, run.warehouse), run.node.poll_stream())


def _ingest_latest(run: RunContext) -> None:
    """Publish the five latest blocks, drain the topic and rebuild the marts."""
    ingest.ingest_latest(run.node, run.topic, run.warehouse, run.options.wait)


def _hourly_refresh(run: RunContext) -> None:
    """Ingest the last hour, check freshness, and rebuild and test the marts."""
    ingest.hourly_refresh(
        run.node,
        run.topic,
        run.warehouse,
        run.options.now or datetime.now(UTC),
        wait=run.options.wait,
        range_size=run.options.range_size or LIVE_RANGE_SIZE,
    )


def _backfill_node(run: RunContext) -> None:
    """Backfill from the node (default: the last 14 days)."""
    scope = run.scope(NODE_BACKFILL)
    backfill_node(run.node, run.warehouse, scope)


def _backfill_indexer(run: RunContext) -> None:
    """Backfill from the indexer (default: the last 7 days)."""
    scope = run.scope(INDEXER_BACKFILL)
    backfill_indexer(run.indexer, run.node, run.warehouse, scope)


def _retry(run: RunContext) -> None:
    """Retry outstanding block ranges from a plan or the fetch failures table."""
    failures = run.warehouse.open_failures()
    retry_ranges = failures.filter(failures.source == run.options.source)
    if run.options.plan:
        retry_ranges = run.spark.read.schema(BLOCK_RANGE).parquet(run.options.plan)
    if run.options.source == "node":
        retry_from_node(run.node, run.warehouse, retry_ranges)
    else:
        retry_from_indexer(run.indexer, run.warehouse, retry_ranges)


def _merge_loads(run: RunContext) -> None:
    """Compact old loads and list the superseded directories, which are safe to delete."""
    report = run.warehouse.merge_old_loads(
        timedelta(days=run.options.days), run.options.file_bytes
    )
    logger.info(
        "Merging turned %d files into %d", report.files_before, report.files_after
    )
    for superseded_dir in report.left_over:
        print(superseded_dir)


def _build_marts(run: RunContext) -> None:
    """Rebuild the marts from the full landing table."""
    run.warehouse.marts.rebuild(
        run.warehouse.landing.read(),
        tested=run.options.test,
        dedupe=not run.options.keep_replays,
        approximate=run.options.approximate,
    )


def _refresh_rollups(run: RunContext) -> None:
    """Refresh the hourly and daily rollups from the landing table."""
    run.warehouse.rollups.refresh(run.warehouse.landing)


def _dashboard(run: RunContext) -> None:
    """Compute all dashboard panels from the warehouse."""
    landing_df = run.warehouse.landing.read()
    marts = run.warehouse.marts
    run.emit(build_all_panels(landing_df, marts, run.options.since, run.options.until))


def _sql(run: RunContext) -> None:
    """Run Spark SQL on raw_transfers, rollups, fetch_failures and the five models."""
    run.warehouse.landing.read().createOrReplaceTempView("raw_transfers")
    run.warehouse.rollups.read().createOrReplaceTempView("rollups")
    run.warehouse.failures.read().createOrReplaceTempView("fetch_failures")
    run.warehouse.marts.current().register_views()
    run.emit(run.spark.sql(run.options.statement))


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = (
        "warehouse",
        "node",
        "topic",
        "span",
        "lookback",
        "drain",
        "wait",
        "output",
    )
    parsers = {name: argparse.ArgumentParser(add_help=False) for name in names}
    warehouse, node, topic, span, lookback, drain, wait, output = parsers.values()
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse.add_argument(
        "--history", help="an earlier landing table to read where it lies"
    )
    node.add_argument(
        "--recorded",
        metavar="DIR",
        help=f"a data folder to use, not ${NODE_URL_ENV_VAR}",
    )
    node.add_argument(
        "--contract", default=DEFAULT_CONTRACT, help="the token's address"
    )
    node.add_argument("--blocks-per-second", type=float, default=BLOCKS_PER_SECOND)
    node.add_argument("--concurrency", type=int, default=Endpoint.concurrency)
    node.add_argument(
        "--requests-per-second", type=float, default=Endpoint.requests_per_second
    )
    node.add_argument(
        "--range-size", type=int, help="blocks per request or per indexer scan"
    )
    node.add_argument(
        "--from-date", type=date.fromisoformat, help="the indexer's first day"
    )
    topic.add_argument(
        "--batch-messages", type=int, default=BATCH_MESSAGES, help="most per batch"
    )
    topic.add_argument(
        "--kafka", metavar="SERVERS", help="brokers; without, the topic is a folder"
    )
    topic.add_argument("--topic", default="transfers", help="name of the topic")
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's connector, such as kafka.security.protocol SSL",
    )
    span.add_argument("--start-block", type=int)
    span.add_argument("--end-block", type=int, help="inclusive")
    lookback.add_argument(
        "--days", type=float, help="how far to look back if no span is given"
    )
    drain.add_argument(
        "--drain", action="store_true", help="stop when nothing is left to read"
    )
    drain.add_argument(
        "--interval", default=FLUSH_INTERVAL, help="time between batches otherwise"
    )
    wait.add_argument(
        "--wait",
        nargs="?",
        const=ingest.CONSUMER_TIMEOUT,
        type=lambda seconds: timedelta(seconds=float(seconds)),
        metavar="SECONDS",
        help="a consumer is running: wait for it instead of draining the topic",
    )
    output.add_argument(
        "--output", metavar="DIR", help="write the result here as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=200, help="rows to print without --output"
    )
    return parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chaintally")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, action: Callable[[RunContext], None], *groups: str
    ) -> argparse.ArgumentParser:
        doc = action.__doc__
        parents = [parent_parsers[group] for group in groups]
        command = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        command.set_defaults(action=action)
        return command

    add_command("list-queries", _list_queries)
    query = add_command("query", _query, "output")
    query.add_argument("name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    add_command("import-history", _import_history, "warehouse").add_argument("source")
    add_command("produce", _produce, "warehouse", "node", "topic", "span")
    add_command("consume", _consume, "warehouse", "topic", "drain")
    stream = add_command("stream", _stream, "warehouse", "topic", "drain")
    stream.add_argument("job", choices=[*_MESSAGE_JOBS, *_TRANSFER_JOBS])
    add_command("follow-chain", _follow_chain, "warehouse", "node", "drain")
    add_command("ingest-latest", _ingest_latest, "warehouse", "node", "topic", "wait")
    hourly = add_command(
        "hourly-refresh", _hourly_refresh, "warehouse", "node", "topic", "wait"
    )
    hourly.add_argument(
        "--now", type=_parse_utc_time, help="ISO time by which freshness is measured"
    )
    add_command(
        "backfill-node", _backfill_node, "warehouse", "node", "span", "lookback"
    )
    add_command(
        "backfill-indexer", _backfill_indexer, "warehouse", "node", "span", "lookback"
    )
    retry = add_command("retry", _retry, "warehouse", "node")
    retry.add_argument("--source", choices=["node", "indexer"], default="node")
    retry.add_argument(
        "--plan", metavar="DIR", help="a retry or resume plan, as Parquet"
    )
    merge = add_command("merge-loads", _merge_loads, "warehouse")
    merge.add_argument(
        "--days", type=int, default=MERGE_AFTER.days, help="age to merge beyond"
    )
    merge.add_argument("--file-bytes", type=int, default=MERGED_FILE_BYTES)
    marts = add_command("build-marts", _build_marts, "warehouse")
    marts.add_argument(
        "--test", action="store_true", help="publish only if the data tests pass"
    )
    marts.add_argument(
        "--keep-replays", action="store_true", help="count every landed row"
    )
    marts.add_argument(
        "--approximate", action="store_true", help="estimate the sender counts"
    )
    add_command("refresh-rollups", _refresh_rollups, "warehouse")
    dashboard = add_command("dashboard", _dashboard, "warehouse", "output")
    dashboard.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to show"
    )
    dashboard.add_argument(
        "--until", type=date.fromisoformat, help="first UTC day not to show"
    )
    add_command("sql", _sql, "warehouse", "output").add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 on a quality gate, node or topic delivery failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chaintally").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(RunContext(options, spark))
    except UsageError as exc:
        parser.error(str(exc))
    except (GateFailed, NodeError, DeliveryError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
