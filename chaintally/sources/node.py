"""The chain node interface used by jobs, and an implementation backed by recorded tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.chain import BLOCKS_PER_SECOND, DEFAULT_CONTRACT
from chaintally.decoding.logs import filter_transfer_logs
from chaintally.functions.numerals import hex_to_long
from chaintally.operators.membership import broadcast_if_small
from chaintally.operators.ranges import join_blocks_to_ranges
from chaintally.plans.polls import get_max_head
from chaintally.plans.spans import LIVE_RANGE_SIZE, BlockSpan
from chaintally.schemas import BLOCK_RANGE, LOG
from chaintally.sources.tables import read_table, stream_table

# Maximum attempts per range before a scan aborts or a backfill skips the range.
SCAN_ATTEMPTS = 4
BACKFILL_ATTEMPTS = 3


class Node(Protocol):
    """A source of one contract's Transfer logs."""

    # The chain's block rate, used to convert a lookback duration to a number of blocks.
    blocks_per_second: float

    def head(self) -> int | None:
        """Return the latest block number, or None if it is unknown."""

    def polls(self) -> DataFrame:
        """Return the chain head polls that are due for an hourly run."""

    def poll_stream(self) -> DataFrame:
        """Return chain head polls as a streaming DataFrame."""

    def scan(self, span: BlockSpan, range_size: int = LIVE_RANGE_SIZE) -> DataFrame:
        """Return all logs in ``span``, each with the block range of its request."""

    def scan_spans(
        self, spans: DataFrame, range_size: int = LIVE_RANGE_SIZE
    ) -> DataFrame:
        """Return all logs in ``spans``, given as ``start_block`` and ``end_block`` columns."""

    def replies(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Return every backfill attempt for ``span`` (all blocks if None), including failures.

        Implementations may skip the ranges in ``landed``.
        """

    def replies_for(self, ranges: DataFrame) -> DataFrame:
        """Return every request attempt for the given block ranges."""

    def headers(self, blocks: DataFrame) -> DataFrame:
        """Return available headers for the given ``block_number`` values, and possibly others."""


def filter_overlapping_span(requests: DataFrame, span: BlockSpan | None) -> DataFrame:
    """Return recorded requests that overlap ``span``. Requests can only be replayed in full."""
    if span is None:
        return requests
    return requests.filter(
        (col("start_block") <= span.end) & (col("end_block") >= span.start)
    )


def filter_overlapping_ranges(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return recorded requests that overlap any range, i.e. one starts within the other."""
    requested = requests.select(*BLOCK_RANGE.names).distinct()
    targets = ranges.select(*BLOCK_RANGE.names)
    starts_inside = join_blocks_to_ranges(
        requested.toDF("first", "last"), targets, col("first")
    )
    contains_start = join_blocks_to_ranges(
        targets.toDF("first", "last"), requested, col("first")
    )
    overlaps = contains_start.select(*BLOCK_RANGE.names).union(
        starts_inside.select("first", "last")
    )
    return requests.join(broadcast_if_small(overlaps), BLOCK_RANGE.names, "left_semi")


@dataclass(frozen=True)
class RecordedNode:
    """A node that replays recorded tables from a data directory.

    Replay sends no requests, so nothing is retried. If ``attempt`` is set, a backfill sees only
    the responses recorded with that attempt number.
    """

    spark: SparkSession
    data_dir: str
    contract: str = DEFAULT_CONTRACT
    blocks_per_second: float = BLOCKS_PER_SECOND
    attempt: int | None = None

    def head(self) -> int | None:
        """Return the highest chain head across all recorded polls."""
        return get_max_head(self.polls())

    def polls(self) -> DataFrame:
        """Return all recorded polls."""
        return self._table("chain_heads")

    def poll_stream(self) -> DataFrame:
        """Return the recorded polls as a file stream."""
        return stream_table(self.spark, self.data_dir, "chain_heads")

    def scan(self, span: BlockSpan, range_size: int = LIVE_RANGE_SIZE) -> DataFrame:
        """Return the logs in ``span``, deriving ranges from block numbers to avoid a shuffle."""
        block = hex_to_long("block_number")
        logs = self._logs().filter(block.between(span.start, span.end))
        return logs.select(*span.range_of(block, range_size), *LOG.names)

    def scan_spans(
        self, spans: DataFrame, range_size: int = LIVE_RANGE_SIZE
    ) -> DataFrame:
        """Return the logs in ``spans`` using a single pass over the recorded logs."""
        ranges = spans.select(*BLOCK_RANGE.names)
        logs = join_blocks_to_ranges(self._logs(), ranges, hex_to_long("block_number"))
        return logs.select(*LOG.names)

    def replies(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Return the recorded attempts of requests that overlap ``span``, ignoring ``landed``."""
        responses = filter_overlapping_span(self._table("rpc_responses"), span)
        return (
            responses.filter(col("attempt") == self.attempt)
            if self.attempt
            else responses
        )

    def replies_for(self, ranges: DataFrame) -> DataFrame:
        """Return the recorded attempts of requests that overlap any of ``ranges``."""
        return filter_overlapping_ranges(self.replies(None), ranges)

    def headers(self, blocks: DataFrame) -> DataFrame:
        """Return all recorded headers; the downstream join filters them to the required blocks."""
        return self._table("block_headers")

    def _logs(self) -> DataFrame:
        return filter_transfer_logs(self._table("rpc_logs"), self.contract)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
