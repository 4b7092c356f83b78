"""Incremental chain ingestion that uses a block cursor to avoid overlaps and gaps between runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from chaintally.decoding.logs import validate_logs
from chaintally.operators.frames import cached
from chaintally.operators.ranges import join_blocks_to_ranges
from chaintally.plans.polls import cursor_spans
from chaintally.plans.spans import HOURLY
from chaintally.schemas import BLOCK_RANGE, TIMESTAMP, schema
from chaintally.sources.node import Node
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable
from chaintally.warehouse.layout import Warehouse

CHAIN_FEED = "chain"

_SPAN = schema(schema(polled_at=TIMESTAMP), BLOCK_RANGE)


class ChainFollower(StreamJob):
    """Reads a stream of head polls and ingests the blocks between the cursor and each new head."""

    def __init__(self, node: Node, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.stream_path("follower"))
        self.node = node
        self.warehouse = warehouse
        self._spans = BatchTable(
            self.spark, f"{self.path}/spans", _SPAN, merge=lambda spans: spans
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest the new blocks, and only then advance the cursor by recording their spans."""
        lookback = HOURLY.lookback_blocks(self.node.blocks_per_second)
        with cached(
            cursor_spans(batch, self.cursor(before=batch_id), lookback)
        ) as spans:
            validated = validate_logs(self.node.scan_spans(spans))
            self.warehouse.land_logs(validated, CHAIN_FEED, self.load_id(batch_id))
            self._spans.write(spans, batch_id)

    def cursor(self, before: int | None = None) -> int | None:
        """Return the last block read, optionally before a given batch, or None if there is none."""
        return self._spans.read(before).agg(F.max("end_block")).first()[0]

    def progress(self) -> DataFrame:
        """Return each poll that advanced the cursor, with its span, log count and volume."""
        spans = self._spans.read()
        per_block = (
            self.warehouse.landing.read()
            .filter(col("feed") == CHAIN_FEED)
            .groupBy("block_number")
            .agg(count("*").alias("log_count"), F.sum("amount_raw").alias("volume_raw"))
        )
        metric_columns = ("log_count", "volume_raw")
        per_span = (
            join_blocks_to_ranges(per_block, spans, col("block_number"))
            .groupBy("polled_at")
            .agg(*[F.sum(name).alias(name) for name in metric_columns])
        )
        joined = spans.join(per_span, "polled_at", "left")
        return joined.withColumns({name: zeroifnull(name) for name in metric_columns})
