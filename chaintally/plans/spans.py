"""Block spans and the ingest presets that derive them from the chain head."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from chaintally.chain import BLOCKS_PER_SECOND
from chaintally.operators.frames import empty_frame, union_all
from chaintally.schemas import BLOCK_RANGE, STRING, schema


def range_end(start: Column, size: int, last_block: Column) -> Column:
    """Return the end of a ``size``-block range, capped at ``last_block`` without overflow."""
    return start + least(lit(size - 1), last_block - start)


@dataclass(frozen=True)
class BlockSpan:
    """An inclusive interval of blocks from ``start`` to ``end``."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if not 0 <= self.start <= self.end:
            raise ValueError(
                f"A span needs 0 <= start <= end, not {self.start} and {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}-{self.end}"

    def ranges(self, spark: SparkSession, size: int) -> DataFrame:
        """Split the span into consecutive ranges of ``size`` blocks; the last may be shorter."""
        if size < 1:
            raise ValueError(f"A range holds at least one block, not {size}")
        num_ranges = (self.end - self.start) // size + 1
        return spark.range(num_ranges).select(
            *self.range_of(self.start + col("id") * size, size)
        )

    def range_of(self, block: Column, size: int) -> tuple[Column, Column]:
        """Return ``start_block`` and ``end_block`` of the span's range that contains ``block``."""
        start = block - (block - self.start) % size
        end = range_end(start, size, lit(self.end))
        return start.alias("start_block"), end.alias("end_block")


@dataclass(frozen=True)
class Preset:
    """An ingest job's lookback from the head (a duration or block count) and its range size."""

    name: str
    lookback: timedelta | int
    includes_head: bool
    range_size: int

    def lookback_blocks(self, blocks_per_second: float = BLOCKS_PER_SECOND) -> int:
        """Return the lookback as a number of blocks."""
        if isinstance(self.lookback, timedelta):
            return round(self.lookback.total_seconds() * blocks_per_second)
        return self.lookback

    def span(
        self, head: int | None, blocks_per_second: float = BLOCKS_PER_SECOND
    ) -> BlockSpan | None:
        """Return the span to ingest, or None if the head is unknown or the span is empty."""
        if head is None:
            return None
        start = max(head - self.lookback_blocks(blocks_per_second), 0)
        end = head if self.includes_head else head - 1
        return BlockSpan(start, end) if start <= end else None


LIVE_RANGE_SIZE = 2000

LATEST = Preset("latest", 5, includes_head=False, range_size=LIVE_RANGE_SIZE)
HOURLY = Preset(
    "hourly", timedelta(hours=1), includes_head=True, range_size=LIVE_RANGE_SIZE
)
NODE_BACKFILL = Preset(
    "node_backfill", timedelta(days=14), includes_head=False, range_size=5
)
INDEXER_BACKFILL = Preset(
    "indexer_backfill", timedelta(days=7), includes_head=True, range_size=900_000
)
PRESETS = (LATEST, HOURLY, NODE_BACKFILL, INDEXER_BACKFILL)


def preset_ranges(
    spark: SparkSession, head: int | None, blocks_per_second: float = BLOCKS_PER_SECOND
) -> DataFrame:
    """Return the ranges that each ``preset`` would request at the given head."""
    plan_dfs = [
        span.ranges(spark, preset.range_size).select(
            lit(preset.name).alias("preset"), "*"
        )
        for preset in PRESETS
        if (span := preset.span(head, blocks_per_second))
    ]
    return union_all(
        [empty_frame(spark, schema(schema(preset=STRING), BLOCK_RANGE)), *plan_dfs]
    )


def split_spans(spans_df: DataFrame, size: int) -> DataFrame:
    """Split each span into consecutive ranges of ``size`` blocks; the last may be shorter."""
    starts = explode(sequence("start_block", "end_block", lit(size)))
    end = range_end(col("start_block"), size, col("end_block"))
    return spans_df.select(starts.alias("start_block"), "end_block").withColumn(
        "end_block", end
    )
