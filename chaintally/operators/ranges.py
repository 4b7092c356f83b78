"""Operators on inclusive block ranges defined by ``start_block`` and ``end_block`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    when,
    zeroifnull,
)

from chaintally.operators.frames import explode_alternatives, literal_frame, union_all
from chaintally.operators.ordered import OrderedRows, partition_ordered
from chaintally.schemas import BLOCK_RANGE
from chaintally.scratch import checkpoint

MAX_BROADCAST_RANGES = 100_000

# Bin width grows by a factor of 2^4 from each of the sixteen grid levels to the next.
_GRID_STEP_BITS = 4


def join_blocks_to_ranges(
    df: DataFrame, ranges_df: DataFrame, block: Column
) -> DataFrame:
    """Join each row to every range that contains its ``block``, using a binned equi-join.

    Joining on ``between`` alone requires a nested loop join. Instead, each range is exploded into
    at most nine bins at a grid level chosen by its length, and each row probes its own bin at every
    level in use. Ranges are counted first: a small set is broadcast to avoid shuffling ``df``, and
    a large set uses a sort-merge join, where Spark can split skewed partitions.
    """

    def get_bin_id(block_number: Column) -> Column:
        return call_function("shiftright", block_number, col("_grid"))

    start = greatest("start_block", lit(0))
    end = col("end_block")
    length_bits = length(F.bin(end - start))
    gridded_df = ranges_df.filter(start <= end).withColumn(
        "_grid", length_bits - length_bits % _GRID_STEP_BITS
    )
    ranges_per_grid = dict(gridded_df.groupBy("_grid").count().collect())
    grid_levels = lit(sorted(ranges_per_grid)).cast("array<int>")
    strategy = (
        "broadcast"
        if sum(ranges_per_grid.values()) <= MAX_BROADCAST_RANGES
        else "merge"
    )
    binned_df = gridded_df.withColumn(
        "_cell", explode(sequence(get_bin_id(start), get_bin_id(end)))
    )
    return (
        df.withColumn("_block", block)
        .withColumn("_grid", explode(grid_levels))
        .withColumn("_cell", get_bin_id(col("_block")))
        .join(binned_df.hint(strategy), ["_grid", "_cell"])
        .filter(col("_block").between(start, end))
        .drop("_block", "_grid", "_cell")
    )


def _with_previous_max_end(ranges_df: DataFrame) -> OrderedRows:
    """Add ``reach``, the maximum ``end_block`` of all ranges that start earlier."""
    return partition_ordered(ranges_df, ["start_block"]).max_before(
        reach=col("end_block")
    )


def with_merged_start(ranges_df: DataFrame) -> DataFrame:
    """Add ``merged_start``, the first block of each group of overlapping or adjacent ranges.

    ``start_block`` must be unique in the input; aggregate duplicates first.
    """
    start = col("start_block")
    island_start = when(col("reach").isNull() | (start - 1 > col("reach")), start)
    return (
        _with_previous_max_end(ranges_df)
        .max_before(merged_start=island_start)
        .to_frame()
        .withColumn("merged_start", coalesce(island_start, "merged_start"))
        .drop("reach")
    )


def uncovered_ranges(
    covered_df: DataFrame, first_block: int, last_block: int
) -> DataFrame:
    """Return the maximal gaps in coverage from ``first_block`` through ``last_block``."""
    start = col("start_block")
    end = col("end_block")
    overlapping_df = covered_df.filter(
        (start <= end) & (start <= last_block) & (end >= first_block)
    )
    # Add a sentinel range just after the span so the trailing gap needs no special handling.
    sentinel_df = literal_frame(
        covered_df.sparkSession, BLOCK_RANGE, [(last_block + 1, last_block + 1)]
    )
    ranges_df = overlapping_df.select(start, end).union(sentinel_df)
    return (
        _with_previous_max_end(
            ranges_df.groupBy(start).agg(F.max(end).alias("end_block"))
        )
        .to_frame()
        .select(
            coalesce("reach", lit(first_block - 1)).alias("reach"),
            (start - 1).alias("end_block"),
        )
        .filter(col("reach") < end)
        .select((col("reach") + 1).alias("start_block"), "end_block")
    )


def _coverage_deltas(ranges_df: DataFrame, name: str) -> DataFrame:
    """Emit +1 and -1 coverage deltas per range, each taking effect past the block in ``after``."""
    start = col("start_block")
    end = col("end_block")
    deltas = explode_alternatives(
        {"after": start - 1, name: lit(1)}, {"after": end, name: lit(-1)}
    )
    return ranges_df.filter(start <= end).select(deltas)


def _sweep_line(target_df: DataFrame, covered_df: DataFrame) -> OrderedRows:
    """Order the boundaries of both range sets and count each set's active ranges before each."""
    boundaries_df = (
        union_all(
            [
                _coverage_deltas(target_df, "wanted"),
                _coverage_deltas(covered_df, "covered"),
            ]
        )
        .groupBy("after")
        .agg(*[F.sum(zeroifnull(name)).alias(name) for name in ("wanted", "covered")])
    )
    return partition_ordered(boundaries_df, ["after"]).sum_before(
        wanting=col("wanted"), covering=col("covered")
    )


def subtract_ranges(target_df: DataFrame, covered_df: DataFrame) -> DataFrame:
    """Return the maximal block ranges that are in ``target_df`` but not in ``covered_df``."""
    target_count = col("wanting")
    covered_count = col("covering")
    was_gap = (target_count > 0) & (covered_count == 0)
    is_gap = (target_count + col("wanted") > 0) & (covered_count + col("covered") == 0)
    return (
        _sweep_line(target_df, covered_df)
        .max_before(start_block=when(is_gap & ~was_gap, col("after") + 1))
        .to_frame()
        .filter(was_gap & ~is_gap)
        .select("start_block", col("after").alias("end_block"))
    )


def assign_range_owners(
    target_df: DataFrame, candidates_df: DataFrame, owner_col: str
) -> DataFrame:
    """Intersect targets and candidates into disjoint ranges, each with its lowest ``owner_col``."""
    candidates_df = candidates_df.groupBy(*BLOCK_RANGE.names).agg(
        F.min(owner_col).alias(owner_col)
    )
    segments_df = checkpoint(
        _sweep_line(target_df, candidates_df)
        .max_before(first=col("after") + 1)
        .to_frame()
        .filter((col("wanting") > 0) & (col("covering") > 0))
    )
    return (
        join_blocks_to_ranges(segments_df, candidates_df, col("first"))
        .groupBy(col("first").alias("start_block"), col("after").alias("end_block"))
        .agg(F.min(owner_col).alias(owner_col))
    )
