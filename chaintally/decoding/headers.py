"""Fill in missing log timestamps from block headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from chaintally.functions.numerals import hex_to_long, hex_to_uint32, long_to_hex
from chaintally.operators.ordered import with_row_index
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

HEADERS_PER_REQUEST = 100


def is_timestamp_missing() -> Column:
    """Return whether a log's timestamp is null or empty."""
    return isnull("block_timestamp") | (col("block_timestamp") == "")


def parse_valid_headers(headers: DataFrame) -> DataFrame:
    """Return ``block_number``, ``header_seconds`` and ``fetched_at`` for each valid header."""
    return headers.select(
        hex_to_long("block_number").alias("block_number"),
        hex_to_uint32("block_timestamp").alias("header_seconds"),
        "fetched_at",
    ).dropna()


def block_times(headers: DataFrame) -> DataFrame:
    """Return the most recently fetched ``header_seconds`` per block, taking the maximum on ties."""
    latest = F.max(struct("fetched_at", "header_seconds"))
    return (
        parse_valid_headers(headers)
        .groupBy("block_number")
        .agg(latest["header_seconds"].alias("header_seconds"))
    )


def fill_missing_timestamps(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Fill in missing log timestamps as hex from block headers, and add ``time_source``.

    The source is ``log`` if the log already had a timestamp (even an invalid one), ``header`` if it
    came from the block header, and ``unresolved`` otherwise. Only logs with missing timestamps are
    shuffled, and a checkpoint avoids repeating the shuffle each time the result is read.
    """
    undated_logs = logs.filter(is_timestamp_missing()).withColumn(
        "height", hex_to_long("block_number")
    )
    header_times = block_times(headers).withColumnRenamed("block_number", "height")
    seconds = col("header_seconds")
    filled_logs = (
        salted_join(
            undated_logs,
            header_times,
            ["height"],
            ["tx_hash", "log_index", "fetched_at"],
            "left",
        )
        .withColumn("block_timestamp", long_to_hex(seconds))
        .withColumn(
            "time_source", when(seconds.isNull(), "unresolved").otherwise("header")
        )
        .drop("height", "header_seconds")
    )
    timestamped_logs = logs.filter(~is_timestamp_missing()).withColumn(
        "time_source", lit("log")
    )
    return timestamped_logs.unionByName(checkpoint(filled_logs))


def find_blocks_missing_timestamps(logs: DataFrame) -> DataFrame:
    """Count the logs with missing timestamps per ``block_number``, as ``logs_waiting``."""
    return (
        logs.filter(is_timestamp_missing())
        .groupBy(hex_to_long("block_number").alias("block_number"))
        .agg(count("*").alias("logs_waiting"))
        .filter(isnotnull("block_number"))
    )


def filter_unresolved_blocks(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the blocks for which no valid header has been fetched."""
    return blocks.join(_get_resolved_blocks(headers), "block_number", "left_anti")


def with_resolved_flag(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a ``resolved`` flag that is true if a valid header has been fetched for the block."""
    resolved_blocks = _get_resolved_blocks(headers).withColumn("resolved", lit(True))
    return blocks.join(resolved_blocks, "block_number", "left").fillna(
        {"resolved": False}
    )


def _get_resolved_blocks(headers: DataFrame) -> DataFrame:
    return parse_valid_headers(headers).select("block_number").distinct()


def with_request_batches(
    blocks: DataFrame, batch_size: int = HEADERS_PER_REQUEST
) -> DataFrame:
    """Add ``batch_number``, which groups distinct blocks into requests in ascending order."""
    indexed = with_row_index(blocks, ["block_number"], "position")
    return indexed.withColumn("batch_number", expr(f"position div {batch_size}")).drop(
        "position"
    )
