"""Streaming join between logs with missing timestamps and block headers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from chaintally.decoding.headers import is_timestamp_missing, parse_valid_headers
from chaintally.functions.numerals import hex_to_long
from chaintally.functions.times import get_time_bounds
from chaintally.operators.frames import union_all
from chaintally.operators.skew import salted_join
from chaintally.schemas import LONG, STRING, TIMESTAMP, schema
from chaintally.streaming.job import StreamJob
from chaintally.warehouse.tables import LOAD_ID_COLUMN, LoadTable

MATCH_WINDOW = timedelta(hours=2)

_PENDING_LOG = schema(
    tx_hash=STRING, log_index=STRING, block_number=LONG, fetched_at=TIMESTAMP
)
_ARRIVAL = schema(_PENDING_LOG, header_seconds=LONG)
_MATCH = schema(_PENDING_LOG, block_timestamp=TIMESTAMP, header_fetched_at=TIMESTAMP)


class LogHeaderJoin(StreamJob):
    """Joins each pending log to every header for its block fetched within two hours of the log.

    Spark's stream-stream outer join requires watermarks, so it drops late rows and never emits the
    last unmatched logs. This job stores both sides in a table instead, and each batch reads only
    the time range that its own rows can match.
    """

    LOG_COLUMNS = (*_PENDING_LOG.names, "block_timestamp")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._arrivals = LoadTable(
            spark, f"{path}/arrivals", _ARRIVAL, month_of="fetched_at"
        )
        self._matches = LoadTable(spark, f"{path}/matches", _MATCH)

    def prepare(self, logs: DataFrame, headers: DataFrame) -> DataFrame:
        """Union pending logs and headers into one stream. Only headers have ``header_seconds``."""
        pending = logs.filter(is_timestamp_missing()).withColumn(
            "block_number", hex_to_long("block_number")
        )
        pending = pending.filter(isnotnull("block_number")).select(*_PENDING_LOG.names)
        return union_all([pending, parse_valid_headers(headers)])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the incoming rows, then the new matches they produce."""
        load_id = self.load_id(batch_id)
        self._arrivals.append(batch, load_id)
        bounds = get_time_bounds(self._arrivals.read_load(load_id), "fetched_at")
        if bounds:
            window_end = bounds[1] + MATCH_WINDOW + timedelta.resolution
            candidates = self._arrivals.read_period(
                bounds[0] - MATCH_WINDOW, window_end
            )
            flagged = candidates.withColumn("is_new", col(LOAD_ID_COLUMN) == load_id)
            self._matches.append(_find_new_matches(flagged), load_id)

    def read(self) -> DataFrame:
        """Return all matches so far, plus unmatched logs with null header columns."""
        matches = self._matches.read().select(*_MATCH.names)
        logs = (
            self._arrivals.read()
            .filter(isnull("header_seconds"))
            .select(*_PENDING_LOG.names)
        )
        join_keys = ["block_number", "fetched_at"]
        matched_keys = matches.select(*join_keys).distinct()
        return union_all(
            [
                matches,
                salted_join(logs, matched_keys, join_keys, logs.columns, "left_anti"),
            ]
        )


def _find_new_matches(arrivals: DataFrame) -> DataFrame:
    """Return the matching log-header pairs in which either side is flagged ``is_new``.

    Fetch times are bucketed by the match window length, and each log is joined only to headers in
    the same bucket or the two adjacent ones.
    """
    is_header = isnotnull("header_seconds")
    bucket = floor(unix_seconds("fetched_at") / MATCH_WINDOW.total_seconds())
    logs = arrivals.filter(~is_header).select(
        *_PENDING_LOG.names, "is_new", bucket.alias("period")
    )
    # Collapse duplicate headers into one row for the join, then explode them again afterwards.
    headers = (
        arrivals.filter(is_header)
        .groupBy("block_number", "header_seconds", "fetched_at", "is_new")
        .count()
        .select(
            "block_number",
            explode(sequence(bucket - 1, bucket + 1)).alias("period"),
            timestamp_seconds("header_seconds").alias("block_timestamp"),
            col("fetched_at").alias("header_fetched_at"),
            col("is_new").alias("header_is_new"),
            "count",
        )
    )
    fetched_at = col("fetched_at")
    header_fetched_at = col("header_fetched_at")
    return (
        salted_join(logs, headers, ["block_number", "period"], logs.columns)
        .filter(col("is_new") | col("header_is_new"))
        .filter(
            header_fetched_at.between(
                fetched_at - MATCH_WINDOW, fetched_at + MATCH_WINDOW
            )
        )
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
