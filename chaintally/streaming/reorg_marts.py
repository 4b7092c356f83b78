"""Streaming fact table and daily mart that handle chain reorganizations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    struct,
)

from chaintally.chain import DEFAULT_CONTRACT
from chaintally.concurrency import run_together
from chaintally.decoding.logs import filter_contract_logs, decode_transfers
from chaintally.decoding.reorgs import (
    get_canonical_hashes,
    finality,
    drop_orphaned_transfers,
)
from chaintally.functions.numerals import hex_to_long, long_to_hex
from chaintally.functions.times import utc_day
from chaintally.marts.models import fct_daily_summary
from chaintally.operators.frames import cached, distinct_values, union_all
from chaintally.operators.membership import KeyFilter
from chaintally.operators.skew import salted_join
from chaintally.operators.versions import version_rank
from chaintally.schemas import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    TOKEN_AMOUNT,
    TRANSFER,
    schema,
)
from chaintally.scratch import checkpoint
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable
from chaintally.warehouse.tables import LoadTable, Table

_FINALITY_STATES = ("final", "pending", "unverified")
_DECODED_LOG = schema(TRANSFER, block_hash=STRING)
_FACT = schema(_DECODED_LOG, finality=STRING, day=DATE)
# Each row is either an event in the block or, if event_id is null, one of the block's headers.
_BLOCK_INDEX_ENTRY = schema(
    block_number=LONG, event_id=STRING, block_hash=STRING, fetched_at=TIMESTAMP
)
_DAILY_SUMMARY = schema(
    day=DATE,
    transfer_count=LONG,
    volume_tokens=TOKEN_AMOUNT,
    unique_senders=LONG,
    unique_receivers=LONG,
    **{f"{state}_count": LONG for state in _FINALITY_STATES},
)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


class ReorgAwareMarts(StreamJob):
    """Keeps the latest non-orphaned log per event. Logs and headers may arrive in any order.

    ``landing`` stores every decoded log. Each batch re-evaluates its own events and the events in
    blocks it has headers for, then overwrites the affected day partitions of ``facts`` and
    ``daily``. Confirmation depth is measured from the given ``head``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        head: int | None,
        contract: str = DEFAULT_CONTRACT,
    ) -> None:
        super().__init__(spark, path)
        self.head = head
        self.contract = contract
        self.landing = LoadTable(
            spark, f"{path}/landing", _DECODED_LOG, month_of="block_timestamp"
        )
        self.facts = Table(spark, f"{path}/facts", _FACT, partition_by=["day"])
        self.daily = Table(spark, f"{path}/daily", _DAILY_SUMMARY, partition_by=["day"])
        self._events = BatchTable(
            spark, f"{path}/events", _DECODED_LOG, _deduplicate, key="event_id"
        )
        self._blocks = BatchTable(
            spark,
            f"{path}/blocks",
            _BLOCK_INDEX_ENTRY,
            _deduplicate,
            key="block_number",
        )

    def prepare(self, logs: DataFrame, headers: DataFrame) -> DataFrame:
        """Union decoded logs and headers into one stream. Header rows have a null event id."""
        block_hash = lower("block_hash").alias("block_hash")
        block_number = hex_to_long("block_number").alias("block_number")
        hashes = headers.select(block_number, block_hash, "fetched_at").dropna()
        return union_all(
            [
                decode_transfers(filter_contract_logs(logs, self.contract), block_hash),
                hashes,
            ]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch and recompute the affected events and days from all data so far."""
        is_log = isnotnull("event_id")
        next_batch_id = batch_id + 1
        load_id = self.load_id(batch_id)
        with cached(batch):
            logs = batch.filter(is_log)
            run_together(
                self.spark,
                lambda: self.landing.append(logs, load_id),
                lambda: self._events.write(logs, batch_id),
                lambda: self._blocks.write(batch, batch_id),
            )
            to_recheck = self._blocks.look_up(
                batch.filter(~is_log), next_batch_id
            ).filter(is_log)
            versions = checkpoint(
                self._events.look_up(union_all([logs, to_recheck]), next_batch_id)
            )
        days = distinct_values(versions, utc_day("block_timestamp"))
        if not days:
            return

        updated = self._facts_of(
            versions, self._blocks.look_up(versions, next_batch_id).filter(~is_log)
        )
        day_filter = col("day").isin(days)
        unchanged = KeyFilter(versions).others(self.facts.read().filter(day_filter))
        self.facts.replace_partitions(
            union_all([unchanged, updated]).hint("rebalance", "day"), days
        )
        counts = [
            count_if(col("finality") == state).alias(f"{state}_count")
            for state in _FINALITY_STATES
        ]
        receivers = count_distinct("to_address").alias("unique_receivers")
        summary = fct_daily_summary(
            self.facts.read().filter(day_filter), more=[receivers, *counts]
        )
        self.daily.replace_partitions(summary, days)

    def _facts_of(self, versions: DataFrame, headers: DataFrame) -> DataFrame:
        hex_headers = headers.withColumn(
            "block_number", long_to_hex(col("block_number"))
        )
        hashes = get_canonical_hashes(hex_headers)
        joined = salted_join(versions, hashes, ["block_number"], ["event_id"], "left")
        latest = F.max(
            struct(version_rank().alias("version"), "block_hash", "finality")
        )
        return (
            drop_orphaned_transfers(joined.withColumn("finality", finality(self.head)))
            .groupBy("event_id")
            .agg(latest.alias("latest"))
            .select(
                "event_id", "latest.version.*", "latest.block_hash", "latest.finality"
            )
            .withColumn("day", utc_day("block_timestamp"))
        )
