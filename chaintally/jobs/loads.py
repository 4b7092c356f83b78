"""Build backfill loads from node responses or indexer pages."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from chaintally.decoding import pages
from chaintally.decoding.headers import (
    find_blocks_missing_timestamps,
    fill_missing_timestamps,
)
from chaintally.decoding.logs import validate_logs
from chaintally.decoding.replies import (
    select_final_attempts,
    judge_replies,
    extract_response_logs,
)
from chaintally.functions.amounts import total
from chaintally.jobs.journal import LoadJournal
from chaintally.operators.frames import union_all
from chaintally.operators.membership import broadcast_if_small
from chaintally.plans.spans import BlockSpan
from chaintally.schemas import BLOCK_RANGE, LOG_PAYLOAD
from chaintally.scratch import checkpoint, materialize
from chaintally.sources.indexer import Indexer
from chaintally.sources.node import BACKFILL_ATTEMPTS, Node
from chaintally.warehouse.layout import Warehouse

_ATTEMPT_KEYS = ["request_id", "attempt"]
_UNIT_COLUMNS = ["unit_id", *BLOCK_RANGE.names]


@dataclass(frozen=True)
class Load:
    """A batch of source responses that has been validated but not yet stored.

    ``units`` holds the final response for each request or scan, with a ``reason`` if it failed.
    ``logs`` holds the logs of successful units, each with its validation result and ``unit_id``.
    """

    SOURCE: ClassVar[str]

    units: DataFrame
    logs: DataFrame

    def served_ranges(self) -> DataFrame:
        """Return the units that were fetched in full."""
        return self.units.filter(isnull("reason")).select(*_UNIT_COLUMNS)

    def failed_ranges(self) -> DataFrame:
        """Return the failed units as failure ledger entries."""
        failed = self.units.filter(isnotnull("reason")).withColumn(
            "source", lit(self.SOURCE)
        )
        return failed.withColumnRenamed("fetched_at", "failed_at")

    def without(self, landed_ranges: DataFrame | None) -> Self:
        """Exclude previously landed units, regardless of their outcome in this load."""
        if landed_ranges is None:
            return self
        landed_ids = broadcast_if_small(
            self.units.join(landed_ranges, _UNIT_COLUMNS, "left_semi").select("unit_id")
        )
        units, logs = (
            df.join(landed_ids, "unit_id", "left_anti")
            for df in (self.units, self.logs)
        )
        return replace(self, units=units, logs=logs)

    def store(self, warehouse: Warehouse) -> str:
        """Record failures, quarantine invalid logs, write valid ones and return the load ID."""
        warehouse.failures.record(self.failed_ranges())
        return LoadJournal(warehouse, self.SOURCE).land(self.served_ranges(), self.logs)


class NodeLoad(Load):
    """A load with one unit per request, using its first successful attempt or else its last."""

    SOURCE = "node"

    @classmethod
    def fetch(
        cls, node: Node, span: BlockSpan | None, landed_ranges: DataFrame | None = None
    ) -> NodeLoad:
        """Fetch ``span`` (all blocks if None), excluding ``landed_ranges``."""
        return cls.of(node.replies(span, landed_ranges), node).without(landed_ranges)

    @classmethod
    def of(cls, responses: DataFrame, node: Node) -> NodeLoad:
        """Build a load from node responses, filling missing timestamps from block headers.

        Ranges are atomic: if a header needed by any log is unavailable, the whole range fails
        with ``missing_header``.
        """
        responses = responses.filter(col("attempt") <= BACKFILL_ATTEMPTS)
        exploded = extract_response_logs(
            judge_replies(responses), keep_empty=True
        ).drop("block_hash", "address")
        exploded = materialize(exploded, "node-logs")
        item_number = col("item_number")
        is_success = col("outcome") == "ok"
        attempts = exploded.filter(item_number <= 1).drop(
            "item_number", *LOG_PAYLOAD.names
        )
        logs = exploded.filter(item_number >= 1).select(
            *_ATTEMPT_KEYS, *LOG_PAYLOAD.names, "fetched_at"
        )

        enriched_logs = fill_missing_timestamps(
            logs, node.headers(find_blocks_missing_timestamps(logs))
        )
        successful_attempts = collect_set(when(is_success, col("attempt")))
        final_attempts = select_final_attempts(
            attempts, good_attempts=successful_attempts
        )
        requests = checkpoint(_with_failure_reason(final_attempts, enriched_logs))
        # Unused successful attempts are rare, so anti-joining on them keeps the right side small.
        selected_logs = enriched_logs.join(
            broadcast_if_small(_find_unused_attempts(requests)),
            _ATTEMPT_KEYS,
            "left_anti",
        )
        renames = {"request_id": "unit_id", "attempt": "reply_number"}
        units = requests.drop("good_attempts").withColumnsRenamed(renames)
        return cls(units, validate_logs(selected_logs.withColumnsRenamed(renames)))

    def summary(self) -> DataFrame:
        """Return one row of load metrics: requests, blocks, skipped ranges and log counts."""
        blocks = (col("end_block") - col("start_block") + 1).alias("blocks")
        is_request = isnotnull("blocks")
        is_failed = isnotnull("reason")
        return union_all(
            [self.units.select("reason", blocks), self.logs.select("reason")]
        ).agg(
            count_if(is_request).alias("requests"),
            total("blocks").alias("blocks_requested"),
            count_if(is_request & is_failed).alias("ranges_skipped"),
            count_if(~is_request).alias("logs_fetched"),
            count_if(~is_request & ~is_failed).alias("rows_inserted"),
            count_if(~is_request & is_failed).alias("logs_rejected"),
        )


def _with_failure_reason(requests: DataFrame, enriched_logs: DataFrame) -> DataFrame:
    unresolved = enriched_logs.filter(col("time_source") == "unresolved")
    outcome = col("outcome")
    reason = when(outcome != "ok", outcome).when(col("count") > 0, "missing_header")
    joined = requests.join(
        unresolved.groupBy(*_ATTEMPT_KEYS).count(), _ATTEMPT_KEYS, "left"
    )
    return joined.withColumn("reason", reason).drop("count")


def _find_unused_attempts(requests: DataFrame) -> DataFrame:
    """Return successful attempts that were not selected as final or belong to a failed request."""
    return (
        requests.withColumn("good_attempt", explode("good_attempts"))
        .filter((col("good_attempt") != col("attempt")) | isnotnull("reason"))
        .select("request_id", col("good_attempt").alias("attempt"))
    )


class IndexerLoad(Load):
    """A load with one unit per scan, whose outcome is determined by its terminal page."""

    SOURCE = "indexer"

    @classmethod
    def fetch(
        cls,
        indexer: Indexer,
        span: BlockSpan | None,
        landed_ranges: DataFrame | None = None,
    ) -> IndexerLoad:
        """Fetch ``span`` (all blocks if None), excluding ``landed_ranges``."""
        return cls.of(indexer.pages(span, landed_ranges)).without(landed_ranges)

    @classmethod
    def of(cls, responses: DataFrame) -> IndexerLoad:
        """Build a load from indexer pages.

        An indexer always has event timestamps, so an event without one is rejected as malformed.
        """
        validated_pages = materialize(pages.judge_pages(responses), "indexer-pages")
        endings = checkpoint(pages.find_scan_endings(validated_pages))
        scans = checkpoint(pages.with_end_page_details(endings, validated_pages))
        reachable_pages = pages.filter_reachable_pages(
            validated_pages, endings.filter(col("ending") != pages.ABORTED)
        )
        logs = validate_logs(
            pages.extract_page_logs(reachable_pages), require_time=True
        )
        renames = {"scan_id": "unit_id", "end_page": "reply_number"}
        return cls(scans.withColumnsRenamed(renames), logs.withColumnsRenamed(renames))
