"""Live and recorded clients for an indexer's paginated contract events API."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.recovery import find_missing_ranges
from chaintally.plans.spans import INDEXER_BACKFILL, BlockSpan, split_spans
from chaintally.schemas import INDEXER_PAGE
from chaintally.sources.http import Endpoint
from chaintally.sources.node import filter_overlapping_span, filter_overlapping_ranges
from chaintally.sources.tables import read_table

PAGE_SIZE = 1000


class Indexer(Protocol):
    """A source of indexer pages."""

    def pages(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Return the pages for ``span`` (all blocks if None), including failures.

        Implementations may skip the ranges in ``landed``.
        """

    def pages_for(self, ranges: DataFrame) -> DataFrame:
        """Return the pages of the scans that cover the given block ranges."""


@dataclass(frozen=True)
class RecordedIndexer:
    """An indexer that replays recorded pages from a data directory."""

    spark: SparkSession
    data_dir: str

    def pages(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Return the recorded pages of scans that overlap ``span``."""
        return filter_overlapping_span(
            read_table(self.spark, self.data_dir, "indexer_pages"), span
        )

    def pages_for(self, ranges: DataFrame) -> DataFrame:
        """Return the recorded pages of scans that overlap any of ``ranges``."""
        return filter_overlapping_ranges(self.pages(None), ranges)


def basic_auth(api_key: str) -> dict[str, str]:
    """Build a Basic auth header with the API key as the username and an empty password."""
    return {
        "Authorization": "Basic " + base64.b64encode(f"{api_key}:".encode()).decode()
    }


def _has_more_pages(body: Any) -> bool:
    """Return whether to request another page. The stop reason is classified later in Spark."""
    if not isinstance(body, dict) or body.get("error"):
        return False
    match body.get("data", body):
        case {"pagination": {"has_more": False}}:
            return False
        case {"items": [_, *_]}:
            return True
    return False


def _request_pages(endpoint: Endpoint, options: dict, blocks: dict) -> Iterator[dict]:
    params = {
        "starting-block": blocks["start_block"],
        "ending-block": blocks["end_block"],
        **options,
    }
    for page in count():
        reply = endpoint.call(parameters={**params, "page-number": page})
        yield {
            "scan_id": blocks["start_block"],
            "page_number": page,
            **blocks,
            **reply._asdict(),
        }
        if not _has_more_pages(reply.document()):
            return


@dataclass(frozen=True)
class RestIndexer:
    """An indexer backed by a REST endpoint whose URL identifies the contract.

    Pages within a scan are fetched sequentially, so reduce ``scan_size`` to increase parallelism.
    """

    spark: SparkSession
    endpoint: Endpoint
    scan_size: int = INDEXER_BACKFILL.range_size
    page_size: int = PAGE_SIZE
    since: date | None = None

    def pages(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Fetch pages for the blocks in ``span`` that are not covered by ``landed``."""
        if span is None:
            raise ValueError("A live indexer needs a block span")
        return self.pages_for(find_missing_ranges(self.spark, span, landed))

    def pages_for(self, ranges: DataFrame) -> DataFrame:
        """Split the ranges into scans and paginate through each within a Spark task."""
        options = {"page-size": self.page_size} | (
            {"from": self.since} if self.since else {}
        )
        fetch_fn = partial(_request_pages, self.endpoint, options)
        return self.endpoint.fetch(
            split_spans(ranges, self.scan_size), fetch_fn, INDEXER_PAGE
        )
