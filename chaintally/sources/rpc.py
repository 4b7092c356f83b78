"""JSON-RPC client that queries a live node from Spark tasks.

Tasks only send requests and record the raw responses, which are then parsed by the same Spark code
as recorded responses.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, from_json, inline, sort_array
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from chaintally.chain import BLOCKS_PER_SECOND, DEFAULT_CONTRACT, TRANSFER_SIGNATURE
from chaintally.decoding.headers import with_request_batches
from chaintally.decoding.replies import (
    select_final_attempts,
    judge_replies,
    extract_response_logs,
)
from chaintally.operators.frames import literal_frame
from chaintally.plans.recovery import find_missing_ranges
from chaintally.plans.spans import (
    LIVE_RANGE_SIZE,
    NODE_BACKFILL,
    BlockSpan,
    split_spans,
)
from chaintally.schemas import BLOCK_RANGE, CHAIN_HEAD, HTTP_REPLY, LOG, NODE_REPLY
from chaintally.sources.http import Endpoint
from chaintally.sources.node import BACKFILL_ATTEMPTS, SCAN_ATTEMPTS

logger = logging.getLogger(__name__)

_HEADER_REPLIES_SCHEMA = (
    "array<struct<result:struct<number:string, timestamp:string, hash:string>>>"
)


class NodeError(RuntimeError):
    """Raised when a required request to the node fails."""


def _build_request(method: str, *params: Any, request_id: int = 1) -> dict:
    return {
        "jsonrpc": "2.0",
        "id": request_id,
        "method": method,
        "params": list(params),
    }


def _has_result(kind: type, document: Any) -> bool:
    match document:
        case {"error": _}:
            return False
        case {"result": result}:
            return isinstance(result, kind)
    return False


def _has_all_headers(document: Any) -> bool:
    return isinstance(document, list) and all(
        _has_result(dict, item) for item in document
    )


def _request_head(endpoint: Endpoint) -> int:
    is_valid = partial(_has_result, str)
    response = endpoint.attempts(
        _build_request("eth_blockNumber"), is_valid, SCAN_ATTEMPTS
    )[-1]
    if not is_valid(response.document()):
        raise NodeError(
            f"The node did not report its head (HTTP status {response.http_status})"
        )
    return int(response.document()["result"], 16)


class _HeadReader(SimpleDataSourceStreamReader):
    """Polls the chain head on every trigger and emits a row when it has advanced.

    The offset stores the poll result, so a batch replayed after a crash sees the same head.
    """

    def __init__(self, endpoint: Endpoint) -> None:
        self.endpoint = endpoint

    def initialOffset(self) -> dict:
        return {"head": -1}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        try:
            head = _request_head(self.endpoint)
        except NodeError as exc:
            logger.warning("%s; the next poll will catch up", exc)
            return iter([]), start
        if head <= start["head"]:
            return iter([]), start
        end = {"head": head, "polled_at": datetime.now(UTC).isoformat()}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        if end["head"] <= start["head"]:
            return iter([])
        return iter(
            [(datetime.fromisoformat(end["polled_at"]), hex(end["head"]), None)]
        )


def _request_logs(
    endpoint: Endpoint, contract: str, limit: int, blocks: dict
) -> Iterator[dict]:
    log_filter = {
        "address": contract,
        "topics": [TRANSFER_SIGNATURE],
        "fromBlock": hex(blocks["start_block"]),
        "toBlock": hex(blocks["end_block"]),
    }
    is_valid = partial(_has_result, list)
    responses = endpoint.attempts(
        _build_request("eth_getLogs", log_filter), is_valid, limit
    )
    for attempt, response in enumerate(responses, start=1):
        yield {
            "request_id": blocks["start_block"],
            "attempt": attempt,
            **blocks,
            **response._asdict(),
        }


def _request_headers(endpoint: Endpoint, batch: dict) -> Iterator[dict]:
    payload = [
        _build_request("eth_getBlockByNumber", hex(block), False, request_id=index)
        for index, block in enumerate(batch["blocks"])
    ]
    for response in endpoint.attempts(payload, _has_all_headers, BACKFILL_ATTEMPTS):
        yield response._asdict()


@dataclass(frozen=True)
class RpcNode:
    """JSON-RPC node client. Logs are filtered server-side by contract and event signature."""

    spark: SparkSession
    endpoint: Endpoint
    contract: str = DEFAULT_CONTRACT
    blocks_per_second: float = BLOCKS_PER_SECOND
    backfill_range_size: int = NODE_BACKFILL.range_size

    def head(self) -> int:
        """Return the latest block number, or raise :class:`NodeError` if the request fails."""
        return _request_head(self.endpoint)

    def polls(self) -> DataFrame:
        """Poll the chain head once and return the result as a single row."""
        return literal_frame(
            self.spark, CHAIN_HEAD, [(datetime.now(UTC), hex(self.head()), None)]
        )

    def poll_stream(self) -> DataFrame:
        """Return a stream with one poll result per trigger in which the chain head has advanced."""
        reader = _HeadReader(self.endpoint)

        # Pass the endpoint in a closure, because source options are plain text that Spark may log.
        class NodeHeads(DataSource):
            def simpleStreamReader(
                self, schema: StructType
            ) -> SimpleDataSourceStreamReader:
                return reader

        self.spark.dataSource.register(NodeHeads)
        return self.spark.readStream.format(NodeHeads.name()).schema(CHAIN_HEAD).load()

    def scan(self, span: BlockSpan, range_size: int = LIVE_RANGE_SIZE) -> DataFrame:
        """Fetch the logs for a span. Raise :class:`NodeError` if a range fails four times."""
        return self._scan_ranges(span.ranges(self.spark, range_size))

    def scan_spans(
        self, spans: DataFrame, range_size: int = LIVE_RANGE_SIZE
    ) -> DataFrame:
        """Fetch the logs for non-overlapping spans, in the same way as :meth:`scan`."""
        return self._scan_ranges(split_spans(spans, range_size)).select(*LOG.names)

    def replies(
        self, span: BlockSpan | None, landed: DataFrame | None = None
    ) -> DataFrame:
        """Request the blocks in a span that are missing from ``landed``."""
        return self.replies_for(
            find_missing_ranges(self.spark, span or BlockSpan(0, self.head()), landed)
        )

    def replies_for(self, ranges: DataFrame) -> DataFrame:
        """Request ranges in backfill-sized chunks, up to three times each; return all responses."""
        return self._request_ranges(
            split_spans(ranges, self.backfill_range_size), BACKFILL_ATTEMPTS
        )

    def headers(self, blocks: DataFrame) -> DataFrame:
        """Fetch headers for distinct blocks, 100 per request. Unavailable headers are omitted."""
        batches = (
            with_request_batches(blocks.select("block_number"))
            .groupBy("batch_number")
            .agg(sort_array(collect_list("block_number")).alias("blocks"))
        )
        responses = self.endpoint.fetch(
            batches, partial(_request_headers, self.endpoint), HTTP_REPLY
        )
        return (
            responses.filter(col("http_status") < 400)
            .select(
                inline(from_json("body", _HEADER_REPLIES_SCHEMA)["result"]),
                "fetched_at",
            )
            .toDF("block_number", "block_timestamp", "block_hash", "fetched_at")
        )

    def _request_ranges(self, ranges: DataFrame, limit: int) -> DataFrame:
        request_fn = partial(_request_logs, self.endpoint, self.contract, limit)
        return self.endpoint.fetch(ranges, request_fn, NODE_REPLY)

    def _scan_ranges(self, ranges: DataFrame) -> DataFrame:
        classified = judge_replies(self._request_ranges(ranges, SCAN_ATTEMPTS))
        failed = (
            select_final_attempts(classified.drop("items"))
            .filter(col("outcome") != "ok")
            .first()
        )
        if failed:
            raise NodeError(
                f"Blocks {failed.start_block}-{failed.end_block} ended in {failed.outcome} "
                f"at attempt {failed.attempt} (HTTP status {failed.http_status}: {failed.detail})"
            )
        return extract_response_logs(classified).select(*BLOCK_RANGE.names, *LOG.names)
