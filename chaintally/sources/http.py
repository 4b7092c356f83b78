"""HTTP client for calling remote APIs from Spark tasks with concurrency and rate limits."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.scratch import checkpoint, scratch_path

# Takes a request and a timeout; returns (status, body), or (None, None) if there is no response.
Transport = Callable[[urllib.request.Request, float], tuple[int | None, str | None]]

_REPLIES_PER_BATCH = 32


class Reply(NamedTuple):
    """The response to a single HTTP request."""

    http_status: int | None
    body: str | None
    fetched_at: datetime

    def document(self) -> Any:
        """Return the parsed body, or None if the request failed or the body is not valid JSON."""
        if self.http_status is None or self.http_status >= 400:
            return None
        try:
            return json.loads(self.body or "")
        except ValueError:
            return None


def send(
    request: urllib.request.Request, timeout: float
) -> tuple[int | None, str | None]:
    """Send a request over the network. This is the default transport."""
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """A remote API endpoint with cluster-wide concurrency and rate limits."""

    # The URL and headers may contain API keys, so both are excluded from repr.
    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    concurrency: int = 5
    requests_per_second: float = 10
    timeout_seconds: float = 60
    first_backoff_seconds: float = 1
    units_per_task: int = 1000
    transport: Transport = send

    def call(
        self, payload: Any = None, parameters: Mapping[str, Any] | None = None
    ) -> Reply:
        """POST ``payload`` as JSON, or GET if it is None, throttled to the per-task rate limit."""
        url = self.url
        if parameters:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(parameters)
        data = None if payload is None else json.dumps(payload).encode()
        headers = {"Content-Type": "application/json", **self.headers}

        next_request_at = time.monotonic() + self.concurrency / self.requests_per_second
        response = self.transport(
            urllib.request.Request(url, data, headers), self.timeout_seconds
        )
        reply = Reply(*response, fetched_at=datetime.now(UTC))
        time.sleep(max(next_request_at - time.monotonic(), 0))
        return reply

    def attempts(
        self, payload: Any, is_good: Callable[[Any], bool], limit: int
    ) -> list[Reply]:
        """Call up to ``limit`` times with exponential backoff until a body passes ``is_good``."""
        replies = [self.call(payload)]
        while len(replies) < limit and not is_good(replies[-1].document()):
            time.sleep(self.first_backoff_seconds * 2 ** (len(replies) - 1))
            replies.append(self.call(payload))
        return replies

    def fetch(
        self,
        df: DataFrame,
        fetch_fn: Callable[[dict], Iterable[dict]],
        output_schema: StructType,
    ) -> DataFrame:
        """Apply ``fetch_fn`` to each row of ``df`` in ``concurrency`` tasks and store the output.

        The output is written once and read back; otherwise every action would call the API again
        and might get different responses. Large inputs are split into shards, each written before
        the next starts, so losing an executor costs minutes of requests rather than hours.
        """
        spark = df.sparkSession
        arrow_schema = to_arrow_schema(output_schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for item in batch.to_pylist()
                for row in fetch_fn(item)
            )
            for chunk in batched(rows, _REPLIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

        df = checkpoint(df)
        path = scratch_path(spark, "fetched")
        num_shards = df.count() // (self.concurrency * self.units_per_task) + 1
        for shard_id in range(num_shards):
            shard = df.where(pmod(xxhash64("*"), lit(num_shards)) == shard_id)
            fetched = shard.repartition(self.concurrency).mapInArrow(
                fetch_partition, output_schema
            )
            fetched.write.mode("append").parquet(path)
        return spark.read.schema(output_schema).parquet(path)
