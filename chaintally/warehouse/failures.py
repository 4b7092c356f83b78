"""Ledger of backfill failures, with the provider's original error messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from chaintally.schemas import BLOCK_RANGE, INT, LONG, STRING, TIMESTAMP, schema
from chaintally.warehouse.tables import LOAD_ID_COLUMN, LoadTable

# unit_id identifies a node request or an indexer scan; reply_number is the attempt or page number.
FAILURE = schema(
    schema(source=STRING, unit_id=LONG, reply_number=INT),
    BLOCK_RANGE,
    failed_at=TIMESTAMP,
    http_status=INT,
    reason=STRING,
    detail=STRING,
)
UNIT = schema(schema(source=STRING, unit_id=LONG), BLOCK_RANGE)


class FailureLedger:
    """Records failed block ranges and aborted scans. Entries remain even if a later run succeeds."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = LoadTable(spark, path, FAILURE)

    def record(self, failures: DataFrame) -> None:
        """Append the failures that are not in the ledger yet."""
        self._table.append(
            failures.select(*FAILURE.names).subtract(self.read()), uuid.uuid4().hex
        )

    def read(self) -> DataFrame:
        """Return all recorded failures."""
        return self._table.read().drop(LOAD_ID_COLUMN)
