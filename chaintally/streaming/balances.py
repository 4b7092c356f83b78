"""Incremental address balances that are corrected when a newer version replaces a transfer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from chaintally.analytics.addresses import to_ledger_entries
from chaintally.functions.amounts import negate_exact, total, sum_tokens
from chaintally.marts.models import lowercase_addresses, filter_nonzero
from chaintally.operators.frames import cached, union_all
from chaintally.operators.versions import latest_versions
from chaintally.schemas import (
    LONG,
    STRING,
    TOKEN_AMOUNT,
    TRANSFER,
    TRANSFER_COLUMNS,
    schema,
)
from chaintally.scratch import checkpoint
from chaintally.streaming.job import StreamJob
from chaintally.streaming.state import BatchTable

_BALANCE_METRICS = schema(
    sent_count=LONG, received_count=LONG, balance_tokens=TOKEN_AMOUNT
)
_BALANCE = schema(schema(address=STRING, updated_in=LONG), _BALANCE_METRICS)


class AddressBalances(StreamJob):
    """Maintains transfer counts and net balance per address from each transfer's latest version.

    A journal stores the applied version of each event ID. Each batch applies the latest version of
    its events and retracts the previous one, looking up only its own event IDs and addresses.
    """

    INPUT_COLUMNS = TRANSFER_COLUMNS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._journal = BatchTable(
            spark, f"{path}/journal", TRANSFER, latest_versions, key="event_id"
        )
        self._balances = BatchTable(
            spark, f"{path}/balances", _BALANCE, _get_latest_balances, key="address"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert balances for the affected addresses, based on the state before this batch."""
        previous = checkpoint(self._journal.look_up(batch, before=batch_id))
        with cached(latest_versions(union_all([batch, previous]))) as latest:
            deltas = checkpoint(_compute_balance_deltas(latest, undone=previous))
            updated = (
                union_all([self._balances.look_up(deltas, before=batch_id), deltas])
                .groupBy("address")
                .agg(*[F.sum(name).alias(name) for name in _BALANCE_METRICS.names])
                .withColumn("updated_in", lit(batch_id).cast("long"))
            )
            self._balances.write(updated, batch_id)
            self._journal.write(latest, batch_id)

    def read(self) -> DataFrame:
        """Return balances for addresses with at least one counted transfer."""
        balances = self._balances.read().drop("updated_in")
        return balances.filter(col("sent_count") + col("received_count") > 0)


def _compute_balance_deltas(applied: DataFrame, undone: DataFrame) -> DataFrame:
    """Compute per-address deltas from adding ``applied`` and retracting ``undone`` transfers."""
    is_sent = col("sent")
    sign = col("sign")
    amount = col("amount_raw")
    signed = union_all(
        [applied.withColumn("sign", lit(1)), undone.withColumn("sign", lit(-1))]
    )
    balance_delta = when(is_sent == (sign < 0), amount).otherwise(negate_exact(amount))
    return (
        to_ledger_entries(lowercase_addresses(filter_nonzero(signed)), sign)
        .groupBy("address")
        .agg(
            total(when(is_sent, sign)).alias("sent_count"),
            total(when(~is_sent, sign)).alias("received_count"),
            sum_tokens(balance_delta).alias("balance_tokens"),
        )
    )


def _get_latest_balances(balances: DataFrame) -> DataFrame:
    latest = F.max(struct("updated_in", *_BALANCE_METRICS.names))
    return (
        balances.groupBy("address")
        .agg(latest.alias("newest"))
        .select("address", "newest.*")
    )
