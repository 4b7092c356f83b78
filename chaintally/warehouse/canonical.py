"""Tables that keep only the latest version of each transfer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    count,
    explode,
    isnotnull,
    when,
)

from chaintally.functions.amounts import to_tokens
from chaintally.functions.times import utc_month
from chaintally.operators.frames import distinct_values, union_all
from chaintally.operators.membership import KeyFilter
from chaintally.operators.versions import latest_versions, version_rank
from chaintally.schemas import LONG, TOKEN_AMOUNT, TRANSFER, TRANSFER_COLUMNS, schema
from chaintally.scratch import checkpoint
from chaintally.warehouse.landing import SORT_KEY
from chaintally.warehouse.tables import MONTH_COLUMN, Table

CANONICAL = schema(TRANSFER, amount_tokens=TOKEN_AMOUNT)
COMPACTED = schema(CANONICAL, versions=LONG)


def _with_token_amount(transfers: DataFrame) -> DataFrame:
    return transfers.withColumn("amount_tokens", to_tokens("amount_raw"))


class CanonicalTable(Table):
    """One row per event id, partitioned by event month and maintained by upserts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, CANONICAL, month_of="block_timestamp", sort_by=SORT_KEY
        )

    def merge(self, source: DataFrame) -> list[int]:
        """Upsert a load, keeping the latest version per event id; return the rewritten months.

        A scan of the stored ids finds the month partitions with matching rows, and only those are
        read in full. Only partitions that gain or lose a row are rewritten, so a replayed load
        writes nothing.
        """
        target = self.read()
        key_filter = KeyFilter(source, also_in=target)
        candidates = self.read_months(
            distinct_values(key_filter.matching(target), MONTH_COLUMN)
        )
        latest = checkpoint(_resolve_upserts(source, key_filter.matching(candidates)))
        month = utc_month("block_timestamp")
        old_and_new_months = explode(array_append("stored_months", month))
        affected_months = distinct_values(latest.filter("changed"), old_and_new_months)
        if affected_months:
            unmatched = key_filter.others(self.read_months(affected_months))
            upserts = _with_token_amount(latest.filter(month.isin(affected_months)))
            self.replace_partitions(
                union_all([unmatched, upserts]), scope=affected_months
            )
        return affected_months


def _resolve_upserts(source: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each id's latest version, its current month partitions and a ``changed`` flag.

    An id is in two partitions only after an interrupted merge; its stale row also counts as a change.
    """
    min_stored_rank = F.min(when(isnotnull(MONTH_COLUMN), version_rank()))
    return latest_versions(
        union_all([source.select(*TRANSFER_COLUMNS), matched]),
        stored_months=array_compact(array(F.min(MONTH_COLUMN), F.max(MONTH_COLUMN))),
        changed=~F.max(version_rank()).eqNullSafe(min_stored_rank),
    )


def compact(landed: DataFrame, root: str) -> Table:
    """Write the latest row per sender, event time and id, with its number of ``versions``.

    The files cover disjoint ranges of that key, so a lookup by sender reads only a few files.
    """
    spark = landed.sparkSession
    path = f"{root}/compacted_transfers"
    table = Table(spark, path, COMPACTED, month_of="block_timestamp", sort_by=SORT_KEY)
    latest = latest_versions(landed, SORT_KEY, versions=count("*"))
    table.replace(
        _with_token_amount(
            latest.repartitionByRange(utc_month("block_timestamp"), *SORT_KEY)
        )
    )
    return table
