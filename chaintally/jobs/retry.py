"""Retry failed ranges across any number of runs, loading each block exactly once.

The ranges may come from a retry plan, a resume plan or the failure ledger. Request size and the
indexer's start date are configured on the source.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from chaintally.functions.amounts import total
from chaintally.jobs.journal import LoadJournal
from chaintally.jobs.loads import IndexerLoad, Load, NodeLoad
from chaintally.operators.frames import empty_frame, union_all
from chaintally.operators.membership import KeyFilter, broadcast_if_small
from chaintally.operators.ranges import (
    assign_range_owners,
    join_blocks_to_ranges,
    subtract_ranges,
)
from chaintally.schemas import BLOCK_RANGE
from chaintally.scratch import materialize, scratch_scope
from chaintally.sources.indexer import Indexer
from chaintally.sources.node import Node
from chaintally.warehouse.layout import Warehouse


def retry_from_node(
    node: Node,
    warehouse: Warehouse,
    target_ranges: DataFrame,
    rebuild_marts: bool = True,
) -> None:
    """Load the blocks in ``target_ranges`` that are still missing, using the node."""

    def fetch(ranges: DataFrame) -> Load:
        return NodeLoad.of(node.replies_for(ranges), node)

    _retry_open_ranges(
        LoadJournal(warehouse, NodeLoad.SOURCE), fetch, target_ranges, rebuild_marts
    )


def retry_from_indexer(
    indexer: Indexer,
    warehouse: Warehouse,
    target_ranges: DataFrame,
    rebuild_marts: bool = True,
) -> None:
    """Load the blocks in ``target_ranges`` that are still missing, using the indexer."""

    def fetch(ranges: DataFrame) -> Load:
        return IndexerLoad.of(indexer.pages_for(ranges))

    _retry_open_ranges(
        LoadJournal(warehouse, IndexerLoad.SOURCE), fetch, target_ranges, rebuild_marts
    )


def _retry_open_ranges(
    journal: LoadJournal,
    fetch: Callable[[DataFrame], Load],
    target_ranges: DataFrame,
    rebuild_marts: bool,
) -> None:
    """Fetch missing blocks, loading each only from the first successful unit that covers it."""
    warehouse = journal.warehouse
    with scratch_scope(warehouse.spark):
        landed_ranges = journal.landed_ranges() or empty_frame(
            warehouse.spark, BLOCK_RANGE
        )
        open_ranges = materialize(
            subtract_ranges(target_ranges, landed_ranges), "open-ranges"
        )
        load = fetch(open_ranges)
        closed_ranges = assign_range_owners(
            open_ranges, load.served_ranges(), "unit_id"
        )
        closed_ranges = materialize(closed_ranges, "closed-ranges")

        range_owners = closed_ranges.withColumnRenamed("unit_id", "owner")
        valid_logs = join_blocks_to_ranges(
            load.logs, range_owners, col("decoded_block")
        )
        valid_logs = valid_logs.filter(
            isnull("reason") & (col("unit_id") == col("owner"))
        )
        owner_ids = broadcast_if_small(closed_ranges.select("unit_id"))
        invalid_logs = load.logs.filter(isnotnull("reason")).join(
            owner_ids, "unit_id", "left_semi"
        )
        warehouse.failures.record(load.failed_ranges())
        journal.land(
            closed_ranges,
            invalid_logs.unionByName(valid_logs.select(*invalid_logs.columns)),
        )
        warehouse.open_ranges(journal.source).replace(
            subtract_ranges(open_ranges, closed_ranges)
        )
    if rebuild_marts:
        warehouse.marts.rebuild(warehouse.landing.read())


def summarize_retry_progress(
    plan: DataFrame, warehouse: Warehouse, source: str
) -> DataFrame:
    """Return closed and open block counts and the source's load totals for each planned range.

    The ranges must not overlap. ``new_events`` counts events not present in any other feed.
    """
    ranges = plan.select(*BLOCK_RANGE.names)
    landed = warehouse.landing.read()
    block_count = col("end_block") - col("start_block") + 1
    source_rows = landed.filter(col("feed") == source)
    other_feed_rows = KeyFilter(source_rows).matching(
        landed.filter(col("feed") != source)
    )
    known_events = other_feed_rows.select(
        "event_id", lit(True).alias("is_known")
    ).distinct()
    rows = source_rows.select("event_id", "block_number", "amount_raw").join(
        known_events, "event_id", "left"
    )
    gaps = warehouse.open_ranges(source).read()
    gaps = gaps.select(
        col("start_block").alias("block_number"), block_count.alias("blocks")
    )
    rows_with_ranges = join_blocks_to_ranges(
        union_all([rows, gaps]), ranges, col("block_number")
    )
    return (
        union_all([rows_with_ranges, ranges])
        .groupBy(*BLOCK_RANGE.names)
        .agg(
            (block_count - total("blocks")).alias("closed_blocks"),
            total("blocks").alias("open_blocks"),
            count("event_id").alias("rows_landed"),
            total("amount_raw").alias("volume_raw"),
            count_distinct(when(isnull("is_known"), col("event_id"))).alias(
                "new_events"
            ),
        )
    )
