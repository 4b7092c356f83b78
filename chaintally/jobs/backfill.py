"""Backfill jobs that load history directly into the landing table, bypassing the topic.

Backfills are append-only and idempotent: a rerun loads only the ranges that are still missing.
"""

import logging
from dataclasses import dataclass, replace
from datetime import timedelta

from chaintally.jobs.journal import LoadJournal
from chaintally.jobs.loads import IndexerLoad, Load, NodeLoad
from chaintally.plans.spans import INDEXER_BACKFILL, NODE_BACKFILL, BlockSpan, Preset
from chaintally.scratch import scratch_scope
from chaintally.sources.indexer import Indexer
from chaintally.sources.node import Node
from chaintally.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)

# Blocks to backfill: an explicit span, a lookback from the chain head, or None for all blocks.
BackfillScope = BlockSpan | timedelta | None


@dataclass(frozen=True)
class BackfillReport:
    """Result of a backfill over ``span``. ``skipped`` counts failed ranges or aborted scans."""

    span: BlockSpan | None
    load_id: str
    rows_inserted: int
    skipped: int


def backfill_node(
    node: Node, warehouse: Warehouse, scope: BackfillScope = NODE_BACKFILL.lookback
) -> BackfillReport:
    """Backfill from the node, skipping failed ranges, and update rollups and marts."""
    span = _resolve_block_span(scope, NODE_BACKFILL, node)
    with scratch_scope(warehouse.spark):
        landed_ranges = LoadJournal(warehouse, NodeLoad.SOURCE).landed_ranges()
        return _store(NodeLoad.fetch(node, span, landed_ranges), span, warehouse)


def backfill_indexer(
    indexer: Indexer,
    node: Node,
    warehouse: Warehouse,
    scope: BackfillScope = INDEXER_BACKFILL.lookback,
) -> BackfillReport:
    """Backfill from the indexer and update rollups and marts. The node only supplies the head."""
    span = _resolve_block_span(scope, INDEXER_BACKFILL, node)
    with scratch_scope(warehouse.spark):
        landed_ranges = LoadJournal(warehouse, IndexerLoad.SOURCE).landed_ranges()
        return _store(IndexerLoad.fetch(indexer, span, landed_ranges), span, warehouse)


def _store(load: Load, span: BlockSpan | None, warehouse: Warehouse) -> BackfillReport:
    load_id = load.store(warehouse)
    warehouse.marts.rebuild(warehouse.landing.read())
    rows_inserted = warehouse.landing.read_load(load_id).count()
    report = BackfillReport(span, load_id, rows_inserted, load.failed_ranges().count())
    logger.info("Backfill finished: %s", report)
    return report


def _resolve_block_span(
    scope: BackfillScope, preset: Preset, node: Node
) -> BlockSpan | None:
    if not isinstance(scope, timedelta):
        return scope
    span = replace(preset, lookback=scope).span(node.head(), node.blocks_per_second)
    if span is None:
        raise ValueError("The node has no head to look back from")
    return span
