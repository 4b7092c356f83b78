"""The payment graph, with addresses mapped to 64-bit node IDs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from chaintally.chain import ZERO_ADDRESS
from chaintally.graph.iteration import Hubs
from chaintally.marts.models import filter_nonzero
from chaintally.operators.ordered import with_row_index
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint


@dataclass(frozen=True)
class Nodes:
    """Mapping from each ``address`` in a set of transfers to its ``node`` ID.

    IDs are hashes, so they can be added to edges without a join. They are a fifth the size of an
    address in every shuffle, and their random order keeps label propagation fast regardless of how
    addresses were chosen. The few addresses with hash collisions get negative IDs in ``renumbered``.
    """

    table: DataFrame
    size: int
    renumbered: DataFrame | None

    @classmethod
    def of(cls, transfers: DataFrame) -> Nodes:
        """Assign node IDs in a fixed number of passes, regardless of how many hashes collide."""
        endpoints = explode(array("from_address", "to_address")).alias("address")
        addresses = checkpoint(transfers.select(endpoints).distinct())
        table = addresses.withColumn("node", _hash_node_id("address"))
        address_count, distinct_id_count = table.agg(
            count("*"), count_distinct("node")
        ).first()
        if address_count == distinct_id_count:
            return cls(table, address_count, None)
        duplicate_ids = checkpoint(
            table.groupBy("node").count().filter(col("count") > 1)
        )
        colliding = with_row_index(
            table.join(duplicate_ids, "node", "left_semi"), ["address"], "place"
        )
        renumbered = checkpoint(
            colliding.select("address", (-1 - col("place")).alias("node"))
        )
        non_colliding = table.join(duplicate_ids, "node", "left_anti")
        return cls(
            checkpoint(renumbered.unionByName(non_colliding)), address_count, renumbered
        )

    def with_ends(self, transfers: DataFrame) -> DataFrame:
        """Add ``source`` and ``target``, the node IDs of the sender and receiver."""
        for address, endpoint in (("from_address", "source"), ("to_address", "target")):
            node_id = _hash_node_id(address)
            if self.renumbered is not None:
                id_overrides = self.renumbered.toDF(address, endpoint)
                transfers = salted_join(
                    transfers, id_overrides, [address], transfers.columns, "left"
                )
                node_id = coalesce(endpoint, node_id)
            transfers = transfers.withColumn(endpoint, node_id)
        return transfers


def _hashed(address: Column | str) -> Column:
    return xxhash64(address)


def _hash_node_id(address: Column | str) -> Column:
    return shiftrightunsigned(_hashed(address), 1)


@dataclass(frozen=True)
class PaymentGraph:
    """Graph with one edge per (source, target), holding a ``transfers`` count and ``amount_raw`` sum.

    Zero amounts, self-transfers, mints and burns are not payments and are excluded.
    """

    nodes: Nodes
    edges: DataFrame
    hubs: Hubs

    @classmethod
    def of(cls, transfers: DataFrame) -> PaymentGraph:
        """Build the graph from staged transfers."""
        sender = col("from_address")
        receiver = col("to_address")
        pairs = checkpoint(
            filter_nonzero(transfers)
            .filter(
                (sender != receiver)
                & (sender != ZERO_ADDRESS)
                & (receiver != ZERO_ADDRESS)
            )
            .groupBy(sender, receiver)
            .agg(count("*").alias("transfers"), F.sum("amount_raw").alias("amount_raw"))
        )
        nodes = Nodes.of(pairs)
        pairs_with_ids = nodes.with_ends(pairs)
        edges = checkpoint(
            pairs_with_ids.select("source", "target", "transfers", "amount_raw")
        )
        return cls(nodes, edges, Hubs(edges))
