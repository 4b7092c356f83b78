"""Shared helpers for iterative graph algorithms: pre-partitioned edges and checkpointed state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, lit

from chaintally.operators.frames import cached, explode_alternatives
from chaintally.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    replicate_for_salts,
    add_salt,
)
from chaintally.scratch import checkpoint, materialize

_EDGES_PER_PARTITION = 4_000_000
_STEPS_PER_TABLE_WRITE = 6


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with ``forward`` marking the original direction."""
    source, target = col("source"), col("target")
    directions = explode_alternatives(
        {"source": source, "target": target, "forward": lit(True)},
        {"source": target, "target": source, "forward": lit(False)},
    )
    return edges.select(directions, *edges.drop("source", "target").columns)


class Hubs:
    """High-degree nodes that cause skew, and salted joins that spread their edges across tasks.

    Hubs are detected once per graph and reused for any subset of its edges, in either direction.
    """

    def __init__(self, edges: DataFrame) -> None:
        hubs = checkpoint(find_hot_keys(add_reverse_edges(edges), ["source"]))
        self._hubs = None if hubs.isEmpty() else hubs

    def join(
        self, edges: DataFrame, state: DataFrame, endpoint: str, how: str = "inner"
    ) -> DataFrame:
        """Join state with one row per ``node`` to the edges on ``source`` or ``target``."""
        joined = self._scatter(edges, endpoint).join(
            self._replicate(state, endpoint), self._keys(endpoint), how
        )
        return joined.drop(SALT_COLUMN)

    @contextmanager
    def sending_along(
        self, edges: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins state with one row per ``node`` to its outgoing edges.

        The edges are partitioned and cached once, so each iteration shuffles only node state.
        """
        join_keys = self._keys("source")
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, edges.count() // _EDGES_PER_PARTITION)

        def send_messages(state: DataFrame) -> DataFrame:
            return cached_edges.join(
                self._replicate(state, "source").hint("shuffle_hash"), join_keys
            )

        with cached(
            self._scatter(edges, "source").repartition(num_partitions, *join_keys)
        ) as cached_edges:
            # Spark only knows a cache's partitioning once it has been materialized.
            cached_edges.count()
            yield send_messages

    def _keys(self, endpoint: str) -> list[str]:
        return [endpoint] if self._hubs is None else [endpoint, SALT_COLUMN]

    def _scatter(self, edges: DataFrame, endpoint: str) -> DataFrame:
        return (
            edges
            if self._hubs is None
            else add_salt(edges, [endpoint], self._hubs, edges.columns)
        )

    def _replicate(self, state: DataFrame, endpoint: str) -> DataFrame:
        renamed = state.withColumnRenamed("node", endpoint)
        return (
            renamed
            if self._hubs is None
            else replicate_for_salts(renamed, [endpoint], self._hubs)
        )


def save_step(state: DataFrame, step: int) -> DataFrame:
    """Materialize the state after iteration ``step`` (1-based) and truncate its lineage.

    A checkpoint keeps its plan's size estimate, which every self-join squares until computing the
    estimate itself takes minutes. Periodically writing a table, whose size is known, resets it.
    """
    if step % _STEPS_PER_TABLE_WRITE == 0:
        return materialize(state, "graph-state")
    return checkpoint(state)


def save_step_with_metric(
    state: DataFrame, step: int, metric: Column
) -> tuple[DataFrame, Any]:
    """Run :func:`save_step` and compute an aggregate metric of the state in the same pass."""
    observation = Observation()
    saved = save_step(state.observe(observation, metric.alias("measure")), step)
    return saved, observation.get["measure"]
