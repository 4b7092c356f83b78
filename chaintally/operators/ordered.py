"""Running aggregates over groups too large for one task.

A window function processes each group, or the whole table if ungrouped, in a single task. This
module instead range-partitions the ordered rows into slices of similar size, regardless of group
boundaries. The window is evaluated per slice, and groups that span slices carry over the partial
aggregate from their preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chaintally.scratch import checkpoint

_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned for running aggregates. Create with :func:`partition_ordered`."""

    sliced: DataFrame
    order: tuple[Column | str, ...]
    keys: tuple[str, ...]

    def sum_before(self, **values: Column) -> OrderedRows:
        """Add the sum of each value over the group's preceding rows, or 0 for the first row."""
        return self._running(values, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))

    def max_before(self, **values: Column) -> OrderedRows:
        """Add the maximum of each value over the group's preceding rows, or null if none."""
        return self._running(values, F.max, greatest)

    def min_before(self, **values: Column) -> OrderedRows:
        """Add the minimum of each value over the group's preceding rows, or null if none."""
        return self._running(values, F.min, least)

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added aggregates, dropping the internal slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def _running(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        is_sliced = _SLICE_COLUMN in self.sliced.columns
        partition_cols = [_SLICE_COLUMN, *self.keys] if is_sliced else self.keys
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        partial_aggs = {
            name: aggregate(value).over(window) for name, value in values.items()
        }
        if not is_sliced:
            final_aggs = {name: combine(col(name), lit(None)) for name in values}
            return replace(
                self,
                sliced=self.sliced.withColumns(partial_aggs).withColumns(final_aggs),
            )

        final_aggs = {
            name: combine(col(name), col(f"carried.{name}")) for name in values
        }
        carry_df = _compute_carry_over(self.sliced, self.keys, values, aggregate)
        joined_df = self.sliced.withColumns(partial_aggs).join(
            broadcast(carry_df), partition_cols, "left"
        )
        return replace(self, sliced=joined_df.withColumns(final_aggs).drop("carried"))


def _compute_carry_over(
    sliced: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
) -> DataFrame:
    """Compute each group's aggregates over its preceding slices, as the struct ``carried``.

    Only the last group in a slice can continue into the next, so only those groups are aggregated.
    Both the group list and the result have at most one row per slice and are safe to broadcast.
    """
    last_groups_df = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(F.max(struct(_SLICE_COLUMN, *keys)).alias("last"))
        .select(
            "last.*",
            lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN)).alias("next_slice"),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("next_slice")
    carry_over = struct(
        *[aggregate(name).over(running_window).alias(name) for name in values]
    )
    return (
        sliced.join(broadcast(last_groups_df.dropna()), [_SLICE_COLUMN, *keys])
        .groupBy("next_slice", *keys)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            col("next_slice").alias(_SLICE_COLUMN), *keys, carry_over.alias("carried")
        )
    )


def partition_ordered(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    cut: bool = True,
) -> OrderedRows:
    """Range-partition ``df`` by non-null ``keys`` and an ``order`` that is unique per group.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across passes.

    Pass ``cut=False`` to skip range partitioning when every group is known to fit in one task.
    Each group is then its own slice, and input already partitioned by ``keys`` is not shuffled.
    """
    if not cut:
        return OrderedRows(df, tuple(order), tuple(keys))
    sliced = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    return OrderedRows(checkpoint(sliced), tuple(order), tuple(keys))


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 0-based row index by a unique ``order``, with one shuffle and no global window.

    Monotonically increasing IDs are consecutive within a partition, so a row's index is its offset
    from the partition's first ID plus the row count of all preceding partitions.
    """
    sliced = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE_COLUMN: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(Window.orderBy(_SLICE_COLUMN)) - col("size")
    offsets_df = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(count("*").alias("size"), F.min(name).alias("first_id"))
        .select(_SLICE_COLUMN, (preceding_count - col("first_id")).alias("shift"))
    )
    return (
        sliced.join(broadcast(offsets_df), _SLICE_COLUMN)
        .withColumn(name, col(name) + col("shift"))
        .drop(_SLICE_COLUMN, "shift")
    )
