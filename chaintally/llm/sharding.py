"""Weighted rendezvous hashing of records into shards.

Each key is assigned to its highest-scoring shard. A score depends only on the key, the shard id and
the shard weight. Adding or reweighting a shard therefore only moves records into or out of that
shard, and only as many as the change in its relative weight requires.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard id for a key, distributing keys in proportion to the shard weights.

    Keys are hashed as strings, and null is a valid key. A zero weight drains a shard without
    renumbering the others.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = _hash_to_uniform(xxhash64(key.cast("string"), shard))
        return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def _quoted_columns(names: Sequence[str]) -> list[Column]:
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def _hash_as_text(names: Sequence[str]) -> Column:
    return xxhash64(*[column.cast("string") for column in _quoted_columns(names)])


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    mix_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Slots are ordered by a hash of the ``mix_by`` columns (all columns by default), which gives a
    deterministic pseudorandom order. Each shard is split into hash ranges (stripes) and each task
    numbers one stripe, which avoids skew from large shards or hot keys. ``df`` is shuffled once,
    after a pass that counts rows per stripe using only ``key`` and ``mix_by``. Prefer a unique id
    for ``mix_by``; any remaining ties are broken by a hash of all columns.

    Null, empty and long values pass through unchanged. Rows with the same key (including null) go
    to the same shard, and duplicate rows get adjacent slots. Empty input returns no rows. Existing
    ``shard`` and ``slot`` columns are replaced, and all other columns are preserved.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes_per_shard = math.ceil(num_partitions / max(len(weights), 1))
    data_columns = df.drop("shard", "slot").columns
    stripe_id = col("shard") * stripes_per_shard + floor(
        col("place") * stripes_per_shard
    ).cast("int")
    striped_df = df.select(
        struct(*_quoted_columns(data_columns)).alias("row"),
        shard_for_key(col(key), weights).alias("shard"),
        _hash_to_uniform(_hash_as_text(mix_by or data_columns)).alias("place"),
        _hash_as_text(data_columns).alias("tie_break"),
    ).withColumn("stripe", stripe_id)

    # One row per stripe, so the size is bounded by the number of shuffle partitions plus shards.
    cumulative_window = Window.partitionBy("shard").orderBy("stripe")
    preceding_count = F.sum("count").over(cumulative_window) - col("count")
    stripe_offsets = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .select("stripe", preceding_count.alias("first_slot"))
    )
    rank = (
        row_number().over(Window.partitionBy("stripe").orderBy("place", "tie_break"))
        - 1
    )
    return (
        striped_df.repartitionById(len(weights) * stripes_per_shard, "stripe")
        .withColumn("rank", rank)
        .join(broadcast(stripe_offsets), "stripe")
        .select("row.*", "shard", (col("first_slot") + col("rank")).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new ``path`` as Parquet, partitioned by shard, and read them back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return stored_df.to(sharded_df.schema.toNullable())
