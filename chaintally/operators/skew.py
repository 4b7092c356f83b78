"""Hot key detection and salted joins for skewed join keys, such as exchange addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chaintally.scratch import checkpoint

SALT_COLUMN = "_shard"

# Any key outside the top MAX_HOT_KEYS accounts for at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SHARD = 10_000
MAX_SALT_BUCKETS = 10_000


def may_have_hot_keys(row_count: int) -> bool:
    """Return whether a table is large enough to contain hot keys."""
    return row_count > ROWS_PER_SHARD


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys too frequent for one task (``hot_key``) with salt bucket counts (``shards``).

    The result is capped at ``MAX_HOT_KEYS`` rows, so it is always safe to broadcast.
    """
    num_buckets = least(ceil(col("count") / ROWS_PER_SHARD), lit(MAX_SALT_BUCKETS))
    return (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > ROWS_PER_SHARD)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(struct(*keys).alias("hot_key"), num_buckets.alias("shards"))
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], above: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows whose key count exceeds ``above`` from the rest, without shuffling the rows.

    Only key hashes are counted, and at most ``MAX_HOT_KEYS`` are broadcast. A hash collision can
    misclassify a rare key as hot, but a key never appears in both outputs.
    """
    key_hash = xxhash64(*keys)
    frequent_df = (
        df.groupBy(key_hash.alias("hot_hash")).count().filter(col("count") > above)
    )
    hot_hashes_df = broadcast(
        checkpoint(frequent_df.orderBy(desc("count")).limit(MAX_HOT_KEYS))
    )
    is_hot = key_hash == col("hot_hash")
    return df.join(hot_hashes_df, is_hot, "left_semi"), df.join(
        hot_hashes_df, is_hot, "left_anti"
    )


def _with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the bucket count ``shards``. Keys are compared as structs so nulls are salted too."""
    joined_df = df.join(broadcast(hot_keys_df), struct(*keys) == col("hot_key"), "left")
    return joined_df.drop("hot_key").fillna({"shards": 1})


def add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt_by: Sequence[str]
) -> DataFrame:
    """Assign each row a deterministic salt bucket, so task retries produce the same result."""
    salt = pmod(xxhash64(*salt_by), col("shards"))
    return (
        _with_salt_bucket_count(df, keys, hot_keys_df)
        .withColumn(SALT_COLUMN, salt)
        .drop("shards")
    )


def replicate_for_salts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    salts = explode(sequence(lit(0), col("shards") - 1))
    return (
        _with_salt_bucket_count(df, keys, hot_keys_df)
        .withColumn(SALT_COLUMN, salts)
        .drop("shards")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    key_proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has few rows per key.

    Hot keys are detected from the data and salted with a hash of the ``salt_by`` columns; only
    their lookup rows are replicated. The join shuffles both sides, so adaptive query execution can
    still split a bucket of exact duplicates or broadcast a lookup that turns out to be small.
    ``how`` must be inner, left, left_semi or left_anti.

    If ``df`` is expensive to compute, pass ``key_proxy_df`` to detect hot keys on a cheaper
    DataFrame with a similar key distribution. This affects only partitioning, never the result.
    """
    hot_keys_df = find_hot_keys(df if key_proxy_df is None else key_proxy_df, keys)
    salted_df = add_salt(df, keys, hot_keys_df, salt_by)
    return salted_df.join(
        replicate_for_salts(lookup_df, keys, hot_keys_df), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
