"""Filter a large table by a small set of keys without shuffling the table."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, xxhash64

from chaintally.scratch import checkpoint

# Broadcasting this many rows of one or two numeric columns uses about 100 MB per executor.
MAX_BROADCAST_ROWS = 2_000_000


def _count_with_join_hint(keys_df: DataFrame) -> tuple[DataFrame, bool]:
    observation = Observation()
    checkpointed_df = checkpoint(keys_df.observe(observation, count("*").alias("rows")))
    can_broadcast = observation.get["rows"] <= MAX_BROADCAST_ROWS
    return (
        checkpointed_df.hint("broadcast" if can_broadcast else "merge"),
        can_broadcast,
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint numeric keys and hint a broadcast join if they fit, else a sort-merge join."""
    return _count_with_join_hint(keys_df)[0]


class KeyFilter:
    """Splits a DataFrame by whether each row's key (the event ID by default) is in a set.

    Keys are stored as 64-bit hashes to save space. Hash collisions can cause false positives, but
    rows with the same key always end up on the same side of the split, which is sufficient for
    deduplication.
    """

    def __init__(
        self, df: DataFrame, key: str = "event_id", also_in: DataFrame | None = None
    ) -> None:
        """Build the key set from ``df``.

        If the set is too large to broadcast, intersect it with the keys of ``also_in``, if given.
        """
        key_hash = xxhash64(key).alias("key_hash")
        self._hashes, can_broadcast = _count_with_join_hint(
            df.select(key_hash).distinct()
        )
        if also_in is not None and not can_broadcast:
            common_hashes_df = self._hashes.join(
                also_in.select(key_hash).distinct(), "key_hash"
            )
            self._hashes = broadcast_if_small(common_hashes_df)
        self._is_member = xxhash64(key) == col("key_hash")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(self._hashes, self._is_member, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return df.join(self._hashes, self._is_member, "left_anti")
