"""Join computed results back to a corpus, broadcasting small tables to avoid a corpus shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from chaintally.operators.skew import salted_join
from chaintally.scratch import materialize

# Measured as JSON, which approximates a row's size in a broadcast hash table.
MAX_BROADCAST_BYTES = 32 << 20


class MaterializedLookup:
    """A lookup table materialized once to shared storage, with its size observed on write."""

    def __init__(self, table: DataFrame) -> None:
        observation = Observation()
        row_bytes = octet_length(to_json(struct(*table.columns)))
        metrics = count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        self.table = materialize(table.observe(observation, *metrics), "lookup")
        self.is_empty = not observation.get["rows"]
        self.is_small = (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join the lookup to ``df``, broadcasting it if small and salting hot keys otherwise."""
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, df.columns, how)


def null_safe_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*[expr for column in columns for expr in (isnull(column), column)])


def match_documents(
    docs: DataFrame,
    lookup: MaterializedLookup,
    how: str,
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Filter documents against ``lookup`` with a ``left_semi`` or ``left_anti`` join.

    The join keys are ``doc_id`` and the ``content_hash`` of ``content_cols``, which distinguishes
    rows with duplicate or null ids. If the lookup is too large to broadcast, both sides are
    shuffled so adaptive query execution can split partitions skewed by duplicates.
    """
    join_condition = col("doc.doc_id").eqNullSafe(col("listed.doc_id")) & (
        null_safe_hash(*[f"doc.{name}" for name in content_cols])
        == col("listed.content_hash")
    )
    keys = lookup.table.hint("broadcast" if lookup.is_small else "merge")
    return docs.alias("doc").join(keys.alias("listed"), join_condition, how)


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join documents against an operator's ``rejected`` rows, preserving all columns."""
    lookup = MaterializedLookup(rejected.select("doc_id", "content_hash").distinct())
    return match_documents(docs, lookup, "left_anti", content_cols)
