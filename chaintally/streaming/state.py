"""Streaming state: deduplication keys in Spark's state store and results in Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod
from pyspark.sql.types import StructType

from chaintally.operators.frames import distinct_values, empty_frame, union_all
from chaintally.operators.membership import KeyFilter
from chaintally.schemas import INT, schema
from chaintally.sources.folders import exists, list_names, remove_owned_folder

_BUCKET = "bucket"


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears, however late its duplicates arrive.

    Unlike ``dropDuplicates``, this aggregates duplicates before the shuffle, so a hot key does not
    overload one task. The current timestamp is constant within a micro-batch, so a key is new if
    its first-seen and last-seen timestamps are equal.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return (
        timestamped.groupBy(*keys)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class BatchTable:
    """An incremental table in which each micro-batch writes a partial result to its own folder.

    Replays are idempotent because they overwrite that folder. ``merge`` combines any number of
    partial results into one. Compaction is tiered: every ``fold_every`` batches are merged into one
    folder, as are every ``fold_every`` compacted folders, and so on. Write amplification and the
    number of folders per read are therefore logarithmic in the number of batches. A run deletes
    the folders it has written once compaction has superseded them.

    If ``key`` is set, compacted data is bucketed by its hash, and lookups read only matching buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 16
    key: str | None = None
    _written_here: set[int] = field(default_factory=set, init=False)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partial result. Every batch must be written, even if it is empty."""
        df = df.select(*self.schema.names)
        should_compact = self._span(batch_id) > 1
        if should_compact:
            input_ids = self._parts(batch_id - 1, after=self._preceding(batch_id))
            df = self.merge(self._scan(input_ids).unionByName(df)).select(
                *self.schema.names
            )
        partition_cols = [_BUCKET] if should_compact and self.key else []
        if partition_cols:
            bucketed = df.withColumn(_BUCKET, self._bucket(self._span(batch_id)))
            df = bucketed.hint("rebalance", _BUCKET).sortWithinPartitions(
                _BUCKET, self.key
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).parquet(self._folder(batch_id))

        if should_compact:
            # Retain this compaction's inputs until the next one, for replays and slow readers.
            for superseded_id in self._written_here - {
                batch_id,
                *self._parts(batch_id - 1),
            }:
                remove_owned_folder(self.spark, self._folder(superseded_id))
                self._written_here.remove(superseded_id)
        self._written_here.add(batch_id)

    def write_nothing(self, batch_id: int) -> None:
        """Commit a batch known to be empty. No data files are written unless compaction is due."""
        empty_df = empty_frame(self.spark, schema(self.schema, **{_BUCKET: INT}))
        if self._span(batch_id) > 1:
            self.write(empty_df, batch_id)
        else:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(_BUCKET).parquet(self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged result of all committed batches, or of those ``before`` a batch id."""
        folder_ids = self._parts(
            self._last_finished() if before is None else before - 1
        )
        return (
            self.merge(self._scan(folder_ids))
            if folder_ids
            else empty_frame(self.spark, self.schema)
        )

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the merged result ``before`` a batch id, filtered to the keys in ``keys_df``."""
        folder_ids = self._parts(before - 1)
        if not folder_ids:
            return empty_frame(self.spark, self.schema)
        max_span = max(map(self._span, folder_ids))
        bucket_ids = (
            distinct_values(keys_df, self._bucket(max_span)) if max_span > 1 else None
        )
        return self.merge(
            KeyFilter(keys_df, self.key).matching(self._scan(folder_ids, bucket_ids))
        )

    def _span(self, batch_id: int) -> int:
        """Return a folder's batch span: the largest power of ``fold_every`` that divides its id."""
        span = 1
        while batch_id and batch_id % (span * self.fold_every) == 0:
            span *= self.fold_every
        return span

    def _preceding(self, batch_id: int) -> int:
        """Return the batch id before a folder's range. A tier's first compaction includes batch 0."""
        span = self._span(batch_id)
        return -1 if batch_id == span > 1 else batch_id - span

    def _parts(self, last: int, after: int = -1) -> list[int]:
        """Return the ids of the folders that cover the batch range ``(after, last]``."""
        folder_ids = []
        while last > after:
            folder_ids.append(last)
            last = self._preceding(last)
        return folder_ids

    def _buckets(self, span: int) -> int:
        return min(span, self.fold_every**3)

    def _bucket(self, span: int) -> Column:
        return pmod(F.hash(self.key), lit(self._buckets(span)))

    def _scan(
        self, folder_ids: list[int], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        unbucketed = [
            folder_id
            for folder_id in folder_ids
            if not self.key or self._span(folder_id) == 1
        ]
        scans = [empty_frame(self.spark, self.schema)]
        if unbucketed:
            scans.append(
                self.spark.read.schema(self.schema).parquet(
                    *map(self._folder, unbucketed)
                )
            )
        for folder_id in set(folder_ids) - set(unbucketed):
            reader = self.spark.read.schema(schema(self.schema, **{_BUCKET: INT}))
            df, num_buckets = reader.parquet(self._folder(folder_id)), self._buckets(
                self._span(folder_id)
            )
            if bucket_ids is not None:
                df = df.filter(
                    col(_BUCKET).isin({bucket % num_buckets for bucket in bucket_ids})
                )
            scans.append(df.drop(_BUCKET))
        return union_all(scans)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id}"

    def _last_finished(self) -> int:
        names = list_names(self.spark, self.path)
        batch_ids = sorted(
            (int(name) for name in names if name.isdigit()), reverse=True
        )
        return next(
            (n for n in batch_ids if exists(self.spark, f"{self._folder(n)}/_SUCCESS")),
            -1,
        )
