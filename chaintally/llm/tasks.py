"""Helpers for running vectorised Python over text in Arrow batches that fit in executor memory."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of this size or its longest text, whichever is larger.
SLICE_BYTES = 2 << 20
_ROWS_PER_CHUNK = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES - SLICE_BYTES // 16)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def _iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches, releasing unused Arrow memory to the OS as workers are reused across tasks."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch
    pa.default_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in _iter_releasing_memory(batches):
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def measure_texts(
    df: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Replace ``text`` with the columns computed by ``batch_fn``.

    ``batch_fn`` takes a list of complete texts and returns one sequence per ``schema_ddl`` column.
    """
    prefer_small_batches(df.sparkSession)
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(
                arrow_schema, batch_fn(batch["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    schema = StructType([*df.drop("text").schema, *added_schema])
    return df.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        process_partition, schema
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting only a small chunk to Python objects at a time."""
    for batch in _iter_releasing_memory(batches):
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from zip(*batch.slice(start, _ROWS_PER_CHUNK).to_pydict().values())


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. Intended for file I/O."""
    prefer_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(iter_tuples(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(argument)``."""

    def __init__(self, function: Callable, argument: bytes) -> None:
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call


def _unpickle(pickled: bytes) -> object:
    # Earlier jobs' broadcasts may survive in reference cycles; collect them so they don't accumulate.
    gc.collect()
    return pickle.loads(pickled)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker reuses its copy across tasks.

    Spark pickles a broadcast's classes by reference, so cloudpickle is used to ship the code too.
    """
    loader = _DeferredCall(_unpickle, cloudpickle.dumps(value))
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(loader))
    )
