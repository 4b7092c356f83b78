"""Replay recorded tables through a streaming job to rebuild its state or test a restart."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from chaintally.scratch import scratch_path
from chaintally.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3


def split_by_arrival(df: DataFrame, arrival: str, num_batches: int) -> list[DataFrame]:
    """Split rows into consecutive, similarly sized batches by a non-null arrival timestamp."""
    micros = unix_micros(arrival)
    fractions = [i / num_batches for i in range(num_batches)]
    quantiles = (
        df.agg(percentile_approx(micros, fractions, 100)).first()[0]
        or [0] * num_batches
    )
    bounds = [
        None,
        *(timestamp_micros(lit(quantile)) for quantile in quantiles[1:]),
        None,
    ]
    batches = []
    for start, end in pairwise(bounds):
        batch = df if start is None else df.filter(col(arrival) >= start)
        batches.append(batch if end is None else batch.filter(col(arrival) < end))
    return batches


def iter_replay_batches(
    *tables: DataFrame, arrival: str, count: int = DEFAULT_BATCH_COUNT
) -> Iterator[list[DataFrame]]:
    """Append each table to a file source in arrival order; yield the streams after each batch."""
    spark = tables[0].sparkSession
    source_dirs = [scratch_path(spark, "inbox") for _ in tables]
    for batches in zip(*(split_by_arrival(table, arrival, count) for table in tables)):
        streams = []
        for batch, source_dir in zip(batches, source_dirs):
            batch.write.mode("append").parquet(source_dir)
            streams.append(spark.readStream.schema(batch.schema).parquet(source_dir))
        yield streams


def replay(
    job: StreamJob, *tables: DataFrame, arrival: str, count: int = DEFAULT_BATCH_COUNT
) -> None:
    """Run a job over recorded tables, stopping and restarting it between batches."""
    for streams in iter_replay_batches(*tables, arrival=arrival, count=count):
        job.drain(*streams)
