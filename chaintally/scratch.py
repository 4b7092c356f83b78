"""Scratch storage that survives executor loss.

Checkpoints and intermediate tables are written to the shared ``spark.checkpoint.dir`` directory,
so results with truncated lineage remain available if an executor is lost.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.folders import remove_owned_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPED_PATHS: ContextVar[list[str]] = ContextVar("scratch paths")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chaintally-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared checkpoint directory."""
    path = f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _SCOPED_PATHS.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch tables this thread created in the block. No result may read them."""
    created_paths: list[str] = []
    token = _SCOPED_PATHS.set(created_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in created_paths:
            remove_owned_folder(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing to Parquet, which enables pruning and size statistics."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
