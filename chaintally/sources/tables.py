"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.schemas import INPUT_TABLES

# Process a backlog in batches of whole files up to this size, to limit reprocessing after a crash.
MAX_BATCH_BYTES = 4 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input table in place as a file stream."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching it.
    glob = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(INPUT_TABLES[name]).parquet(glob)
