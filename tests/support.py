"""Test helpers for comparing Spark results with reference SQL and expected rows."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from chaintally.schemas import INPUT_TABLES
from chaintally.sources.tables import table_path


def data_folder(name: str) -> str:
    """Return the path to a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def cluster_behaviour(spark: SparkSession) -> Iterator[None]:
    """Force multiple partitions, key salting and shuffle joins, even on small inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as stack:
        patch.setattr("chaintally.operators.skew.ROWS_PER_SHARD", 3)
        patch.setattr("chaintally.operators.membership.MAX_BROADCAST_ROWS", 0)
        patch.setattr("chaintally.operators.ranges.MAX_BROADCAST_RANGES", 0)
        for key, value in settings.items():
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = INPUT_TABLES
) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to UTC."""

    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        {name: to_utc(row[name]) for name in row} for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in collect_dicts(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    """Return rows in a sort order unaffected by time zones or floating-point error."""
    arrays = [table[name] for name in columns]
    arrays = [
        a.cast(pa.int64()) if pa.types.is_timestamp(a.type) else a for a in arrays
    ]
    rows = zip(*(array.to_pylist() for array in arrays))
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring order."""
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    columns = actual.column_names
    for actual_row, expected_row in zip(
        _normalize_rows(actual, columns), _normalize_rows(expected, columns)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n  got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the Parquet files under a directory. Each write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))
