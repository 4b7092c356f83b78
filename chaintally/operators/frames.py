"""Small DataFrame utilities."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def literal_frame(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` starts."""
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    if not structs:
        return empty_frame(spark, schema)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. Wrapping
    the expressions in a single-row generator prevents Spark from pushing the filter down.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def explode_alternatives(*alternatives: dict[str, Column]) -> Column:
    """Build a generator that explodes each row into one row per alternative in a single scan.

    All alternatives must define the same columns in the same order.
    """
    structs = [
        struct(*[column.alias(name) for name, column in alternative.items()])
        for alternative in alternatives
    ]
    return inline(array(*structs))


def distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as month or day."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def isin_names(column: str, names: Iterable[str]) -> Column:
    """Build an ``isin`` predicate with a single JVM call. Names must not need SQL escaping."""
    in_list = ", ".join(f"'{name}'" for name in names)
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
