"""Data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from chaintally.functions.amounts import SIZE_BUCKETS, total


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their ``count``."""
    return df.filter(isnotnull(column)).groupBy(column).count().filter(col("count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(isnull(column))


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Collection
) -> DataFrame:
    """Return non-null values outside ``accepted_values`` with their ``count``."""
    return df.filter(~col(column).isin(*accepted_values)).groupBy(column).count()


def find_fact_violations(fact: DataFrame) -> dict[str, DataFrame]:
    """Return the violations of the four fact mart checks, keyed by check name."""
    return {
        "unique_event_id": check_unique(fact, "event_id"),
        "not_null_event_id": check_not_null(fact, "event_id"),
        "not_null_amount_raw": check_not_null(fact, "amount_raw"),
        "accepted_size_bucket": check_accepted_values(
            fact, "size_bucket", SIZE_BUCKETS
        ),
    }


def count_failures(fact: DataFrame) -> dict[str, int]:
    """Count the violations of each check in :func:`find_fact_violations`.

    One aggregation by event id evaluates all four checks. A second pass runs only if there are
    invalid size buckets, to count their distinct values.
    """
    has_id = isnotnull("event_id")
    row_count = col("rows")
    failures = (
        fact.groupBy("event_id")
        .agg(
            count("*").alias("rows"),
            count_if(isnull("amount_raw")).alias("null_amounts"),
            count_if(~col("size_bucket").isin(*SIZE_BUCKETS)).alias("bad_buckets"),
        )
        .agg(
            count_if(has_id & (row_count > 1)).alias("unique_event_id"),
            total(when(~has_id, row_count)).alias("not_null_event_id"),
            total("null_amounts").alias("not_null_amount_raw"),
            total("bad_buckets").alias("accepted_size_bucket"),
        )
        .first()
        .asDict()
    )
    if failures["accepted_size_bucket"]:
        failures["accepted_size_bucket"] = find_fact_violations(fact)[
            "accepted_size_bucket"
        ].count()
    return failures
