"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14


def build_hll_sketch(values: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch."""
    return hll_sketch_agg(values, _REGISTER_BITS)


def estimate_union(sketches: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def count_distinct_values(values: Column | str, approximate: bool = False) -> Column:
    """Count distinct values. The approximate count avoids shuffling the values themselves."""
    return (
        hll_sketch_estimate(build_hll_sketch(values))
        if approximate
        else count_distinct(values)
    )
