"""Tests for generic operators: correctness against brute force and partition balance under skew."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, count

from chaintally.operators import membership, ranges, skew
from chaintally.operators.ordered import partition_ordered, with_row_index
from chaintally.operators.versions import latest_versions
from chaintally.schemas import BLOCK_RANGE, LONG, STRING, schema
from chaintally.warehouse.landing import SORT_KEY
from tests.builders import at, make_dataframe, transfer
from tests.support import (
    largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

KEYED = schema(key=STRING, place=LONG, value=LONG)


def generate_skewed_rows(keys=("hot", "hot", "hot", "a", "z")) -> list[dict]:
    rng = Random(1)
    return [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": rng.choice([None, *range(-9, 99)]),
        }
        for position in rng.sample(range(10_000), 600)
    ]


def make_range_dataframe(spark, pairs):
    return make_dataframe(
        spark, [dict(zip(BLOCK_RANGE.names, pair)) for pair in pairs], BLOCK_RANGE
    )


def random_ranges() -> list[tuple[int, int]]:
    rng = Random(2)
    starts = [rng.randrange(-5, 900) for _ in range(90)]
    return [(start, start + rng.choice([-3, 0, 4, 4, 7, 8, 70])) for start in starts]


def find_contiguous_ranges(blocks: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(blocks)), key=lambda item: item[1] - item[0])
    return [(run[0][1], run[-1][1]) for run in (list(group) for _, group in runs)]


def test_latest_versions_keeps_latest_ingestion_and_breaks_ties_by_max_row(spark):
    rows = [
        transfer("late", amount=9, ingested_at=at(hours=1)),
        transfer("late", amount=1, ingested_at=at(hours=2)),
        transfer("tie", amount=9, block_number=1),
        transfer("tie", amount=2, block_number=2),
    ]
    latest_df = latest_versions(make_dataframe(spark, rows * 2))
    assert collect_sorted_tuples(latest_df, "event_id", "amount_raw") == [
        ("late", 1),
        ("tie", 2),
    ]


def test_deduplication_by_composite_key_keeps_distinct_event_times(spark):
    versions_df = make_dataframe(
        spark, [transfer("id", time=at(hours=hour)) for hour in (0, 0, 1)]
    )
    assert latest_versions(versions_df).count() == 1
    by_sort_key_df = latest_versions(versions_df, SORT_KEY, copies=count("*"))
    assert collect_sorted_tuples(by_sort_key_df, "copies") == [(1,), (2,)]


def test_running_aggregates_carry_across_partitions(spark):
    rows = generate_skewed_rows()
    value_col = col("value")
    ordered = partition_ordered(
        make_dataframe(spark, rows, KEYED), ["place"], keys=["key"]
    )
    result_df = (
        ordered.sum_before(sum=value_col)
        .max_before(max=value_col)
        .min_before(min=value_col)
        .to_frame()
    )

    expected = []
    for row in rows:
        group = [
            other
            for other in rows
            if other["key"] == row["key"] and other["value"] is not None
        ]
        preceding_values = [
            other["value"] for other in group if other["place"] < row["place"]
        ]
        extrema = (
            max(preceding_values, default=None),
            min(preceding_values, default=None),
        )
        expected.append((row["place"], sum(preceding_values), *extrema))
    assert collect_sorted_tuples(result_df, "place", "sum", "max", "min") == sorted(
        expected
    )


def test_single_group_is_distributed_across_partitions(spark):
    ordered = partition_ordered(
        make_dataframe(spark, generate_skewed_rows(["hot"]), KEYED),
        ["place"],
        keys=["key"],
    )
    assert largest_partition_share(ordered.to_frame()) < 0.35


def test_row_index_is_consecutive_across_partitions(spark):
    rows = generate_skewed_rows()
    indexed_df = with_row_index(
        make_dataframe(spark, rows, KEYED), ["key", "place"], "position"
    )
    expected = enumerate(sorted((row["key"], row["place"]) for row in rows))
    assert collect_sorted_tuples(indexed_df, "position", "key", "place") == [
        (n, *row) for n, row in expected
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_dataframe(
        spark,
        generate_skewed_rows(["hot", "hot", None, "a", "z"]) + [{"key": "rare"}],
        KEYED,
    )
    lookup_rows = [
        {"key": key, "note": n}
        for n, key in enumerate(["hot", "hot", "rare", "idle", None])
    ]
    lookup_df = make_dataframe(spark, lookup_rows, schema(key=STRING, note=LONG))
    salted_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["place"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_distributes_hot_key_across_partitions(spark, key):
    skewed_df = make_dataframe(spark, generate_skewed_rows([key]), KEYED)
    lookup_df = make_dataframe(spark, [{"key": "hot"}], schema(key=STRING))
    assert largest_partition_share(skewed_df.join(lookup_df, "key", "left")) == 1
    salted_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["place"], "left")
    assert largest_partition_share(salted_df) < 0.35


def test_keys_beyond_hot_key_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    skewed_df = make_dataframe(spark, generate_skewed_rows(), KEYED)
    assert skew.find_hot_keys(skewed_df, ["key"]).count() == 1
    assert (
        skew.salted_join(
            skewed_df, skewed_df.select("key").distinct(), ["key"], ["place"]
        ).count()
        == 600
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_shared_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_ROWS", limit)
    existing_df, incoming_df = (
        make_dataframe(spark, list(map(transfer, ids))) for ids in ("aabcde", "abbcz")
    )
    key_filter = membership.KeyFilter(incoming_df, also_in=existing_df)
    assert collect_sorted_tuples(key_filter.matching(existing_df), "event_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_tuples(key_filter.others(existing_df), "event_id") == [
        ("d",),
        ("e",),
    ]
    assert join in get_physical_plan(key_filter.matching(existing_df))


def test_range_join_matches_blocks_to_all_containing_ranges(spark):
    pairs = random_ranges() + [(0, 2**63 - 1), (-(2**63), 3), (2**40, 2**40 + 10**6)]
    blocks = [*range(0, 1000, 7), 7, 2**40, 2**63 - 1]
    blocks_df = make_dataframe(
        spark, [{"block": block} for block in [*blocks, None]], schema(block=LONG)
    )
    joined_df = ranges.join_blocks_to_ranges(
        blocks_df, make_range_dataframe(spark, pairs), col("block")
    )
    expected = [
        (block, *pair)
        for block in blocks
        for pair in pairs
        if pair[0] <= block <= pair[1]
    ]
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(expected)


def test_merges_overlapping_and_adjacent_ranges(spark):
    pairs = {start: end for start, end in random_ranges() if start <= end}.items()
    runs = find_contiguous_ranges(
        {block for start, end in pairs for block in range(start, end + 1)}
    )
    expected = [
        (*pair, run[0]) for pair in pairs for run in runs if run[0] <= pair[0] <= run[1]
    ]
    assert collect_sorted_tuples(
        ranges.with_merged_start(make_range_dataframe(spark, pairs))
    ) == sorted(expected)


@pytest.mark.parametrize(("first", "last"), [(0, 1200), (333, 555), (5000, 5000)])
def test_uncovered_ranges_returns_gaps_within_span(spark, first, last):
    pairs = random_ranges()
    covered_blocks = {block for start, end in pairs for block in range(start, end + 1)}
    gaps_df = ranges.uncovered_ranges(make_range_dataframe(spark, pairs), first, last)
    assert collect_sorted_tuples(gaps_df) == find_contiguous_ranges(
        set(range(first, last + 1)) - covered_blocks
    )
