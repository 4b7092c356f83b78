"""Tests for block spans, lookback presets and the polling cursor."""

import pytest

from chaintally.plans import polls, spans
from chaintally.plans.spans import BlockSpan
from chaintally.schemas import CHAIN_HEAD
from tests.builders import make_dataframe, poll
from tests.support import collect_sorted_tuples


def test_span_splits_from_start_and_truncates_last_range(spark):
    ranges_df = BlockSpan(100, 4500).ranges(spark, 2000)
    assert collect_sorted_tuples(ranges_df) == [(100, 2099), (2100, 4099), (4100, 4500)]
    max_long = 2**63 - 1
    assert collect_sorted_tuples(
        BlockSpan(max_long - 2, max_long).ranges(spark, 2)
    ) == [(max_long - 2, max_long - 1), (max_long, max_long)]


def test_rejects_invalid_spans_and_range_sizes(spark):
    for start, end in [(5, 4), (-1, 4)]:
        with pytest.raises(ValueError):
            BlockSpan(start, end)
    with pytest.raises(ValueError):
        BlockSpan(0, 4).ranges(spark, 0)


def test_presets_look_back_from_chain_head():
    head = 3_000_000
    assert [preset.span(head) for preset in spans.PRESETS] == [
        BlockSpan(head - 5, head - 1),
        BlockSpan(head - 7200, head),
        BlockSpan(head - 2_419_200, head - 1),
        BlockSpan(head - 1_209_600, head),
    ]


def test_only_time_based_lookbacks_depend_on_block_rate():
    assert spans.HOURLY.span(10_000, blocks_per_second=0.5) == BlockSpan(8200, 10_000)
    assert spans.LATEST.span(10_000, blocks_per_second=0.5) == BlockSpan(9995, 9999)


def test_spans_are_truncated_or_omitted_near_genesis(spark):
    assert spans.LATEST.span(3) == BlockSpan(0, 2)
    assert collect_sorted_tuples(spans.preset_ranges(spark, 0)) == [
        ("hourly", 0, 0),
        ("indexer_backfill", 0, 0),
    ]
    assert spans.preset_ranges(spark, None).isEmpty()


@pytest.mark.parametrize(
    ("cursor", "expected"),
    [(None, [(800, 8000), (8001, 9000)]), (8500, [(8501, 9000)]), (9000, [])],
)
def test_cursor_advances_only_on_new_highest_head(spark, cursor, expected):
    heads = [None, 8000, 8000, 7000, 7500, 9000]
    polls_df = make_dataframe(
        spark, [poll(hour, head) for hour, head in enumerate(heads)], CHAIN_HEAD
    )
    assert (
        collect_sorted_tuples(
            polls.cursor_spans(polls_df, cursor), "start_block", "end_block"
        )
        == expected
    )
