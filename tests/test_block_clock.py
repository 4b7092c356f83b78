"""Tests for estimating timestamps and block rate from block numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from chaintally.functions.times import EPOCH, has_event_time
from chaintally.marts.models import read_transfers
from chaintally.quality.block_clock import block_pace_by_day, estimate_times
from tests.builders import at, make_dataframe, transfer
from tests.support import data_folder, collect_sorted_tuples

TIMESTAMPED_TRANSFERS = [
    transfer(block, time=at(seconds=block // 4), block_number=block)
    for block in (100, 200)
]


def test_timestamps_are_interpolated_but_not_extrapolated(spark):
    untimestamped = [
        transfer(block, time=EPOCH, block_number=block) for block in (99, 100, 150, 201)
    ]
    estimated_df = estimate_times(
        make_dataframe(spark, untimestamped),
        make_dataframe(spark, TIMESTAMPED_TRANSFERS + untimestamped),
    )
    assert collect_sorted_tuples(estimated_df.drop("event_id")) == [
        (99, None, 100, None),
        (100, 100, 100, at(seconds=25)),
        (150, 100, 200, at(seconds=37)),
        (201, 200, None, None),
    ]


def test_held_out_timestamp_p95_error_is_within_ten_seconds(spark):
    timestamped_df = read_transfers(spark, data_folder("sf0.01")).filter(
        has_event_time()
    )
    is_holdout = pmod(F.hash("block_number"), lit(5)) == 0
    estimated_df = estimate_times(
        timestamped_df.filter(is_holdout), timestamped_df.filter(~is_holdout)
    ).dropna()
    pairs = collect_sorted_tuples(
        estimated_df.join(timestamped_df, "event_id"), "estimated_at", "block_timestamp"
    )
    errors = [abs(estimate - actual).total_seconds() for estimate, actual in pairs]
    assert len(errors) > 500 and np.percentile(errors, 95) <= 10


def test_high_block_rate_reduces_hourly_lookback_coverage(spark):
    (daily_pace,) = collect_sorted_tuples(
        block_pace_by_day(make_dataframe(spark, TIMESTAMPED_TRANSFERS)).drop("day")
    )
    assert daily_pace == pytest.approx((100, 200, 4, 30))
