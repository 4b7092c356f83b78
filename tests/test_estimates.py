"""Tests that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from chaintally.analytics import approximate, queries
from chaintally.functions.times import EPOCH
from chaintally.marts.queries import fct_transfers
from chaintally.sources.tables import read_table
from chaintally.streaming.queries import stream_hourly_rollup
from tests.builders import (
    ALICE,
    address,
    at,
    make_dataframe,
    transfer,
    write_data_folder,
)
from tests.support import data_folder, collect_dicts, collect_sorted_tuples


def crowd() -> list[dict]:
    """Generate transfers with more distinct addresses than any sketch can hold.

    A few addresses are close to the heavy-hitter threshold.
    """
    rng = Random(5)

    def sample_address() -> str:
        sample = rng.random()
        if sample < 0.3:
            return rng.choice([ALICE, ALICE.upper()])
        return address(rng.randrange(20) if sample < 0.39 else rng.randrange(10**6))

    timestamps = [
        at(days=day, hours=hour) for day in (0, 0, 0, 6, 7, 14, 30) for hour in (0, 23)
    ]
    amounts = [0, *(int(rng.lognormvariate(17, 3)) for _ in range(5000))]
    return [
        transfer(
            n,
            sample_address(),
            sample_address(),
            rng.choice(amounts),
            rng.choice([*timestamps, EPOCH]),
        )
        for n in range(60_000)
    ]


@pytest.fixture(scope="module", params=["shared", "crowd"])
def folder(request, tmp_path_factory):
    if request.param == "shared":
        return data_folder("sf0.01")
    return write_data_folder(tmp_path_factory.mktemp("crowd"), raw_transfers=crowd())


@pytest.fixture(scope="module")
def landed(spark, folder):
    return collect_dicts(read_table(spark, folder, "raw_transfers"))


def approx_cardinalities(values_by_key: dict) -> dict:
    return {
        key: pytest.approx(len(values), rel=0.05, abs=2)
        for key, values in values_by_key.items()
    }


def test_unique_senders_at_every_grain(spark, folder, landed):
    senders = defaultdict(set)
    for row in landed:
        for grain, pattern in {
            "hour": "%Y-%m-%d %H",
            "day": "%Y-%m-%d",
            "all": "all",
        }.items():
            bucket = row["block_timestamp"].strftime(pattern)
            senders[grain, bucket].add(row["from_address"].lower())
    actual = collect_sorted_tuples(queries.approx_unique_senders(spark, folder))
    assert {
        (grain, bucket): count for grain, bucket, count in actual
    } == approx_cardinalities(senders)


def test_streaming_hourly_unique_senders(spark, folder, landed):
    senders = defaultdict(set)
    for row in landed:
        senders[row["block_timestamp"].timestamp() // 3600].add(row["from_address"])
    actual = collect_sorted_tuples(
        stream_hourly_rollup(spark, folder), "hour", "unique_senders"
    )
    assert {
        hour.timestamp() // 3600: count for hour, count in actual
    } == approx_cardinalities(senders)


def test_rolling_active_addresses(spark, folder, landed):
    active_by_day = defaultdict(set)
    for row in landed:
        if row["amount_raw"] and row["block_timestamp"] > EPOCH:
            addresses = {row["from_address"].lower(), row["to_address"].lower()}
            active_by_day[row["block_timestamp"].date()] |= addresses
    windows = {
        (day, length): set().union(
            *(active_by_day.get(day - timedelta(n), ()) for n in range(length))
        )
        for day in active_by_day
        for length in (1, 7, 14)
    }
    actual = collect_dicts(queries.approx_rolling_active_addresses(spark, folder))
    estimates = {
        (row["day"], n): row[f"active_{n}d"] for row in actual for n in (1, 7, 14)
    }
    assert estimates == approx_cardinalities(windows)


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts_by_day = defaultdict(list)
    for tokens, timestamp in collect_sorted_tuples(
        fct_transfers(spark, folder), "amount_tokens", "block_timestamp"
    ):
        amounts_by_day[timestamp.date()].append(tokens)
    actual = collect_dicts(queries.approx_amount_quantiles(spark, folder))
    assert {row["day"]: row["transfer_count"] for row in actual} == {
        day: len(sorted_amounts) for day, sorted_amounts in amounts_by_day.items()
    }
    for row in actual:
        sorted_amounts, count = amounts_by_day[row["day"]], row["transfer_count"]
        for name, quantile in approximate.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_amounts, row[name]) + 1,
                bisect_right(sorted_amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_quantiles_distinguish_amounts_beyond_double_precision(spark):
    transfers_df = make_dataframe(
        spark, [transfer(n, amount=10**25 + n * 10**6) for n in range(1, 101)]
    )
    (quantiles,) = collect_sorted_tuples(
        approximate.estimate_amount_quantiles(transfers_df), *approximate.QUANTILES
    )
    assert quantiles == (10**19 + 50, 10**19 + 90, 10**19 + 99)


def test_heavy_hitter_addresses(spark, folder, landed):
    side_columns = {"sender": "from_address", "receiver": "to_address"}
    exact_counts = Counter(
        (side, row[side_columns[side]].lower())
        for row in landed
        for side in side_columns
    )
    actual = collect_sorted_tuples(queries.approx_heavy_addresses(spark, folder))
    estimates = {(side, account): estimate for side, account, estimate in actual}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(landed)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(landed)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(landed)
