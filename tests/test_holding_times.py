"""Tests for FIFO matching of hot (skewed) and regular addresses. All transfers are synthetic."""

import re
from collections import defaultdict, deque
from random import Random

import pytest

from chaintally.analytics.history import compute_holding_times
from chaintally.chain import ZERO_ADDRESS
from chaintally.functions.times import EPOCH
from chaintally.operators import ordered
from chaintally.scratch import checkpoint
from tests.builders import ALICE, BOB, CAROL, address, at, make_dataframe, transfer
from tests.support import get_physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def trades() -> list[dict]:
    """Return transfers in chain order, with ``ALICE`` as the only hot key."""
    rng, rows = Random(3), []
    for block in range(400):
        pair = [address(number) for number in rng.sample(range(1, 50), 2)]
        if block % 2:
            pair[rng.randrange(2)] = ALICE
        amount = rng.choice([1, 2, 5, 5, 40])
        timestamp = at(seconds=rng.randrange(9000))
        rows.append(transfer(block, *pair, amount, timestamp, block_number=block))
    mint_blocks = range(1000, 5000)
    return rows + [
        transfer(n, ZERO_ADDRESS, address(n), 1, block_number=n) for n in mint_blocks
    ]


def reference_holding_times(rows: list[dict]) -> list[tuple]:
    fifo_queues, payments = defaultdict(deque), []
    for row in rows:
        sender, amount = row["from_address"], int(row["amount_raw"])
        spent_units = [
            fifo_queues[sender].popleft()
            for _ in range(min(amount, len(fifo_queues[sender])))
        ]
        holding_seconds = [
            (row["block_timestamp"] - received_at).total_seconds()
            for _, received_at in spent_units
        ]
        mean_seconds = (
            sum(holding_seconds) / len(holding_seconds) if holding_seconds else None
        )
        funded_amount = len(spent_units)
        payments.append(
            (
                row["event_id"],
                sender,
                funded_amount,
                amount - funded_amount,
                len(set(spent_units)),
                mean_seconds,
            )
        )
        fifo_queues[row["to_address"]] += [
            (row["event_id"], row["block_timestamp"])
        ] * amount
    return sorted(payment for payment in payments if payment[1] != ZERO_ADDRESS)


def test_hot_and_regular_addresses_match_fifo_reference(spark, trades):
    assert collect_sorted_tuples(
        compute_holding_times(make_dataframe(spark, trades))
    ) == reference_holding_times(trades)


def test_splits_only_hot_addresses_and_shuffles_others_once(spark, trades, monkeypatch):
    split_addresses = []

    def spy_on_checkpoint(slices_df):
        split_addresses.append(set(collect_sorted_tuples(slices_df, "address")))
        return checkpoint(slices_df)

    monkeypatch.setattr(ordered, "checkpoint", spy_on_checkpoint)
    plan = get_physical_plan(compute_holding_times(make_dataframe(spark, trades)))
    assert split_addresses == [{(ALICE,)}] * 2
    # Regular addresses are the union's last branch, whose plan lines have no ":" in their prefix.
    regular_operators = re.findall(r"^ +\+- (\w+)", plan, re.MULTILINE)
    assert (regular_operators.count("Window"), regular_operators.count("Exchange")) == (
        3,
        1,
    )


@pytest.mark.parametrize("bystanders", [0, 500], ids=["hot", "ordinary"])
def test_handles_nulls_duplicates_and_edge_cases_regardless_of_skew(spark, bystanders):
    rows = [
        *[transfer(n, ZERO_ADDRESS, address(n + 1)) for n in range(bystanders)],
        transfer("no block", ZERO_ADDRESS, ALICE, 10, block_number=None),
        {
            **transfer("", ALICE, BOB, 4, at(seconds=10), block_number=1),
            "event_id": None,
        },
        *[transfer("twice", ALICE, BOB, 7, at(seconds=30), block_number=2)] * 2,
        transfer("negative", CAROL, BOB, -5),
        transfer("no sender", None, ALICE),
        transfer("no receiver", ALICE, None),
        transfer("no amount", amount_raw=None),
        transfer("no time", time=None),
        transfer("undated", time=EPOCH),
        transfer("zero", amount=0),
        transfer("to itself", ALICE, ALICE),
    ]
    assert collect_sorted_tuples(
        compute_holding_times(make_dataframe(spark, rows))
    ) == [
        (None, ALICE, 4, 0, 1, 10),
        ("negative", CAROL, 0, -5, 0, None),
        ("twice", ALICE, 6, 8, 1, 30),
    ]


def test_empty_input_returns_no_payments(spark):
    assert collect_sorted_tuples(compute_holding_times(make_dataframe(spark, []))) == []
