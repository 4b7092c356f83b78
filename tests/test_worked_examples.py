"""Tests for reports and audits on small boundary cases with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chaintally.catalog import get_all_queries
from chaintally.chain import ZERO_ADDRESS
from chaintally.functions.times import EPOCH
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    MONDAY,
    address,
    at,
    make_event_id,
    log,
    message,
    payload,
    poll,
    reply,
    transfer,
    write_data_folder,
)
from tests.support import collect_sorted_tuples

DAY_1 = MONDAY.date()
DAY_2 = at(days=1).date()
ONE_AM = at(hours=1)
BOB_LOOKALIKE = BOB[:20] + "0" + BOB[21:]


def make_payment(
    event_id, sender=ALICE, receiver=BOB, tokens=1, seconds=0, **overrides
) -> dict:
    return transfer(
        event_id, sender, receiver, tokens * 10**6, at(seconds=seconds), **overrides
    )


def landed(*rows: dict, **tables: list[dict]) -> dict:
    return {"raw_transfers": list(rows), **tables}


def label(name: str, hour: int) -> dict:
    return {"address": ALICE.upper(), "label": name, "labeled_at": at(hours=hour)}


TRADE = landed(
    make_payment(1, ALICE, BOB, 5),
    make_payment(2, BOB, ALICE, 2, seconds=86_400),
    make_payment(3, BOB, CAROL, 0, seconds=86_400),
    address_labels=[label("bot", 0), label("payroll", 24), label("merchant", 24)],
)
CASES = {
    "dim_addresses": (
        TRADE,
        [
            (ALICE, 1, 5, 1, 2, 1, MONDAY, at(days=1), "merchant"),
            (BOB, 2, 2, 1, 5, 2, MONDAY, at(days=1), None),
            (CAROL, 0, 0, 1, 0, 1, at(days=1), at(days=1), None),
        ],
    ),
    "address_label_history": (
        TRADE,
        [
            (ALICE, "bot", MONDAY, at(days=1), 1, 5, 0, 0),
            (ALICE, "merchant", at(days=1), None, 0, 0, 1, 2),
        ],
    ),
    "address_daily_balances": (
        TRADE,
        [(ALICE, DAY_1, 0, 5, -5), (ALICE, DAY_2, 2, 0, -3)]
        + [(BOB, DAY_1, 5, 0, 5), (BOB, DAY_2, 0, 2, 3)],
    ),
    "counterparty_netting": (TRADE, [(ALICE, BOB, 1, 1, 5, 2, 3)]),
    "flows_between_classes": (
        TRADE,
        [
            (DAY_1, "merchant", "unlabeled", 1, 5),
            (DAY_2, "unlabeled", "merchant", 1, 2),
        ],
    ),
    "daily_participants": (
        TRADE,
        [(DAY_1, 1, 5, 1, 1, 2, 2), (DAY_2, 2, 2, 1, 2, 3, 1)],
    ),
    "transaction_net_payments": (TRADE, [("0xfeed", 2, 7, 3, 1, ALICE, BOB)]),
    "daily_top_senders": (
        landed(
            *[make_payment(n, address(n)) for n in range(1, 13)],
            make_payment(0, address(12), seconds=86_400),
        ),
        [(DAY_1, n, address(n), 1, None) for n in range(1, 11)]
        + [(DAY_2, 1, address(12), 1, 12)],
    ),
    "sender_retention_cohorts": (
        landed(
            make_payment(1),
            make_payment(2, BOB, seconds=604_799),
            make_payment(3, BOB, seconds=604_800),
        ),
        [(DAY_1, 0, 2, 2, 1.0), (DAY_1, 1, 1, 2, 0.5)],
    ),
    "volume_concentration": (
        landed(
            *[
                make_payment(n, address(n), tokens=size)
                for n, size in enumerate([1, 1, 2, 4], 1)
            ]
        ),
        [(DAY_1, 4, 0.5, 10 / 32, 1)],
    ),
    "mint_burn_supply": (
        landed(
            make_payment(1, ZERO_ADDRESS, ZERO_ADDRESS, 2),
            make_payment(2, BOB, ZERO_ADDRESS, 3, seconds=86_400),
        ),
        [(DAY_1, 1, 1, 2, 2, 0), (DAY_2, 0, 1, 0, 3, -3)],
    ),
    "hourly_activity_anomalies": (
        landed(
            *[make_payment(n) for n in range(13)],
            make_payment("next day", seconds=86_400),
        ),
        [(MONDAY, 13, 7, 6, 1, False)]
        + [(at(hours=hour), 0, 0, 0, 0, False) for hour in range(1, 24)]
        + [(at(days=1), 1, 7, 6, -1, False)],
    ),
    "sender_velocity_peaks": (
        landed(
            make_payment(1, tokens=9),
            make_payment(2, seconds=3600),
            make_payment(3, seconds=7199),
        ),
        [(ALICE, 2, at(seconds=7199), 9)],
    ),
    "pass_through_transfers": (
        landed(
            make_payment("a", CAROL, ALICE, 100),
            make_payment("b", tokens=95, seconds=3600),
            make_payment("c", tokens=95, seconds=3601),
            transfer("d", amount=94_999_999),
            transfer("e", amount=100_000_001),
        ),
        [("b", "a", ALICE, 3600, 5_000_000)],
    ),
    "fund_holding_times": (
        landed(
            make_payment("a", ZERO_ADDRESS, ALICE, 1),
            make_payment("b", ZERO_ADDRESS, ALICE, 4, seconds=40),
            make_payment("c", tokens=4, seconds=100),
            make_payment("d", tokens=3, seconds=140),
        ),
        [("c", ALICE, 4_000_000, 0, 2, 70), ("d", ALICE, 1_000_000, 2_000_000, 1, 100)],
    ),
    "recurring_payments": (
        landed(
            *[
                make_payment(f"b{time}", seconds=time)
                for time in (0, 3600, 7200, 11_160)
            ],
            *[
                make_payment(f"c{time}", receiver=CAROL, seconds=time)
                for time in (0, 3600, 7200, 11_161)
            ],
        ),
        [(ALICE, BOB, 1_000_000, 4, MONDAY, at(seconds=11_160), 3720)],
    ),
    "lookalike_zero_transfers": (
        landed(
            make_payment(1),
            *[
                make_payment(n, ALICE, BOB_LOOKALIKE, 0, block_number=n)
                for n in (100, 101)
            ],
        ),
        [("101", ALICE, BOB_LOOKALIKE, BOB, 1)],
    ),
    "freshness_check": (
        landed(
            make_payment(1, ingested_at=at(hours=2, seconds=600)),
            make_payment(2, ingested_at=at(hours=2, seconds=601)),
            make_payment(3, seconds=-1),
            chain_heads=[poll(2, None), poll(3, 1)],
        ),
        [(at(hours=2), 1, True), (at(hours=3), 0, False)],
    ),
    "ingestion_lag_by_day": (
        landed(
            *[
                make_payment(lag, ingested_at=at(seconds=lag))
                for lag in (-5, 10, 5400, 5401)
            ],
            make_payment(10),
        ),
        [(DAY_1, 4, 10, 5401, 5401, 5401, 1)],
    ),
    "duplicate_event_ids": (
        landed(
            make_payment(1),
            make_payment(1, ALICE.upper()),
            make_payment(1, tokens=2),
            make_payment(2),
            make_payment(2, tokens=0),
        ),
        [("1", 3, 2, ONE_AM, ONE_AM)],
    ),
    "raw_integrity_audit": (
        landed(
            make_payment(make_event_id("0xfeed", 0)),
            *[transfer("x", "0x1", time=EPOCH, log_index=1)] * 2,
        ),
        [("x", rule, 2) for rule in ("id_mismatch", "malformed_address", "undated")],
    ),
    "replay_inflation_by_day": (
        landed(make_payment(1), make_payment(2), make_payment(2, seconds=86_400)),
        [(DAY_1, 2, 2, 1, 1, 0.5), (DAY_2, 1, 1, 1, 1, 0)],
    ),
    "topic_order_audit": (
        landed(
            transfer_messages=[
                message(n, payload(block_number=block))
                for n, block in enumerate([9, 9, 4, 7])
            ]
            + [message(4, "{", msg_key=None)]
        ),
        [(0, 5, 1, 1, 4, 2, 5)],
    ),
    "reconcile_source_to_target": (
        landed(
            make_payment(1, log_index=1),
            *[
                make_payment(block, tx_hash=str(block), block_number=block)
                for block in (104, 105)
            ],
            rpc_responses=[reply(1, [log("0xFEED"), log("0xfeed"), log("missing")])],
        ),
        [(1, 100, 104, 2, 2, 1, 1, False)],
    ),
    "feed_agreement": (
        landed(
            make_payment("x", ALICE.upper(), tokens=2),
            transfer_messages=[message(0, payload("x"))],
        ),
        [
            (feed, field, 1, *((1, "x") if field == "amount_raw" else (0, None)))
            for feed in ("history", "topic")
            for field in "amount_raw block_number block_timestamp from_address to_address".split()
        ],
    ),
    "hourly_run_coverage": (
        landed(
            *[make_payment(block, block_number=block) for block in (100, 101, 102)],
            chain_heads=[poll(1, 100), poll(2, 7302), poll(3, 14_502)],
        ),
        [(ONE_AM, 0, 100, 0, 0, 0), (at(hours=2), 102, 7302, 1, 0, 1)]
        + [(at(hours=3), 7302, 14_502, 0, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> list[tuple]:
        return collect_sorted_tuples(
            get_all_queries()[name](
                spark, write_data_folder(root / name, **CASES[name][0])
            )
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
