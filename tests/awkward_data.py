"""Synthetic dataset with frequent ties, boundary values and deliberately malformed payloads.

Values are sampled from small sets so that nearly every tie-breaker and inclusive bound in the
library is exercised by at least one row.
"""

import json
from datetime import timedelta
from random import Random

from chaintally.chain import DEFAULT_CONTRACT, TRANSFER_SIGNATURE, ZERO_ADDRESS
from chaintally.functions.times import EPOCH
from tests import builders as build
from tests.builders import ALICE, BOB, CAROL, at

_LOOKALIKE_ADDRESSES = [f"0xabcd{digit * 32}1234" for digit in "012"]
_ACCOUNTS = [
    ALICE,
    ALICE,
    ALICE.replace("a", "A"),
    BOB,
    CAROL,
    ZERO_ADDRESS,
    *_LOOKALIKE_ADDRESSES,
]
_MALFORMED_ACCOUNTS = ["0xabc", "", "0x￮", "0x\U0001fa99"]
_AMOUNTS = [
    0,
    0,
    1,
    125_000,
    9_499_999,
    9_500_000,
    9_999_999,
    10**7,
    10**8,
    10**11,
    2**64 + 1,
]
_SECONDS = [0, 1, 899, 900, 1800, 1801, 3599, 3600, 3601, 7200, 86_399]
_LAGS = [-1, 0, 600, 601, 5400, 5401, 7800, 7801, 7 * 86_400, 14 * 86_400]
_BLOCKS = [
    0,
    5,
    99,
    100,
    104,
    105,
    7199,
    7200,
    9000,
    12799,
    12800,
    29994,
    29995,
    29999,
    30000,
]
_BAD_HEX = [
    None,
    "",
    "0x",
    "0x1zz",
    " 0x1",
    "0x1\n",
    "-0x1",
    hex(2**32),
    hex(2**63),
    hex(2**64),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "raw_transfers": _generate_transfers(rng),
        "transfer_messages": _generate_messages(rng),
        "rpc_logs": [_generate_log(rng) for _ in range(150)] * 2,
        "block_headers": [_header(rng) for _ in range(25)] * 2,
        "rpc_responses": _generate_replies(rng),
        "indexer_pages": _generate_pages(rng),
        "chain_heads": _generate_polls(rng),
        "failure_lines": [
            {"line_text": _generate_failure_line(rng)} for _ in range(80)
        ],
        "address_labels": [_generate_label(rng) for _ in range(20)],
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_timestamp(rng: Random):
    return at(days=rng.choice([0, 1, 4, 5, 6, 7, 20]), seconds=rng.choice(_SECONDS))


def _random_account(rng: Random) -> str:
    return _maybe_edge_case(rng, rng.choice(_ACCOUNTS), _MALFORMED_ACCOUNTS)


def _random_tx_hash(rng: Random) -> str:
    return f"0x{rng.choice('aAb')}{rng.randrange(12)}"


def _fuzz_hex(rng: Random, number: int) -> str | None:
    encodings = [hex(number), f"0X{number:X}", f"{number:x}", f"0x{number:070x}"]
    return _maybe_edge_case(rng, rng.choice(encodings), _BAD_HEX)


def _generate_transfers(rng: Random) -> list[dict]:
    rows = []
    for _ in range(700):
        tx_hash = _random_tx_hash(rng)
        log_index = rng.randrange(12)
        timestamp = _random_timestamp(rng)
        row = build.transfer(
            _maybe_edge_case(
                rng,
                build.make_event_id(tx_hash, log_index),
                ["manual", "MANUAL", "x00", ""],
            ),
            _random_account(rng),
            _random_account(rng),
            rng.choice(_AMOUNTS),
            _maybe_edge_case(
                rng, timestamp, [EPOCH, EPOCH, EPOCH - timedelta(seconds=1)]
            ),
            tx_hash=tx_hash,
            log_index=log_index,
            block_number=rng.choice(_BLOCKS),
            ingested_at=timestamp + timedelta(seconds=rng.choice(_LAGS)),
        )
        rows += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.2:
            column = rng.choice(
                ["block_timestamp", "from_address", "to_address", "amount_raw"]
            )
            rows.append({**row, column: rng.choice(rows)[column]})
    return rows + _build_boundary_transfers()


def _build_boundary_transfers() -> list[dict]:
    """Build patterns just inside or outside each threshold, which random sampling would miss."""
    large_amount = 2 * 10**37 + 20
    rows = [
        build.transfer(
            "huge-in", ALICE, build.address(1), large_amount, at(days=9), block_number=1
        ),
        build.transfer(
            "huge-out",
            build.address(1),
            BOB,
            large_amount // 20 * 19,
            at(days=9, hours=1),
        ),
        build.transfer(
            "huge-short", build.address(1), BOB, large_amount // 20 * 19 - 1, at(days=9)
        ),
        build.transfer("moved", time=at(days=-40), ingested_at=at(days=-40)),
        build.transfer(
            "moved", amount=125_000, time=at(days=40), ingested_at=at(days=34)
        ),
    ]
    offsets_by_amount = {
        7: [0, 3600, 7200, 11_160],
        8: [0, 3600, 7200, 11_161],
        9: [0, 3599, 7198, 10_797],
    }
    for amount, offsets in offsets_by_amount.items():
        for index, offset in enumerate([*offsets, 0]):
            timestamp = at(seconds=offset)
            rows.append(
                build.transfer(f"{amount}-{index}", amount=amount, time=timestamp)
            )
    return rows


def _generate_log(rng: Random) -> dict:
    topics = [
        _maybe_edge_case(
            rng, TRANSFER_SIGNATURE, [TRANSFER_SIGNATURE.upper(), "0x00", None]
        ),
        *(
            _maybe_edge_case(
                rng, build.pad_address(_random_account(rng)), [None, "0xAB"]
            )
            for _ in range(3)
        ),
    ]
    epoch_seconds = int(_random_timestamp(rng).timestamp())
    return build.log(
        _maybe_edge_case(rng, _random_tx_hash(rng), [None]),
        log_index=_fuzz_hex(rng, rng.randrange(12)),
        block_number=_fuzz_hex(rng, rng.choice(_BLOCKS)),
        block_timestamp=rng.choice([_fuzz_hex(rng, epoch_seconds)] * 4 + [None, ""]),
        topics=_maybe_edge_case(rng, topics[:3], [None, [], topics[:2], topics]),
        log_data=_fuzz_hex(
            rng,
            _maybe_edge_case(
                rng, rng.choice(_AMOUNTS), [10**38, 2**256 - 1, 10**33 + 1]
            ),
        ),
        block_hash=rng.choice(["0xaa", "0xAA", "0xbb", None]),
        address=_maybe_edge_case(
            rng, DEFAULT_CONTRACT, [DEFAULT_CONTRACT.upper(), BOB, None]
        ),
        fetched_at=_random_timestamp(rng)
        + timedelta(microseconds=rng.choice([0, 0, 1, 999_999])),
    )


def _header(rng: Random) -> dict:
    return build.header(
        block_number=_fuzz_hex(rng, rng.choice(_BLOCKS)),
        block_timestamp=_fuzz_hex(rng, int(_random_timestamp(rng).timestamp())),
        block_hash=rng.choice(["0xaa", "0xBB", None]),
        fetched_at=at(days=rng.choice([0, 5]), seconds=rng.choice([0, 7200])),
    )


def _generate_replies(rng: Random) -> list[dict]:
    bad_bodies = [None, "", "<html>", '{"result":[']
    bad_bodies += ['{"result":[],"error":null}', '{"result":"[]"}']
    rows = []
    for request_id in range(50):
        for attempt in rng.sample(range(1, 5), rng.randint(1, 3)):
            start_block = rng.choice(_BLOCKS)
            logs = [_generate_log(rng) for _ in range(rng.randrange(5))]
            rows.append(
                build.reply(
                    request_id,
                    rng.choice([logs, logs, logs * 2, rng.choice(bad_bodies)]),
                    attempt,
                    start_block=start_block,
                    end_block=start_block + rng.choice([-1, 0, 4, 4, 4, 16, 300]),
                    http_status=_maybe_edge_case(rng, 200, [None, 399, 400, 503]),
                )
            )
    return rows


def _random_iso_timestamp(rng: Random) -> str | None:
    suffix = rng.choice(["", "Z", ".987654", ".5+05:30", "-08:00"])
    edge_cases = [
        None,
        "2025-02-30T00:00:00Z",
        "2025-01-27",
        "1969-12-31T23:59:59Z",
        "yesterday",
    ]
    return _maybe_edge_case(
        rng, _random_timestamp(rng).strftime("%Y-%m-%dT%H:%M:%S") + suffix, edge_cases
    )


def _fuzz_integer(rng: Random, number: int):
    return _maybe_edge_case(
        rng, rng.choice([number, str(number)]), [None, -1, 1.5, "n/a", 10**38, True]
    )


def _generate_pages(rng: Random) -> list[dict]:
    def generate_event() -> dict:
        log_row = _generate_log(rng)
        return build.event(
            log_row["tx_hash"],
            log_offset=_fuzz_integer(rng, rng.randrange(12)),
            block_height=_fuzz_integer(rng, rng.choice(_BLOCKS)),
            block_signed_at=_random_iso_timestamp(rng),
            raw_log_topics=log_row["topics"],
            raw_log_data=log_row["log_data"],
        )

    rows = []
    for scan_id in range(25):
        for page_number in range(5):
            events = [generate_event() for _ in range(rng.randrange(6))]
            body = build.page_body(
                events, rng.choice([True, True, None, "false", False])
            )
            edge_cases = [
                None,
                "{",
                {"data": None},
                {**body, "error": "busy"},
                {"items": 7},
                {"items": 0},
            ]
            body = _maybe_edge_case(rng, rng.choice([body, body["data"]]), edge_cases)
            status = _maybe_edge_case(rng, 200, [None, 399, 400])
            rows += _maybe_edge_case(
                rng, [build.page(scan_id, page_number, body, http_status=status)], [[]]
            )
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for index in range(1800):
        payload = build.payload(
            _maybe_edge_case(
                rng,
                build.make_event_id(_random_tx_hash(rng), rng.randrange(12)),
                ["manual", 7, None],
            ),
            block_number=rng.choice(_BLOCKS),
            block_timestamp=_maybe_edge_case(
                rng, int(_random_timestamp(rng).timestamp()), [0, 0, 2**32]
            ),
            from_address=_random_account(rng),
            amount_raw=_fuzz_integer(rng, rng.choice(_AMOUNTS)),
            ingested_at=_random_iso_timestamp(rng),
        )
        text = json.dumps(payload)
        rows.append(
            build.message(
                index // 3,
                _maybe_edge_case(
                    rng,
                    text,
                    [None, b"\xff", text[:-1], text + " x", f"[{text}]", "{}"],
                ),
                msg_partition=index % 3,
                msg_key=_maybe_edge_case(rng, payload["from_address"].encode(), [None]),
                appended_at=_random_timestamp(rng)
                + timedelta(microseconds=rng.choice([0, 999_999])),
            )
        )
    return rows + [build.message(0, None, msg_partition=5, msg_key=None)]


def _generate_polls(rng: Random) -> list[dict]:
    heads = [None, 104, 104, 99, 7300, 20_000, 19_000, 19_500, 30_000, None, 29_000]
    hours = sorted(
        rng.sample([0, 0.5, 1, 2, 3, 4, 24, 26, 96, 98, 120, 122, 168, 169, 170], 11)
    )
    return [
        *map(build.poll, hours, heads),
        {"polled_at": at(hours=5), "head_block": "0xzz"},
    ]


def _generate_failure_line(rng: Random) -> str:
    start_block = rng.randrange(0, 600, 5)
    block_range = _maybe_edge_case(
        rng,
        f"{start_block}-{start_block + rng.choice([-1, 3, 4, 4, 22])}",
        ["1-" + "9" * 19],
    )
    error = rng.choice(["", "timeout", "2025-01-27T00:00:00 blocks=1-999 error=quoted"])
    line = f"{_random_iso_timestamp(rng)} blocks={block_range} error={error}"
    return _maybe_edge_case(rng, line, ["", " " + line, line[:30], line.upper()])


def _generate_label(rng: Random) -> dict:
    return {
        "address": rng.choice([*_ACCOUNTS[:6], build.address(99)]),
        "label": rng.choice(["merchant", "Merchant", "bot", "unlabeled", None]),
        "labeled_at": at(days=rng.randrange(2)),
    }
