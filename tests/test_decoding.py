"""Tests for decoding logs, RPC responses, pages and messages. Corrupt payloads are synthetic."""

import json

from chaintally.chain import TRANSFER_SIGNATURE
from chaintally.decoding import headers, logs, messages, pages, reorgs, replies
from chaintally.functions.times import EPOCH
from chaintally.schemas import (
    BLOCK_HEADER,
    INDEXER_PAGE,
    LOG,
    LOG_PAYLOAD,
    MESSAGE,
    NODE_REPLY,
    TRANSFER_COLUMNS,
)
from tests.builders import (
    ALICE,
    BOB,
    MONDAY,
    at,
    event,
    make_dataframe,
    header,
    make_event_id,
    log,
    message,
    pad_address,
    page,
    page_body,
    payload,
    reply,
    transfer,
)
from tests.support import collect_dicts, collect_sorted_tuples

TOPICS = log()["topics"]


def test_decodes_log_to_typed_transfer(spark):
    uppercase_topics = [
        TRANSFER_SIGNATURE.upper(),
        pad_address(ALICE).upper(),
        pad_address(BOB).upper(),
        "0xextra",
    ]
    raw_log = log(
        "0xFEED",
        amount=10**38 - 1,
        topics=uppercase_topics,
        fetched_at=at(hours=1, seconds=0.9),
    )
    assert collect_dicts(
        logs.decode_transfers(make_dataframe(spark, [raw_log], LOG))
    ) == [
        transfer(
            make_event_id("0xFEED", 1), amount=10**38 - 1, tx_hash="0xFEED", log_index=1
        )
    ]


def test_missing_timestamp_defaults_to_epoch_unless_required(spark):
    logs_df = make_dataframe(spark, [log(block_timestamp=None)], LOG)
    assert collect_sorted_tuples(logs.decode_transfers(logs_df), "block_timestamp") == [
        (EPOCH,)
    ]
    assert collect_sorted_tuples(
        logs.validate_logs(logs_df, require_time=True), "reason"
    ) == [("missing_field",)]


def test_invalid_log_gets_first_matching_rejection_reason(spark):
    cases = [
        ({"topics": None}, "missing_field"),
        ({"topics": ["0x00", "0x01"]}, "too_few_topics"),
        ({"topics": ["0x00", *TOPICS[1:]], "log_data": None}, "not_transfer"),
        ({"topics": [None, *TOPICS[1:]]}, "not_transfer"),
        ({"topics": [*TOPICS[:2], None]}, "missing_field"),
        ({"log_index": None, "log_data": "0xzz"}, "missing_field"),
        ({"log_data": "0x"}, "bad_hex"),
        ({"block_timestamp": "", "amount": 10**38}, "bad_hex"),
        ({"amount": 10**38, "block": 2**63}, "amount_overflow"),
        ({"block": 2**63}, "out_of_range"),
        ({"log_index": hex(2**32)}, "out_of_range"),
    ]
    rows = [
        log(f"{index:02}", **overrides) for index, (overrides, _) in enumerate(cases)
    ]
    validated_df = logs.validate_logs(make_dataframe(spark, [*rows, log("good")], LOG))
    rejected = collect_sorted_tuples(
        logs.rejected_logs(validated_df), "tx_hash", "log_data", "reason"
    )
    assert rejected == [
        (row["tx_hash"], row["log_data"], reason)
        for row, (_, reason) in zip(rows, cases)
    ]
    assert collect_sorted_tuples(
        logs.select_valid_transfers(validated_df), "tx_hash"
    ) == [("good",)]


def test_fills_only_missing_timestamps_without_duplicating_logs(spark):
    raw_logs = [
        log("empty", block_timestamp="", block_number="0X0064"),
        log("null", block_timestamp=None),
        log("own", block_timestamp="0x7"),
        log("unknown", block=101, block_timestamp=None),
    ]
    valid_headers = [
        header(block_timestamp="0x1"),
        header(block_timestamp="0x2", fetched_at=at(hours=2)),
    ]
    invalid_header = header(block_timestamp="soon", fetched_at=at(hours=3))
    filled_df = headers.fill_missing_timestamps(
        make_dataframe(spark, raw_logs, LOG),
        make_dataframe(
            spark, [*valid_headers, *valid_headers, invalid_header], BLOCK_HEADER
        ),
    )
    assert collect_sorted_tuples(
        filled_df, "tx_hash", "block_timestamp", "time_source"
    ) == [
        ("empty", "0x2", "header"),
        ("null", "0x2", "header"),
        ("own", "0x7", "log"),
        ("unknown", None, "unresolved"),
    ]


def test_header_requests_use_batches_of_100_blocks(spark, as_on_a_cluster):
    logs_df = make_dataframe(
        spark, [log(block=3 * n, block_timestamp=None) for n in range(250)] * 2, LOG
    )
    batches_df = headers.with_request_batches(
        headers.find_blocks_missing_timestamps(logs_df)
    )
    assert collect_sorted_tuples(batches_df) == [
        (3 * n, 2, n // 100) for n in range(250)
    ]


def test_finality_depends_on_canonical_hash_and_confirmation_depth(spark):
    raw_logs = [
        log("deep", 90),
        log("remined", 91, block_hash="0xold"),
        log("remined", 92),
    ]
    logs_df = make_dataframe(spark, [*raw_logs, log("no header", 93)], LOG)
    headers_df = make_dataframe(
        spark, [header(block) for block in (90, 91, 92)], BLOCK_HEADER
    )
    finality_df = reorgs.with_finality(logs_df, headers_df, head=100, depth=10)
    assert collect_sorted_tuples(finality_df, "block_number", "finality") == [
        (90, "final"),
        (91, "orphaned"),
        (92, "pending"),
        (93, "unverified"),
    ]
    assert collect_sorted_tuples(
        reorgs.drop_orphaned_transfers(finality_df), "block_number"
    ) == [(90,), (92,), (93,)]
    assert ("final",) not in collect_sorted_tuples(
        reorgs.with_finality(logs_df, headers_df, head=None), "finality"
    )


def test_rpc_response_gets_first_matching_outcome(spark):
    cases = [
        (None, "{}", "no_reply"),
        (400, '{"result":[]}', "http_error"),
        (200, None, "bad_json"),
        (200, '{"result":[]} and more', "bad_json"),
        (200, '{"result":[],"error":null}', "rpc_error"),
        (200, '{"result":[],"\\u0065rror":{"a":1,"a":2}}', "rpc_error"),
        (200, '{"Result":[]}', "bad_result"),
        (200, '{"result":"[]"}', "bad_result"),
        (200, '{"result":{"error":1}}', "bad_result"),
        (399, '{"result":[],"Error":1}', "ok"),
    ]
    rows = [
        reply(n, body, http_status=status) for n, (status, body, _) in enumerate(cases)
    ]
    extracted_df = replies.extract_response_logs(
        replies.judge_replies(make_dataframe(spark, rows, NODE_REPLY)), True
    )
    expected = [(n, 0, outcome) for n, (_, _, outcome) in enumerate(cases)]
    assert (
        collect_sorted_tuples(extracted_df, "request_id", "item_number", "outcome")
        == expected
    )


def test_malformed_item_does_not_affect_other_items(spark):
    items = [
        {"transactionHash": "a"},
        7,
        None,
        {"topics": "none", "transactionHash": "d"},
    ]
    body = json.dumps({"result": items})
    validated_df = replies.judge_replies(
        make_dataframe(spark, [reply(1, body)], NODE_REPLY)
    )
    actual = collect_sorted_tuples(
        replies.extract_response_logs(validated_df), "item_number", "tx_hash"
    )
    assert actual == [(1, "a"), (2, None), (3, None), (4, "d")]


def test_page_body_determines_pagination_stop_reason(spark):
    items = {"items": [event()]}
    cases = [
        (page_body([event()], True), None),
        (items, None),
        ({**items, "pagination": {"has_more": "false"}}, None),
        ({**items, "pagination": {"has_more": 0}}, None),
        ({"data": {"pagination": [False], **items}}, None),
        ({**items, "pagination": {"has_more": False}}, "last_page"),
        ({"data": {}, **items}, "empty_page"),
        *[
            ({"error": falsy, **items}, None)
            for falsy in (None, False, 0, 0.0, "", [], {})
        ],
        *[
            ({"data": {"items": falsy}}, "empty_page")
            for falsy in (None, False, 0, "", [], {})
        ],
        *[
            ({"error": error, **items}, "aborted")
            for error in (True, 1, "false", [0], {"a": 0})
        ],
        *[({"data": data, **items}, "aborted") for data in (None, [], "", "{}", 0)],
        *[
            ({"data": {"items": invalid}}, "aborted")
            for invalid in ("[]", 1, True, {"a": 1})
        ],
        *[(text, "aborted") for text in (None, "[]", json.dumps(items) + ".")],
    ]
    rows = [page(scan_id, 0, body) for scan_id, (body, _) in enumerate(cases)]
    validated_df = pages.judge_pages(make_dataframe(spark, rows, INDEXER_PAGE))
    actual = [
        (cases[scan_id][0], stop_reason)
        for scan_id, stop_reason in collect_sorted_tuples(
            validated_df, "scan_id", "ending"
        )
    ]
    assert actual == cases


def test_scan_stops_at_first_terminal_or_missing_page(spark):
    has_more_body = page_body([event(), event()], True)
    last_body = page_body([event()], False)
    scans = {
        1: {0: has_more_body, 1: last_body, 2: has_more_body},
        2: {0: has_more_body, 2: last_body},
        3: {1: last_body},
        4: {0: has_more_body, 1: page_body([]), 2: None},
        5: {0: has_more_body},
    }
    rows = [
        page(scan_id, page_number, body)
        for scan_id in scans
        for page_number, body in scans[scan_id].items()
    ]
    assert collect_sorted_tuples(
        pages.summarize_scans(
            pages.judge_pages(make_dataframe(spark, rows, INDEXER_PAGE))
        )
    ) == [
        (1, "last_page", 1, 3),
        (2, "aborted", 1, 2),
        (3, "aborted", 0, 0),
        (4, "empty_page", 1, 2),
        (5, "aborted", 1, 2),
    ]


def test_normalizes_indexer_events_to_node_log_schema(spark):
    events = [
        event(),
        event(log_offset="01", block_signed_at="2025-01-27T02:00:00.9+02:00"),
        event(
            log_offset=1.0, block_height=2**63, block_signed_at="1969-12-31T23:59:59.5Z"
        ),
    ]
    validated_df = pages.judge_pages(
        make_dataframe(spark, [page(1, 0, page_body(events))], INDEXER_PAGE)
    )
    expected_log = {name: log()[name] for name in LOG_PAYLOAD.names}
    expected_with_nulls = expected_log | dict.fromkeys(
        ["log_index", "block_number", "block_timestamp"]
    )
    assert collect_dicts(
        pages.extract_page_logs(validated_df).select(*LOG_PAYLOAD.names)
    ) == [expected_log, expected_log, expected_with_nulls]


def test_messages_round_trip_exactly(spark):
    transfers = [
        transfer(
            'quote " slash \\ coin \U0001fa99', amount=10**38 - 1, log_index=2**32 - 1
        ),
        transfer("123", sender="0xAbC", amount=0, time=EPOCH, block_number=2**63 - 1),
    ]
    encoded = collect_dicts(messages.encode_messages(make_dataframe(spark, transfers)))
    assert [row["msg_key"] for row in encoded] == [ALICE.encode(), b"0xAbC"]
    assert json.loads(encoded[0]["msg_value"]) == payload(
        transfers[0]["event_id"], amount_raw=10**38 - 1, log_index=2**32 - 1
    )
    messages_df = make_dataframe(
        spark, [message(n, row["msg_value"]) for n, row in enumerate(encoded)], MESSAGE
    )
    decoded_df = messages.extract_valid_transfers(messages.judge_messages(messages_df))
    assert collect_dicts(decoded_df.select(*TRANSFER_COLUMNS)) == transfers


def test_message_gets_first_matching_validation_status(spark):
    text = json.dumps(payload())

    def append_fields(fields: str) -> str:
        return f"{text[:-1]}, {fields}}}"

    incomplete_payload = {
        name: value for name, value in payload().items() if name != "tx_hash"
    }
    invalid_amounts = [
        "null",
        "-1",
        "-0",
        "1.0",
        "1e3",
        "true",
        '"1 "',
        "[1]",
        "9" * 39,
        "9" * 1200,
    ]
    cases = {
        "valid": [
            f" \n{text}\t",
            payload(
                amount_raw="012",
                from_address="",
                ingested_at="1999-01-01T00:00:00.5-01:00",
            ),
            payload(memo={"amount_raw": -1, "text": "支払 " * 500}),
            '{"amount_raw": null, ' + text[1:],
        ],
        "not_object": [
            None,
            "{not-json",
            f"[{text}]",
            f"{text} end",
            text.replace('"', "'"),
            text.encode().replace(b"0xfeed", b"\xc3("),
        ],
        "missing_field": [
            "{}",
            incomplete_payload,
            {**incomplete_payload, "TX_HASH": "0x1", "amount_raw": None},
        ],
        "bad_value": [
            *[append_fields(f'"amount_raw": {amount}') for amount in invalid_amounts],
            *[payload(event_id) for event_id in (None, 7, True, ["a"], {"a": 1})],
            payload(log_index=2**32),
            payload(block_timestamp=2**32),
            payload(block_number=2**63),
            payload(ingested_at="2025-02-30T00:00:00"),
            payload(ingested_at=int(MONDAY.timestamp())),
        ],
    }
    expected = [(value, status) for status, values in cases.items() for value in values]
    messages_df = make_dataframe(
        spark, [message(n, value) for n, (value, _) in enumerate(expected)], MESSAGE
    )
    statuses = collect_sorted_tuples(
        messages.judge_messages(messages_df), "msg_offset", "verdict"
    )
    assert [(expected[offset][0], status) for offset, status in statuses] == expected


def test_deduplication_keeps_latest_message_per_event_and_flush(spark):
    event_ids = ["a", "b", "a", "a", None, "c"]
    messages_df = make_dataframe(
        spark,
        [message(n, payload(event_id)) for n, event_id in enumerate(event_ids)],
        MESSAGE,
    )
    valid_df = messages.extract_valid_transfers(messages.judge_messages(messages_df))
    deduplicated_df = messages.deduplicate_per_flush(valid_df, flush_size=3)
    assert collect_sorted_tuples(
        deduplicated_df, "flush_number", "event_id", "msg_offset", "copies"
    ) == [
        (0, "a", 2, 2),
        (0, "b", 1, 1),
        (1, "a", 3, 1),
        (1, "c", 5, 1),
    ]


def test_extra_field_size_does_not_affect_validation(spark):
    def make_nested_field(inner_json: str) -> str:
        return '"x":' + '[1,{"]":' * 3000 + inner_json + "}]" * 3000

    long_key_prefix = '"' + "n" * 50_001
    expected_validity = {
        '"x":-' + "9" * 1001 + "." + "0" * 1001: True,
        long_key_prefix + '":"v"': True,
        make_nested_field('"\\"["'): True,
        '"x":0' + "9" * 1001: False,
        long_key_prefix + '\\q":1': False,
        make_nested_field("[1,]"): False,
        make_nested_field("[][]"): False,
        make_nested_field("[}"): False,
        make_nested_field("1")[:-1]: False,
    }

    def run_validation(
        validate, make_row, schema, body: dict, key_column: str, is_valid_expr: str
    ) -> list[bool]:
        texts = [
            f"{json.dumps(body)[:-1]},{extra_field}}}"
            for extra_field in expected_validity
        ]
        validated_df = validate(
            make_dataframe(
                spark, [make_row(n, text) for n, text in enumerate(texts)], schema
            )
        )
        return [
            is_valid
            for _, is_valid in collect_sorted_tuples(
                validated_df.selectExpr(key_column, f"{is_valid_expr} AS good")
            )
        ]

    def make_first_page(scan_id: int, text: str) -> dict:
        return page(scan_id, 0, text)

    for case in (
        (
            messages.judge_messages,
            message,
            MESSAGE,
            payload(),
            "msg_offset",
            "verdict = 'valid'",
        ),
        (
            replies.judge_replies,
            reply,
            NODE_REPLY,
            {"result": []},
            "request_id",
            "outcome = 'ok'",
        ),
        (
            pages.judge_pages,
            make_first_page,
            INDEXER_PAGE,
            page_body([]),
            "scan_id",
            "reason IS NULL",
        ),
    ):
        assert run_validation(*case) == list(expected_validity.values())


def test_error_with_duplicate_keys_still_fails_page(spark):
    rows = [page(1, 0, '{"items":[],"error":{"a":1,"a":2},"error_message":"no\\nkey"}')]
    validated_df = pages.judge_pages(make_dataframe(spark, rows, INDEXER_PAGE))
    assert collect_sorted_tuples(validated_df, "ending", "reason", "detail") == [
        ("aborted", "api_error", "no\nkey")
    ]
