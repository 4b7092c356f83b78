"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from chaintally.catalog import get_all_queries
from chaintally.decoding.messages import judge_messages, extract_valid_transfers
from chaintally.sources.tables import read_table
from tests.support import data_folder, get_physical_plan


def plan(spark, query_name: str) -> str:
    return get_physical_plan(
        get_all_queries()[query_name](spark, data_folder("sf0.001"))
    )


def nodes(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "decode_transfer_logs",
        "scan_logs_by_range",
        "unpack_node_replies",
        "normalize_indexer_events",
    ],
)
def test_decoding_avoids_shuffles_and_python_udfs(spark, name):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", " ".join(nodes(plan(spark, name)))
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    validated_df = judge_messages(
        read_table(spark, data_folder("sf0.001"), "transfer_messages")
    )
    filtered_df = extract_valid_transfers(validated_df).where(
        "amount_raw > 0 AND log_index > 0"
    )
    # Expect one parse for every message, plus three checks for non-canonical JSON.
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(validated_df).count("from_json")
        == 4
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark):
    plan_text = plan(spark, "fct_transfers")
    assert nodes(plan_text).count("Exchange") == 1
    assert plan_text.index("partial_max") < plan_text.index("hashpartitioning(event_id")


def test_headline_kpis_prunes_scan_to_two_columns(spark):
    read_schema = "ReadSchema: struct<from_address:string,amount_raw:decimal(38,0)>"
    assert read_schema in plan(spark, "headline_kpis")


def test_hot_key_detection_does_not_repeat_deduplication(spark):
    plan_text = plan(spark, "flows_between_classes")
    assert "ReadSchema: struct<from_address:string>" in plan_text
    assert plan_text.count("hashpartitioning(event_id") == 1


def test_top_senders_avoids_global_sort(spark):
    plan_text = plan(spark, "top_senders")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_approx_heavy_addresses_does_not_shuffle_by_address(spark):
    assert not re.search(
        r"hashpartitioning\([^)]*address", plan(spark, "approx_heavy_addresses")
    )


@pytest.mark.parametrize(
    "name",
    [
        "freshness_check",
        "hourly_run_coverage",
        "reconcile_source_to_target",
        "pass_through_transfers",
        "lookalike_zero_transfers",
        "daily_top_senders",
    ],
)
def test_range_and_as_of_joins_avoid_cartesian_products_and_nested_loops(spark, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(spark, name))
