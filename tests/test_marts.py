"""Tests for mart builds, quality gates and dashboard result ordering."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from chaintally.functions.times import EPOCH
from chaintally.marts import dashboard, models, queries, store
from chaintally.marts.drill import FailingMarts
from chaintally.marts.incremental import IncrementalDailyMart
from chaintally.marts.store import Marts
from chaintally.quality.checks import find_fact_violations
from chaintally.quality.gates import GateFailed, validate_and_publish, check_freshness
from chaintally.streaming.drill import PlannedStop
from chaintally.warehouse.layout import Warehouse
from chaintally.warehouse.tables import Table
from tests.builders import MONDAY, address, at, make_dataframe, transfer
from tests.support import (
    list_data_files,
    data_folder,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.fct_hourly_activity, "hour", False),
        (queries.fct_daily_summary, "day", False),
        (queries.activity_by_hour_of_day, "hour_of_day", False),
        (queries.cumulative_volume, "day", False),
        (queries.daily_summary_table, "day", True),
        (queries.top_senders, "volume_tokens", True),
        (queries.top_receivers, "volume_tokens", True),
    ],
)
def test_results_are_sorted_in_display_order(spark, query, column, descending):
    values = [
        row[column] for row in collect_dicts(query(spark, data_folder("sf0.001")))
    ]
    assert values == sorted(values, reverse=descending)


def test_top_senders_breaks_ties_by_ascending_address(spark):
    fact_df = make_dataframe(spark, [transfer(n, address(n)) for n in range(12, 0, -1)])
    assert collect_sorted_tuples(dashboard.top_senders(fact_df), "sender") == [
        (address(n),) for n in range(1, 11)
    ]


def test_rebuild_replaces_marts_and_registers_all_model_views(spark, tmp_path):
    marts = Marts(spark, str(tmp_path))
    marts.rebuild(make_dataframe(spark, [transfer("gone", time=at(days=9))]))
    marts.rebuild(
        make_dataframe(
            spark, [transfer("paid"), transfer("paid"), transfer("zero", amount=0)]
        )
    )

    assert collect_sorted_tuples(spark.table("stg_transfers"), "event_id") == [
        ("paid",),
        ("zero",),
    ]
    assert (
        collect_sorted_tuples(spark.table("int_transfers_enriched"), "size_bucket")
        == [("micro",)] * 2
    )
    assert collect_sorted_tuples(spark.table("fct_transfers"), "event_id") == [
        ("paid",)
    ]
    assert collect_sorted_tuples(spark.table("fct_hourly_activity")) == [
        (MONDAY, 2, 1, 1)
    ]
    assert collect_sorted_tuples(spark.table("fct_daily_summary")) == [
        (MONDAY.date(), 2, 1, 1, 0.5)
    ]


def test_dashboard_filters_by_date_range(spark, tmp_path):
    def build_panels(rows: list[dict], *date_range: date) -> list[tuple]:
        marts = Marts(spark, str(tmp_path))
        marts.rebuild(make_dataframe(spark, rows))
        return collect_sorted_tuples(
            dashboard.build_all_panels(make_dataframe(spark, rows), marts, *date_range)
        )

    timestamps = [at(seconds=-1), MONDAY, at(days=1, seconds=-1), at(days=1)]
    rows = [
        transfer(n, amount=10**n, time=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    assert build_panels(rows, date(2025, 1, 27), date(2025, 1, 28)) == build_panels(
        rows[1:3]
    )


def test_single_day_dashboard_prunes_partitions_and_skips_unpublished_loads(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_history(
        make_dataframe(spark, [transfer(1), transfer(2, time=at(days=9))])
    )
    warehouse.marts.rebuild(warehouse.landing.read())
    warehouse.land(make_dataframe(spark, [transfer(3)]), "node", "after-the-rebuild")
    # Corrupt the other month's partition so the query fails unless it is pruned.
    for path in tmp_path.glob("**/event_month=202502/**/*.parquet"):
        path.write_bytes(b"not parquet")

    date_range = date(2025, 1, 27), date(2025, 1, 28)
    panels_df = dashboard.build_all_panels(
        warehouse.landing.read(), warehouse.marts, *date_range
    )
    metrics = dict(collect_sorted_tuples(panels_df, "panel", "reading"))
    assert metrics["total_transfers"] == metrics["count_by_bucket"] == 1


def test_rebuild_can_keep_duplicates_and_approximate_distinct_senders(spark, tmp_path):
    marts = Marts(spark, str(tmp_path))
    landing_df = make_dataframe(spark, [transfer(n, address(n)) for n in range(50)] * 2)
    marts.rebuild(landing_df, dedupe=False, approximate=True)
    assert collect_sorted_tuples(
        marts.current().daily.read(), "transfer_count", "unique_senders"
    ) == [(100, 50)]


def test_failed_quality_check_leaves_published_marts_unchanged(spark, tmp_path):
    marts = Marts(spark, str(tmp_path))
    marts.rebuild(make_dataframe(spark, [transfer("old")]), tested=True)
    published_files = list_data_files(tmp_path)
    with pytest.raises(GateFailed, match="unique_event_id") as exc_info:
        marts.rebuild(
            make_dataframe(spark, [transfer("new")] * 2), tested=True, dedupe=False
        )
    assert exc_info.value.stage == "quality"
    assert list_data_files(tmp_path) == published_files


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Table.replace call, keyed by table directory name."""
    plans, original_replace = {}, Table.replace

    def capture_plan_and_replace(table, df):
        plans[table.path.rpartition("/")[2]] = get_physical_plan(df)
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    return plans


def test_validation_and_load_counts_run_only_for_complete_builds(
    spark, tmp_path, monkeypatch, written
):
    validation_calls = []
    landing_df = make_dataframe(spark, [transfer(1)])
    monkeypatch.setattr(store, "require_valid_fact", validation_calls.append)
    with pytest.raises(PlannedStop):
        FailingMarts(spark, str(tmp_path)).rebuild(landing_df, tested=True)
    assert not validation_calls and list(written) == ["transfers"]

    Marts(spark, str(tmp_path)).rebuild(landing_df, tested=True)
    assert len(validation_calls) == 1 and "loads" in written


def test_summaries_are_written_sorted_without_range_partitioning(
    spark, tmp_path, written
):
    landing_df = make_dataframe(spark, [transfer(n, time=at(days=n)) for n in range(9)])
    version = Marts(spark, str(tmp_path)).rebuild(landing_df)
    for table, period_column in ((version.hourly, "hour"), (version.daily, "day")):
        periods = [row[period_column] for row in collect_dicts(table.read())]
        assert len(periods) == 9 and periods == sorted(periods)
    assert len(written) == 4 and "rangepartitioning" not in "".join(written.values())


def test_rebuild_accepts_duplicates_and_empty_input_but_rejects_null_ids(
    spark, tmp_path
):
    marts = Marts(spark, str(tmp_path))
    empty_version = marts.rebuild(make_dataframe(spark, []), tested=True)
    assert (
        empty_version.loads.is_empty()
        and empty_version.hourly.is_empty()
        and empty_version.daily.is_empty()
    )

    rows = [
        transfer(1),
        transfer(1),
        transfer(2, sender=None),
        transfer(3, amount=0, time=None),
    ]
    version = marts.rebuild(make_dataframe(spark, rows), tested=True)
    assert collect_sorted_tuples(version.loads.read()) == [("history", 4)]
    assert collect_sorted_tuples(version.hourly.read()) == [
        (None, 1, 0, 1),
        (MONDAY, 2, 2, 1),
    ]

    with pytest.raises(GateFailed, match="not_null_event_id"):
        marts.rebuild(
            make_dataframe(spark, [{**transfer(4), "event_id": None}]), tested=True
        )
    assert marts.current().number == version.number == 2


def test_quality_gate_publishes_only_valid_candidates_and_reports_violations(
    spark, tmp_path
):
    valid_df = models.fct_transfers(
        make_dataframe(spark, [transfer("a"), transfer("b")])
    )
    null_col = lit(None)
    invalid_df = (
        valid_df.union(
            valid_df.withColumns({"event_id": null_col, "size_bucket": null_col})
        )
        .union(
            valid_df.filter("event_id = 'a'").withColumn("size_bucket", lit("MICRO"))
        )
        .union(valid_df.filter("event_id = 'a'").withColumn("amount_raw", null_col))
    )
    target_table = Table(spark, str(tmp_path / "fact"), models.ENRICHED_TRANSFER)
    report_df = validate_and_publish(
        {"clean": valid_df, "faulty": invalid_df}, target_table
    )

    assert set(
        collect_sorted_tuples(report_df.filter("published"), "candidate", "failures")
    ) == {("clean", 0)}
    assert collect_sorted_tuples(
        report_df.filter("NOT published"), "test_name", "failures"
    ) == [
        ("accepted_size_bucket", 1),
        ("not_null_amount_raw", 1),
        ("not_null_event_id", 2),
        ("unique_event_id", 1),
    ]
    assert collect_sorted_tuples(target_table.read()) == collect_sorted_tuples(valid_df)
    assert collect_sorted_tuples(
        find_fact_violations(invalid_df)["unique_event_id"]
    ) == [("a", 3)]


def test_freshness_threshold_is_two_hours_inclusive(spark):
    landing = Warehouse.scratch(spark, make_dataframe(spark, [transfer(1)])).landing
    check_freshness(landing, at(hours=2))
    with pytest.raises(GateFailed) as exc_info:
        check_freshness(landing, at(hours=2, seconds=1))
    assert exc_info.value.stage == "freshness"


def test_incremental_refresh_overwrites_only_changed_partitions(spark, tmp_path):
    ingestion_time = at(days=30)
    existing_df = make_dataframe(
        spark,
        [
            transfer("repaired", time=EPOCH),
            transfer("moved away", time=at(days=1), ingested_at=MONDAY),
            transfer("moved away", time=at(days=2)),
            transfer(
                "stays", time=at(days=3), ingested_at=ingestion_time + timedelta(days=1)
            ),
        ],
    )
    incoming_df = make_dataframe(
        spark,
        [
            transfer("repaired", time=at(days=1), ingested_at=ingestion_time),
            transfer("stays", time=at(days=4), ingested_at=ingestion_time),
        ],
    )
    mart = IncrementalDailyMart(spark, str(tmp_path))
    mart.build(existing_df)
    unchanged_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "day=1970-01-01"
    )

    expected = collect_sorted_tuples(
        models.fct_daily_summary(models.stg_transfers(existing_df.union(incoming_df)))
    )
    for _ in range(2):
        assert mart.apply(existing_df, incoming_df) == [
            date(1970, 1, 1),
            date(2025, 1, 28),
        ]
        assert collect_sorted_tuples(mart.read()) == expected
    assert len(unchanged_files) == 2 and unchanged_files <= list_data_files(tmp_path)
