"""Tests for warehouse table layout and rerun idempotency."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from chaintally.functions.times import EPOCH
from chaintally.schemas import TRANSFER, TRANSFER_COLUMNS
from chaintally.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_path,
    scratch_scope,
    shared_root,
)
from chaintally.sources.tables import read_table
from chaintally.warehouse.canonical import CanonicalTable, compact
from chaintally.warehouse.landing import SORT_KEY, LandingTable
from chaintally.warehouse.layout import Warehouse
from chaintally.warehouse.rollups import Rollups
from chaintally.warehouse.tables import Table
from tests.builders import ALICE, BOB, address, at, make_dataframe, transfer
from tests.support import (
    list_data_files,
    data_folder,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)

FEBRUARY = at(days=5)


def assert_sorted_by_month(table_dir, months: set[int]) -> None:
    files = list_data_files(table_dir)
    partition_dirs = {path.relative_to(table_dir).parts[0] for path in files}
    assert partition_dirs == {f"event_month={month}" for month in months}
    for path in files:
        sort_keys = [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(SORT_KEY).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_landing_and_compacted_tables_are_partitioned_by_month_and_sorted(
    spark, tmp_path
):
    history_df = read_table(spark, data_folder("sf0.001"), "raw_transfers")
    landing = LandingTable(spark, str(tmp_path / "landing"))
    landing.land(history_df, "history", "first")
    compact(landing.read(), str(tmp_path))

    assert collect_sorted_tuples(
        landing.read(), *TRANSFER_COLUMNS
    ) == collect_sorted_tuples(history_df)
    for table in ("landing", "compacted_transfers"):
        assert_sorted_by_month(tmp_path / table, {197001, 202501, 202502, 202503})


def test_loads_append_idempotently_without_affecting_other_loads(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    landing.land(make_dataframe(spark, []), "node", "empty")
    assert landing.is_empty() and not list_data_files(tmp_path)

    landing.land(make_dataframe(spark, [transfer("a"), transfer("a")]), "node", "007")
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        landing.land(
            make_dataframe(spark, [transfer("a"), transfer("b", time=FEBRUARY)]),
            "topic",
            "7",
        )
    assert collect_sorted_tuples(landing.read(), "load_id", "event_id") == [
        ("007", "a"),
        ("007", "a"),
        ("7", "a"),
        ("7", "b"),
    ]
    assert initial_files <= list_data_files(tmp_path)


def test_read_period_prunes_month_partitions(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path))
    times = [EPOCH, at(days=5, seconds=-1), FEBRUARY, at(days=6)]
    rows = [transfer(n, time=time) for n, time in enumerate(times)]
    landing.land(make_dataframe(spark, rows), "node", "only")
    # Corrupt the other month partitions so the query fails if it reads any of them.
    for path in list_data_files(tmp_path) - list_data_files(
        tmp_path / "event_month=202502"
    ):
        path.write_bytes(b"not parquet")

    period_df = landing.read_period(FEBRUARY, at(days=6))
    assert collect_sorted_tuples(period_df, "event_id") == [("2",)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(block_timestamp",
        get_physical_plan(period_df),
    )


@pytest.mark.parametrize("month_of", ["block_timestamp", None])
def test_failed_replace_leaves_table_unchanged(spark, tmp_path, month_of):
    table = Table(spark, str(tmp_path), TRANSFER, month_of=month_of)
    table.replace(make_dataframe(spark, [transfer("old")]))
    replacement_df = make_dataframe(
        spark, [transfer("new", time=FEBRUARY)]
    ).repartition(2)
    failing_expr = raise_error("made-up failure").cast("string")
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(replacement_df.withColumn("tx_hash", failing_expr))
    assert collect_sorted_tuples(table.read(), "event_id") == [("old",)]

    table.replace(replacement_df)
    assert collect_sorted_tuples(table.read(), "event_id") == [("new",)]


def test_landing_unions_history_with_new_loads_without_copying(spark, tmp_path):
    history_df = make_dataframe(
        spark, [transfer("january"), transfer("february", time=FEBRUARY)]
    )
    landing = Warehouse(spark, str(tmp_path), history_df).landing
    assert not landing.is_empty() and not list_data_files(tmp_path)
    landing.land(
        make_dataframe(spark, [transfer("new", time=FEBRUARY)]), "node", "load"
    )
    actual = collect_sorted_tuples(landing.read_months([202502]), "event_id", "feed")
    assert actual == [("february", "history"), ("new", "node")]


def test_timestamp_repair_leaves_no_duplicate_in_old_partition(spark, tmp_path):
    table = CanonicalTable(spark, str(tmp_path / "canonical"))
    initial_df = make_dataframe(
        spark, [transfer("repaired", time=EPOCH), transfer("other", time=FEBRUARY)]
    )
    repair_df = make_dataframe(spark, [transfer("repaired", ingested_at=at(days=1))])

    assert table.merge(initial_df) == [197001, 202502]
    unaffected_files = list_data_files(tmp_path / "canonical" / "event_month=202502")
    assert table.merge(repair_df) == [197001, 202501]
    months = dict(collect_sorted_tuples(table.read(), "event_id", "event_month"))
    assert table.read().count() == 2 and months == {"other": 202502, "repaired": 202501}

    files = list_data_files(tmp_path)
    assert table.merge(repair_df) == table.merge(initial_df) == []
    assert unaffected_files <= files == list_data_files(tmp_path)


def test_rerun_completes_merge_interrupted_between_partitions(spark, tmp_path):
    table = CanonicalTable(spark, str(tmp_path / "canonical"))
    repair_df = make_dataframe(spark, [transfer("repaired", ingested_at=at(days=1))])
    table.merge(make_dataframe(spark, [transfer("repaired", time=EPOCH)]))
    table.replace_partitions(
        repair_df.selectExpr("*", "amount_raw * 0.000001 AS amount_tokens")
    )
    assert table.read().count() == 2

    table.merge(repair_df)
    assert collect_sorted_tuples(table.read(), "event_id", "event_month") == [
        ("repaired", 202501)
    ]


def test_merge_reads_only_ids_from_partitions_without_matching_keys(spark, tmp_path):
    table = CanonicalTable(spark, str(tmp_path / "canonical"))
    table.merge(make_dataframe(spark, [transfer("repaired", time=EPOCH)]))
    # Write an old partition with a numeric tx_hash so any scan of that column fails.
    corrupt_df = spark.range(3).selectExpr(
        "concat('old', id) AS event_id", "id AS tx_hash"
    )
    corrupt_df.write.parquet(f"{table.path}/event_month=202001")

    repair_df = make_dataframe(spark, [transfer("repaired", ingested_at=at(days=1))])
    assert table.merge(repair_df) == [197001, 202501]
    merged_df = table.read_months([197001, 202501])
    assert collect_sorted_tuples(merged_df, "event_id", "event_month") == [
        ("repaired", 202501)
    ]


def test_bootstrap_populates_only_empty_rollups(spark, tmp_path):
    rollups = Rollups(spark, str(tmp_path))
    assert rollups.bootstrap(make_dataframe(spark, [transfer(1)])) == ["hour", "day"]
    files = list_data_files(tmp_path)

    updated_df = make_dataframe(spark, [transfer(1), transfer(2)])
    assert rollups.bootstrap(updated_df) == []
    assert list_data_files(tmp_path) == files

    rollups.tables["day"].replace(rollups.tables["day"].read().limit(0))
    assert rollups.bootstrap(updated_df) == ["day"]
    assert collect_sorted_tuples(rollups.read(), "grain", "transfer_count") == [
        ("day", 2),
        ("hour", 1),
    ]


def test_refresh_aggregates_only_new_loads_and_counts_distinct_senders(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_history(
        make_dataframe(spark, [transfer(1), transfer(2, time=FEBRUARY)])
    )
    warehouse.rollups.refresh(warehouse.landing)
    initial_files = list_data_files(tmp_path / "rollups")

    new_rows = [transfer(3, ALICE, time=FEBRUARY), transfer(4, BOB, time=FEBRUARY)]
    warehouse.landing.land(make_dataframe(spark, new_rows), "topic", "later")
    for _ in range(2):
        warehouse.rollups.refresh(warehouse.landing)
    metrics = collect_sorted_tuples(
        warehouse.rollups.read(), "grain", "transfer_count", "unique_senders"
    )
    assert metrics == [("day", 1, 1), ("day", 3, 2), ("hour", 1, 1), ("hour", 3, 2)]
    assert initial_files and initial_files <= list_data_files(tmp_path)


def test_load_compaction_preserves_rows_and_replay_idempotency(spark, tmp_path):
    days = {"earlier-run": 0, "old": 1, "a-week-old": 2, "new": 9}
    loads = {
        name: make_dataframe(spark, [transfer(name, ingested_at=at(days=days[name]))])
        for name in days
    }
    warehouse = Warehouse(spark, str(tmp_path))
    Warehouse(spark, str(tmp_path)).land(loads["earlier-run"], "node", "earlier-run")
    for name in list(loads)[1:]:
        warehouse.land(loads[name], "node", name)

    report = warehouse.merge_old_loads()
    assert (report.files_before, report.files_after) == (4, 3)
    assert [folder.rpartition("=")[2] for folder in report.left_over] == ["earlier-run"]
    warehouse.land(loads["old"], "node", "old")
    assert not list(tmp_path.rglob("load_id=old"))
    assert warehouse.merge_old_loads().files_after == 3
    assert collect_sorted_tuples(warehouse.landing.read(), "event_id") == [
        (name,) for name in sorted(days)
    ]
    assert (
        collect_sorted_tuples(
            warehouse.rollups.read(), "transfer_count", "unique_senders"
        )
        == [(4, 1)] * 2
    )


def list_row_data_files(folder) -> set[Path]:
    """Return the data files, excluding the manifests of merged loads."""
    return {path for path in list_data_files(folder) if path.parent.name != "loads"}


@pytest.fixture
def two_loads(spark, tmp_path) -> LandingTable:
    """Land two loads over two months, with exact duplicates and half the rows from one sender."""
    rows = [
        transfer(n, ALICE if n % 2 else address(n), time=FEBRUARY if n % 5 else EPOCH)
        for n in range(600)
    ]
    landing = LandingTable(spark, str(tmp_path))
    load_id = when(col("event_id") < "4", "a").otherwise("b")
    landing.land_loads(make_dataframe(spark, rows + rows[:100]), "node", load_id)
    return landing


@pytest.mark.parametrize("limit", ["SLICE_BYTES", "SLICE_ROWS"])
@pytest.mark.parametrize("ranges", [1, 2])
def test_load_compaction_distributes_sort_across_tasks(
    two_loads, monkeypatch, limit, ranges
):
    original_rows = collect_sorted_tuples(two_loads.read())
    root = Path(two_loads.path)
    size_bytes = sum(path.stat().st_size for path in list_data_files(root))
    total = {"SLICE_BYTES": size_bytes, "SLICE_ROWS": len(original_rows)}[limit]
    monkeypatch.setattr(
        f"chaintally.warehouse.tables.{limit}", total // 12, raising=False
    )
    dataframe_cls = type(two_loads.read())
    original_sort = dataframe_cls.sortWithinPartitions
    partition_shares = []

    def record_skew_and_sort(df, *columns):
        partition_shares.append(largest_partition_share(df))
        return original_sort(df, *columns)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", record_skew_and_sort)
    report = two_loads.merge_loads({"a", "b"}, file_bytes=size_bytes // ranges + 1)

    assert max(partition_shares) < 0.2
    assert (
        collect_sorted_tuples(two_loads.read_merged())
        == collect_sorted_tuples(two_loads.read())
        == original_rows
    )
    # The month partition boundary splits one range into two files.
    assert len(list_row_data_files(root)) == report.files_after == ranges + 1
    assert_sorted_by_month(*root.glob("_merged/*/rows"), {197001, 202502})


def test_compaction_failure_after_sort_leaves_loads_unchanged(two_loads, monkeypatch):
    original_rows = collect_sorted_tuples(two_loads.read())
    files = list_data_files(two_loads.path)

    def fail_after_first_file(spark, first_write, *remaining_writes):
        first_write()
        assert (
            remaining_writes
            and collect_sorted_tuples(two_loads.read()) == original_rows
        )
        raise OSError("made-up failure")

    monkeypatch.setattr("chaintally.warehouse.tables.SLICE_ROWS", 200)
    monkeypatch.setattr(
        "chaintally.warehouse.tables.run_together", fail_after_first_file
    )
    with pytest.raises(OSError, match="made-up failure"):
        two_loads.merge_loads({"a", "b"}, file_bytes=1 << 20)
    assert (
        collect_sorted_tuples(two_loads.read()) == original_rows
        and list_data_files(two_loads.path) == files
    )


def test_rollup_compaction_with_distributed_sort_preserves_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chaintally.warehouse.tables.SLICE_ROWS", 1)
    rollups = Rollups(spark, str(tmp_path))
    rollups.bootstrap(
        make_dataframe(spark, [transfer(n, time=at(days=n)) for n in range(3)])
    )
    original_rows = collect_sorted_tuples(rollups.read())

    rollups.merge_loads({"history"}, file_bytes=1 << 20)
    assert (
        collect_sorted_tuples(rollups.read()) == original_rows
        and len(list_row_data_files(tmp_path)) == 2
    )
    assert [table.read_merged().count() for table in rollups.tables.values()] == [3, 3]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    materialize(spark.range(1), "scoped-outside")
    with scratch_scope(spark):
        materialize(spark.range(1), "scoped-inside")
    remaining_paths = Path(shared_root(spark)).glob("scoped-*")
    assert [path.name.split("-")[1] for path in remaining_paths] == ["outside"]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "table")
    second = scratch_path(spark, "table")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_root(session) == shared_root(session) == str(*tmp_path.iterdir())
