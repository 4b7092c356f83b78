"""End-to-end CLI tests, from ingesting recorded data to building the dashboard."""

from pathlib import Path

import pytest

from chaintally.catalog import get_all_queries
from chaintally.cli import NODE_URL_ENV_VAR, main
from tests.builders import log, poll, reply, transfer, write_data_folder
from tests.support import collect_sorted_tuples


@pytest.fixture
def recording(tmp_path):
    return write_data_folder(
        tmp_path / "recording",
        raw_transfers=[transfer("history")],
        rpc_logs=[log("live", 100)],
        rpc_responses=[reply(1, [log("backfilled")])],
        chain_heads=[poll(1, 105)],
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda *args: main(
        [*args, "--warehouse", str(tmp_path / "warehouse")], spark
    )


def test_dashboard_includes_all_ingestion_sources(
    spark, run, recording, tmp_path, capsys
):
    node_args = ("--recorded", recording)
    assert run("import-history", f"{recording}/raw_transfers.parquet") == 0
    assert run("produce", *node_args, "--start-block", "0", "--end-block", "100") == 0
    assert run("consume", "--drain") == 0
    assert run("stream", "hourly-rollup", "--drain") == 0
    assert run("follow-chain", *node_args, "--drain") == 0
    assert run("backfill-node", *node_args) == 0
    assert run("dashboard", "--output", str(tmp_path / "panels")) == 0

    metrics = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "panels")), "panel", "reading"
        )
    )
    assert len(metrics) == 13
    assert (metrics["total_transfers"], metrics["count_by_bucket"]) == (4, 3)

    assert run("sql", "SELECT tx_hash FROM fct_transfers") == 0
    assert "backfilled" in capsys.readouterr().out


def test_failed_freshness_check_returns_nonzero_exit_code(run, recording, caplog):
    assert (
        run("hourly-refresh", "--recorded", recording, "--now", "2025-06-01T00:00:00")
        == 1
    )
    assert "freshness gate failed" in caplog.text


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["produce", "--start-block", "5", "--end-block", "4"], "start <= end"),
        (["backfill-node", "--start-block", "5"], "--end-block"),
        (["ingest-latest"], NODE_URL_ENV_VAR),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, capsys, monkeypatch, words, complaint
):
    monkeypatch.delenv(NODE_URL_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run(*words)
    assert complaint in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, recording, capsys):
    assert main(["list-queries"]) == 0
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in get_all_queries())
    assert main(["query", "fct_transfers", "--data", recording], spark) == 0
    assert "history" in capsys.readouterr().out


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"- `{name}`: " not in readme] == []
