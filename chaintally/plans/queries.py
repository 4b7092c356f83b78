"""Build fetch plans from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.chain import BLOCKS_PER_SECOND
from chaintally.plans.polls import get_max_head, run_coverage
from chaintally.plans.recovery import parse_failure_lines, build_resume_plan, retry_plan
from chaintally.plans.spans import NODE_BACKFILL, preset_ranges
from chaintally.sources.tables import read_table


def block_range_plan(
    spark: SparkSession, data_dir: str, blocks_per_second: float = BLOCKS_PER_SECOND
) -> DataFrame:
    """Return the block ranges each ingest preset would request at the highest polled head."""
    head = get_max_head(read_table(spark, data_dir, "chain_heads"))
    return preset_ranges(spark, head, blocks_per_second)


def backfill_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges in the node backfill's lookback that have no successful RPC response."""
    head = get_max_head(read_table(spark, data_dir, "chain_heads"))
    return build_resume_plan(
        read_table(spark, data_dir, "rpc_responses"), NODE_BACKFILL.span(head)
    )


def retry_plan_from_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of ranges needed to retry every block in the failure log."""
    return retry_plan(parse_failure_lines(read_table(spark, data_dir, "failure_lines")))


def hourly_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlaps, gaps and missed transfers caused by the hourly runs' fixed lookback."""
    polls_df = read_table(spark, data_dir, "chain_heads")
    return run_coverage(polls_df, read_table(spark, data_dir, "raw_transfers"))
