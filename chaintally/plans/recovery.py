"""Resume and retry plans for interrupted backfills and failed block ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, regexp_extract

from chaintally.decoding.replies import judge_replies
from chaintally.functions.times import parse_iso_time
from chaintally.operators.frames import empty_frame, with_costly_columns
from chaintally.operators.ranges import uncovered_ranges, with_merged_start
from chaintally.plans.spans import NODE_BACKFILL, BlockSpan
from chaintally.schemas import BLOCK_RANGE

# Failure log line format: "<ISO time> blocks=<start>-<end> error=<anything>".
_FAILURE_LINE = r"\A([^ ]++) blocks=([0-9]{1,18})-([0-9]{1,18}) error="


def find_missing_ranges(
    spark: SparkSession, span: BlockSpan, landed_df: DataFrame | None
) -> DataFrame:
    """Return the parts of ``span`` not covered by any range in ``landed_df``."""
    if landed_df is None:
        return span.ranges(spark, span.end - span.start + 1)
    return uncovered_ranges(landed_df, span.start, span.end)


def build_resume_plan(
    responses_df: DataFrame,
    target_span: BlockSpan | None,
    range_size: int = NODE_BACKFILL.range_size,
) -> DataFrame:
    """Return target ranges with no successful response, with ``blocks`` and ``requests`` counts."""
    if target_span is None:
        missing_df = empty_frame(responses_df.sparkSession, BLOCK_RANGE)
    else:
        covered_df = judge_replies(responses_df).filter(col("outcome") == "ok")
        missing_df = uncovered_ranges(covered_df, target_span.start, target_span.end)
    return missing_df.withColumns(
        {
            "blocks": col("end_block") - col("start_block") + 1,
            "requests": expr(f"(end_block - start_block) div {range_size} + 1"),
        }
    )


def parse_failure_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``failed_at`` and the block range from failure log lines, dropping malformed ones."""
    time, start, end = (
        regexp_extract("line_text", _FAILURE_LINE, group) for group in (1, 2, 3)
    )
    parsed_df = with_costly_columns(
        lines_df,
        time=time,
        start_block=start.try_cast("long"),
        end_block=end.try_cast("long"),
    )
    return (
        parsed_df.select(
            parse_iso_time(col("time")).alias("failed_at"), *BLOCK_RANGE.names
        )
        .filter(isnotnull("failed_at"))
        .filter(col("start_block") <= col("end_block"))
    )


def retry_plan(failures_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent failed ranges, with the failure count and last failure time."""
    per_start_df = failures_df.groupBy("start_block").agg(
        F.max("end_block").alias("end_block"),
        count("*").alias("failures"),
        F.max("failed_at").alias("last_failed_at"),
    )
    return (
        with_merged_start(per_start_df)
        .groupBy(col("merged_start").alias("start_block"))
        .agg(
            F.max("end_block").alias("end_block"),
            F.sum("failures").alias("failures"),
            F.max("last_failed_at").alias("last_failed_at"),
        )
    )
