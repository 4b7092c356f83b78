"""Parse ``eth_getLogs`` RPC responses, with one response per attempt to fetch a block range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    substring,
    when,
)

from chaintally.functions.json_limits import rewrite_for_parser_limits
from chaintally.functions.strict_json import has_fields, is_json_object, string_or_null
from chaintally.operators.frames import with_costly_columns
from chaintally.schemas import LOG, schema

# HTTP error bodies are truncated to this length in the detail column.
MAX_ERROR_BODY_CHARS = 500

# Maps each log column to its JSON-RPC field name.
_LOG_FIELD_MAPPING = {
    "tx_hash": "transactionHash",
    "log_index": "logIndex",
    "block_number": "blockNumber",
    "block_timestamp": "blockTimestamp",
    "topics": "topics",
    "log_data": "data",
    "block_hash": "blockHash",
    "address": "address",
}
_NODE_LOG_SCHEMA = schema(
    **{field: LOG[name].dataType for name, field in _LOG_FIELD_MAPPING.items()}
)


def judge_replies(replies: DataFrame) -> DataFrame:
    """Classify each response, replacing its body with an ``outcome`` and, if ``ok``, its ``items``.

    For failed responses, ``detail`` holds the node's error message, if any. Items are kept as JSON
    strings at this stage so that one malformed log does not affect the others in the response.
    """
    body, status = col("text"), col("http_status")
    error_type = (
        when(status.isNull(), "no_reply")
        .when(status >= 400, "http_error")
        .when(~is_json_object(body), "bad_json")
        .when(has_fields(body, "error"), "rpc_error")
    )
    result = from_json(body, "result array<string>")["result"]
    outcome = coalesce("fault", when(isnull("result"), "bad_result").otherwise("ok"))
    message = from_json(body, "error struct<message:variant>")["error"]["message"]
    detail = when(status >= 400, substring("body", 1, MAX_ERROR_BODY_CHARS))
    sanitized = replies.withColumn("text", rewrite_for_parser_limits(col("body")))
    return (
        with_costly_columns(sanitized, fault=error_type, result=result)
        .withColumns(
            {"outcome": outcome, "items": when(isnull("fault"), col("result"))}
        )
        .withColumn(
            "detail", detail.when(col("fault") == "rpc_error", string_or_null(message))
        )
        .drop("body", "text", "fault", "result")
    )


def select_final_attempts(
    classified_replies: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each request's first successful attempt, or its last attempt if none succeeded.

    Spark also applies the rank = 1 filter before the shuffle, so retries do not cause skew. Extra
    ``aggregates`` need every attempt of a request, so use them only when attempts are bounded.
    """
    success_order = when(col("outcome") == "ok", col("attempt")).asc_nulls_last()
    rank_window = Window.partitionBy("request_id").orderBy(
        success_order, desc("attempt")
    )
    request_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregate_columns = {
        name: column.over(request_window) for name, column in aggregates.items()
    }
    ranked = classified_replies.withColumns(
        {"rank": row_number().over(rank_window), **aggregate_columns}
    )
    return ranked.filter(col("rank") == 1).drop("rank")


def extract_response_logs(
    classified_replies: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per log: response columns, a 1-based ``item_number`` and unvalidated fields.

    With ``keep_empty``, a failed or empty response produces one row with ``item_number`` 0.
    """
    explode = posexplode_outer if keep_empty else posexplode
    reply_columns = [name for name in classified_replies.columns if name != "items"]
    items = classified_replies.select(
        *reply_columns, explode("items").alias("position", "item")
    )
    return with_costly_columns(items, log=from_json("item", _NODE_LOG_SCHEMA)).select(
        *reply_columns,
        coalesce(col("position") + 1, lit(0)).alias("item_number"),
        *[col("log")[field].alias(name) for name, field in _LOG_FIELD_MAPPING.items()],
    )
