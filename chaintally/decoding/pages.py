"""Parse paginated indexer responses and normalize their events to the node log schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    from_json,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    substring,
    to_json,
    unix_seconds,
    when,
)

from chaintally.decoding.replies import MAX_ERROR_BODY_CHARS
from chaintally.functions.amounts import total
from chaintally.functions.json_limits import rewrite_for_parser_limits
from chaintally.functions.numerals import parse_digits, long_to_hex
from chaintally.functions.strict_json import (
    has_fields,
    is_blank,
    is_json_object,
    mask_unreadable_integers,
    string_or_null,
)
from chaintally.functions.times import parse_iso_time
from chaintally.operators.frames import explode_alternatives, with_costly_columns
from chaintally.operators.skew import salted_join
from chaintally.scratch import checkpoint

ABORTED = "aborted"

_CONTENT_FIELDS_DDL = "items:array<string>, pagination:struct<has_more:variant>"
_PAGE_SCHEMA = (
    f"struct<error:variant, data:struct<{_CONTENT_FIELDS_DDL}>, {_CONTENT_FIELDS_DDL}>"
)
_PAGE_VARIANT_SCHEMA = "struct<data:struct<items:variant>, items:variant>"
_PAGE_STRING_SCHEMA = "struct<error:string, data:struct<items:string>, items:string>"
_EVENT_SCHEMA = (
    "tx_hash string, log_offset string, block_height string, block_signed_at string, "
    "raw_log_topics array<string>, raw_log_data string"
)


def _get_page_field(page: Column, field: str) -> Column:
    """Return a field from the page's ``data`` object, or from the top level if ``data`` is null."""
    return when(page["data"].isNull(), page[field]).otherwise(page["data"][field])


def judge_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate pages, replacing each body with ``items`` (JSON strings) and ``ending``.

    ``ending`` is ``empty_page`` or ``last_page`` if the scan ends normally, null if it continues,
    and ``aborted`` if the page failed. A failed page has no items, a ``reason`` and, where
    available, the indexer's error text in ``detail``.
    """
    text = col("text")
    page = col("page")
    status = col("http_status")
    masked_body = mask_unreadable_integers(col("body"), ["log_offset", "block_height"])
    sanitized = pages.withColumn("text", masked_body).withColumn(
        "text", rewrite_for_parser_limits(text)
    )
    parsed = with_costly_columns(sanitized, page=from_json(text, _PAGE_SCHEMA))

    items = _get_page_field(page, "items")
    string_fields = from_json(text, _PAGE_STRING_SCHEMA)
    items_variant = _get_page_field(from_json(text, _PAGE_VARIANT_SCHEMA), "items")
    failure_reason = (
        when(status.isNull(), "no_reply")
        .when(status >= 400, "http_error")
        .when(~is_json_object(text), "bad_json")
        .when(~is_blank(page["error"], string_fields["error"]), "api_error")
        .when(page["data"].isNull() & has_fields(text, "data"), "bad_result")
        .when(
            items.isNull()
            & ~is_blank(items_variant, _get_page_field(string_fields, "items")),
            "bad_result",
        )
    )
    reason = col("reason")
    ending = (
        when(reason.isNotNull(), ABORTED)
        .when(items.isNull() | (size(items) == 0), "empty_page")
        .when(
            to_json(_get_page_field(page, "pagination")["has_more"]) == "false",
            "last_page",
        )
    )
    error_message = string_or_null(
        from_json(text, "error_message variant")["error_message"]
    )
    detail = when(status >= 400, substring("body", 1, MAX_ERROR_BODY_CHARS))
    return (
        with_costly_columns(parsed, reason=failure_reason)
        .withColumns({"ending": ending, "items": when(reason.isNull(), items)})
        .withColumn("detail", detail.when(reason == "api_error", error_message))
        .drop("body", "text", "page")
    )


def find_scan_endings(validated_pages: DataFrame) -> DataFrame:
    """Return the ``end_page`` where pagination stops and its ``ending`` for each ``scan_id``.

    Pages are not traversed sequentially. Instead, page 0 and the successor of every fetched page
    are expected, and any expected page that is missing is marked as aborted. The scan ends at the
    lowest-numbered page with a non-null ``ending``.
    """

    def build_candidate(page: Column, is_present: bool) -> dict[str, Column]:
        return {"page": page, "present": lit(is_present)}

    page_number = col("page_number").cast("long")
    is_present = col("present")
    candidate_pages = explode_alternatives(
        build_candidate(page_number, True),
        build_candidate(page_number + 1, False),
        build_candidate(lit(0), False),
    )
    observed_ending = F.max(when(is_present, col("ending")))
    return (
        validated_pages.select("scan_id", "ending", candidate_pages)
        .filter(col("page") >= 0)
        .groupBy("scan_id", "page")
        .agg(
            when(bool_or(is_present), observed_ending)
            .otherwise(ABORTED)
            .alias("ending")
        )
        .filter(isnotnull("ending"))
        .groupBy("scan_id")
        .agg(
            min_by("ending", "page").alias("ending"),
            F.min("page").cast("int").alias("end_page"),
        )
    )


def filter_reachable_pages(pages: DataFrame, endings: DataFrame) -> DataFrame:
    """Return pages 0 through ``end_page`` for each scan in ``endings``."""
    end_pages = endings.select("scan_id", "end_page")
    return (
        salted_join(pages, end_pages, ["scan_id"], ["page_number"])
        .filter(col("page_number").between(0, col("end_page")))
        .drop("end_page")
    )


def with_end_page_details(endings: DataFrame, validated_pages: DataFrame) -> DataFrame:
    """Add the end page's block range, fetch time, HTTP status, reason and detail to each scan.

    If the end page is missing, the block range and fetch time come from the highest-numbered page.
    """
    is_end_page = col("page_number") == col("end_page")
    response = struct(
        "start_block",
        "end_block",
        "fetched_at",
        when(is_end_page, col("http_status")).alias("http_status"),
        when(is_end_page, col("reason")).otherwise("missing_page").alias("reason"),
        when(is_end_page, col("detail")).alias("detail"),
    )
    return (
        salted_join(
            validated_pages.drop("ending"), endings, ["scan_id"], ["page_number"]
        )
        .groupBy(*endings.columns)
        .agg(max_by(response, struct(is_end_page, "page_number")).alias("reply"))
        .select(*endings.columns, "reply.*")
    )


def summarize_scans(validated_pages: DataFrame) -> DataFrame:
    """Return each scan's ``ending``, ``end_page`` and total ``item_count`` through that page."""
    page_stats = checkpoint(
        validated_pages.select(
            "scan_id", "page_number", "ending", array_size("items").alias("size")
        )
    )
    endings = checkpoint(find_scan_endings(page_stats))
    reachable_pages = filter_reachable_pages(page_stats, endings)
    item_counts = reachable_pages.groupBy("scan_id").agg(
        total("size").alias("item_count")
    )
    return endings.join(item_counts, "scan_id", "left").fillna({"item_count": 0})


def extract_page_logs(validated_pages: DataFrame) -> DataFrame:
    """Explode items into logs, numbered from 1 within each page. Unparseable fields become null."""
    page_columns = ["scan_id", "page_number"]
    items = validated_pages.select(
        *page_columns, "fetched_at", posexplode("items").alias("index", "item")
    )
    event = col("event")
    events = with_costly_columns(
        items.withColumn("event", from_json("item", _EVENT_SCHEMA)),
        offset=parse_digits(event["log_offset"], "long"),
        height=parse_digits(event["block_height"], "long"),
        seconds=unix_seconds(parse_iso_time(event["block_signed_at"])),
    )
    return events.select(
        *page_columns,
        (col("index") + 1).alias("item_number"),
        event["tx_hash"].alias("tx_hash"),
        long_to_hex(col("offset")).alias("log_index"),
        long_to_hex(col("height")).alias("block_number"),
        long_to_hex(col("seconds")).alias("block_timestamp"),
        event["raw_log_topics"].alias("topics"),
        event["raw_log_data"].alias("log_data"),
        "fetched_at",
    )
