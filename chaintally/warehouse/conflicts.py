"""Conflict resolution for events whose values differ between feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    concat_ws,
    inline,
    lower,
    size,
    struct,
    transform,
    when,
)

from chaintally.operators.frames import cached
from chaintally.operators.versions import latest_versions, version_rank
from chaintally.schemas import INT, STRING, TRANSFER, TRANSFER_COLUMNS, schema
from chaintally.warehouse.tables import Table

RESOLVED = schema(TRANSFER, winning_feed=STRING, feed_count=INT, disputed_fields=STRING)
CONFLICT = schema(TRANSFER, feed=STRING, disputed_fields=STRING)

_COMPARED_COLUMNS = [
    name for name in TRANSFER_COLUMNS if name not in ("event_id", "ingested_at")
]


def _find_disputed_fields(versions: Column) -> Column:
    """Return the comma-separated names of columns that differ, ignoring case in addresses."""

    def has_conflict(name: str) -> Column:
        values = versions[name]
        if name.endswith("_address"):
            values = transform(values, lambda address: lower(address))
        return size(array_distinct(values)) > 1

    return concat_ws(
        ",", *[when(has_conflict(name), name) for name in _COMPARED_COLUMNS]
    )


def _resolve_conflicts(landed: DataFrame) -> DataFrame:
    """Return one resolved row per event, with each feed's version in ``judged_claims`` on conflict."""
    candidates = col("claims")
    winner = col("winner")
    winning_candidates = F.filter(
        candidates, lambda candidate: candidate["version"] == winner
    )
    disputed = when(
        size(candidates) > 1, _find_disputed_fields(candidates["version"])
    ).otherwise("")

    def add_disputed_fields(candidate: Column) -> Column:
        differing_fields = _find_disputed_fields(array(winner, candidate["version"]))
        return candidate.withField("disputed_fields", differing_fields)

    is_disputed = col("disputed_fields") != ""
    # An event has one candidate per feed, so the collected arrays stay small.
    return (
        latest_versions(landed, ["event_id", "feed"])
        .groupBy("event_id")
        .agg(
            collect_list(struct("feed", version_rank().alias("version"))).alias(
                "claims"
            )
        )
        .withColumns(
            {"winner": array_max(candidates["version"]), "disputed_fields": disputed}
        )
        .select(
            "event_id",
            "winner.*",
            array_min(winning_candidates["feed"]).alias("winning_feed"),
            size(candidates).alias("feed_count"),
            "disputed_fields",
            when(is_disputed, transform(candidates, add_disputed_fields)).alias(
                "judged_claims"
            ),
        )
    )


class FeedResolution:
    """Stores one row per event in ``resolved`` and the conflicting versions in ``conflicts``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.resolved = Table(
            spark, f"{path}/resolved", RESOLVED, month_of="block_timestamp"
        )
        self.conflicts = Table(spark, f"{path}/conflicts", CONFLICT)

    def rebuild(self, landed: DataFrame) -> None:
        """Rebuild both tables from each feed's latest version, resolving to the latest overall."""
        with cached(_resolve_conflicts(landed)) as events:
            self.resolved.replace(events.drop("judged_claims"))
            self.conflicts.replace(
                events.select("event_id", inline("judged_claims"))
                .select("event_id", "version.*", "feed", "disputed_fields")
                .filter(col("disputed_fields") != "")
            )
