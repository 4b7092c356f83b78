"""Quality gates that prevent stale or invalid data from being published."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from chaintally.operators.frames import literal_frame
from chaintally.quality.checks import count_failures
from chaintally.quality.freshness import MAX_EVENT_AGE
from chaintally.schemas import BOOLEAN, LONG, STRING, schema
from chaintally.warehouse.tables import Table

CONSUMER_GATE = "consumer"
FRESHNESS_GATE = "freshness"
QUALITY_GATE = "quality"
GATE_REPORT = schema(
    candidate=STRING, test_name=STRING, failures=LONG, published=BOOLEAN
)


class GateFailed(RuntimeError):
    """Raised to stop a job when the gate for ``stage`` fails."""

    def __init__(self, stage: str, detail: str) -> None:
        super().__init__(f"The {stage} gate failed: {detail}")
        self.stage = stage


def check_freshness(landing: Table, now: datetime) -> None:
    """Raise :class:`GateFailed` if no recent event has landed. Reads only the latest months."""
    cutoff = now - MAX_EVENT_AGE
    if landing.read_period(since=cutoff).isEmpty():
        raise GateFailed(
            FRESHNESS_GATE, f"no event since {cutoff.isoformat()} has landed"
        )


def require_valid_fact(fact: DataFrame) -> None:
    """Raise :class:`GateFailed` if the fact mart fails any data quality check."""
    failed_checks = [
        f"{name} ({count})" for name, count in count_failures(fact).items() if count
    ]
    if failed_checks:
        raise GateFailed(QUALITY_GATE, ", ".join(failed_checks))


def validate_and_publish(
    candidates: Mapping[str, DataFrame], target_table: Table
) -> DataFrame:
    """Validate each candidate fact mart in order, publish it if it passes, and report on all."""
    report_rows = []
    for candidate, fact in candidates.items():
        failures = count_failures(fact)
        passed = not any(failures.values())
        if passed:
            target_table.replace(fact)
        report_rows += [
            (candidate, name, count, passed) for name, count in failures.items()
        ]
    return literal_frame(target_table.spark, GATE_REPORT, report_rows)
