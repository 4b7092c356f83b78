"""Fault injection for publishing: crash a rebuild midway and check what readers see."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chaintally.functions.amounts import total
from chaintally.marts.store import Marts, MartVersion
from chaintally.operators.frames import union_all
from chaintally.scratch import checkpoint
from chaintally.streaming.drill import PlannedStop
from chaintally.warehouse.landing import HISTORY_FEED, LandingTable


class FailingMarts(Marts):
    """Marts whose rebuild fails after writing the fact mart."""

    def summarize(self, draft: MartVersion, approximate: bool) -> None:
        """Raise a simulated crash instead of writing the summary marts."""
        raise PlannedStop("The fact mart is written, but the other two are not")


def _fact_control_totals(label: str, version: MartVersion) -> DataFrame:
    covered_rows = version.loads.read().agg(total("landed_rows")).first()[0]
    return (
        version.control_totals()
        .filter(col("model").startswith("fct_"))
        .select(
            lit(label).alias("reading"),
            col("model").alias("mart"),
            lit(version.number).alias("version"),
            lit(covered_rows).cast("long").alias("covered_rows"),
            "row_count",
            "transfer_count",
            "volume_tokens",
        )
    )


def simulate_publish_failure(
    first_load: DataFrame, second_load: DataFrame, landing: LandingTable, marts: Marts
) -> DataFrame:
    """Publish a version per load with a failed rebuild between; return the totals readers see."""
    landing.land(first_load, HISTORY_FEED, "earlier")
    first_version = marts.rebuild(landing.read(), tested=True)
    landing.land(second_load, HISTORY_FEED, "later")
    with suppress(PlannedStop):
        FailingMarts(marts.spark, marts.path).rebuild(landing.read(), tested=True)
    after_failure = checkpoint(_fact_control_totals("after_failure", marts.current()))
    marts.rebuild(landing.read(), tested=True)
    previous = _fact_control_totals("previous", marts.version(first_version.number))
    return union_all(
        [
            after_failure,
            _fact_control_totals("after_publish", marts.current()),
            previous,
        ]
    )
