"""Table layout under the warehouse root folder."""

from __future__ import annotations

from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from chaintally.decoding.logs import (
    REJECTED_LOG_SCHEMA,
    select_valid_transfers,
    rejected_logs,
)
from chaintally.decoding.messages import REJECTED_MESSAGE_SCHEMA
from chaintally.marts.store import Marts
from chaintally.operators.frames import cached
from chaintally.schemas import BLOCK_RANGE
from chaintally.scratch import scratch_path
from chaintally.warehouse.failures import UNIT, FailureLedger
from chaintally.warehouse.landing import HISTORY_FEED, LandingTable
from chaintally.warehouse.rollups import Rollups
from chaintally.warehouse.tables import LoadTable, MergeReport, Table

MERGE_AFTER = timedelta(days=7)
MERGED_FILE_BYTES = 512 << 20


class Warehouse:
    """All tables that the jobs write. Each is created on first write.

    If ``history`` is given, the landing table is seeded with those rows without copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.landing = LandingTable(spark, f"{root}/raw_transfers", history)
        self.rejected_logs = LoadTable(
            spark, f"{root}/rejected_logs", REJECTED_LOG_SCHEMA
        )
        self.rejected_messages = LoadTable(
            spark, f"{root}/rejected_messages", REJECTED_MESSAGE_SCHEMA
        )
        self.failures = FailureLedger(spark, f"{root}/fetch_failures")
        self.landed_ranges = LoadTable(spark, f"{root}/landed_ranges", UNIT)
        self.rollups = Rollups(spark, f"{root}/rollups")
        self.marts = Marts(spark, f"{root}/marts")
        self._catching_up = Lock()
        self._is_caught_up = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, history: DataFrame | None = None
    ) -> Warehouse:
        """Create a warehouse in the shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"), history)

    def stream_path(self, name: str) -> str:
        """Return the folder for a streaming job's checkpoints and tables."""
        return f"{self.root}/streams/{name}"

    def open_ranges(self, source: str) -> Table:
        """Return the table of block ranges still missing after a source's last retry."""
        return Table(self.spark, f"{self.root}/open_ranges/{source}", BLOCK_RANGE)

    def open_failures(self) -> DataFrame:
        """Return the recorded failures whose request or scan has not landed since."""
        return self.failures.read().join(
            self.landed_ranges.read(), UNIT.names, "left_anti"
        )

    def land(self, transfers: DataFrame, feed: str, load_id: str) -> None:
        """Append a load to the landing table and update the rollups.

        The first call in a run also backfills loads that an earlier run landed but did not roll up.
        """
        with self._catching_up:
            if not self._is_caught_up:
                self.rollups.refresh(self.landing)
                self._is_caught_up = True
        self.landing.land(transfers, feed, load_id)
        self.rollups.add(self.landing.read_load(load_id))

    def merge_old_loads(
        self, max_age: timedelta = MERGE_AFTER, file_bytes: int = MERGED_FILE_BYTES
    ) -> MergeReport:
        """Compact old loads in the landing table and the rollups into fewer files."""
        self.rollups.refresh(self.landing)
        old_load_ids = self.landing.old_loads(max_age)
        self.rollups.merge_loads(old_load_ids, file_bytes)
        return self.landing.merge_loads(old_load_ids, file_bytes)

    def import_history(self, transfers: DataFrame) -> None:
        """Copy an earlier landing table into monthly partitions. The import is idempotent."""
        self.land(transfers, HISTORY_FEED, "import")

    def land_logs(self, classified_logs: DataFrame, feed: str, load_id: str) -> None:
        """Land a load's valid logs as transfers and quarantine the rejected ones."""
        with cached(classified_logs):
            self.rejected_logs.append(rejected_logs(classified_logs), load_id)
            self.land(select_valid_transfers(classified_logs), feed, load_id)
