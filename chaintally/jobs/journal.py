"""Exactly-once loading of backfill ranges across failures and reruns.

A load is first staged outside the landing table. Recording its ranges commits it: those ranges are
never fetched again, and an interrupted run is recovered from the staged rows. Load IDs are unique,
so a run cannot overwrite data written by an earlier one.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chaintally.sources.folders import list_names, make_folder, remove_owned_folder
from chaintally.warehouse.failures import UNIT
from chaintally.warehouse.layout import Warehouse


@dataclass(frozen=True)
class LoadJournal:
    """Commit log for the loads of one ``source``. Supports only one writer at a time."""

    warehouse: Warehouse
    source: str

    def landed_ranges(self) -> DataFrame | None:
        """Recover interrupted loads and return all committed units, or None if no load committed."""
        table = self.warehouse.landed_ranges
        committed = {
            load
            for load in table.separate_loads()
            if load.startswith(f"{self.source}-")
        }
        for load_id in committed - set(list_names(table.spark, self._path("finished"))):
            self._finish(load_id)
        ranges = table.read().filter(col("source") == self.source).select(*UNIT.names)
        return ranges if committed else None

    def land(self, ranges: DataFrame, validated_logs: DataFrame) -> str:
        """Stage, commit and write the logs for ``ranges`` as a new load, and return its ID."""
        load_id = f"{self.source}-{uuid.uuid4().hex}"
        validated_logs.write.parquet(self._path(load_id))
        units = ranges.withColumn("source", lit(self.source))
        self.warehouse.landed_ranges.append(units, load_id)
        self._finish(load_id)
        remove_owned_folder(self.warehouse.spark, self._path(load_id))
        return load_id

    def _finish(self, load_id: str) -> None:
        spark = self.warehouse.spark
        self.warehouse.land_logs(
            spark.read.parquet(self._path(load_id)), self.source, load_id
        )
        make_folder(spark, self._path(f"finished/{load_id}"))

    def _path(self, name: str) -> str:
        return f"{self.warehouse.root}/backfills/{name}"
