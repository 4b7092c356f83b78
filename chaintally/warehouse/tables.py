"""Parquet tables with an explicit schema, a partition layout and idempotent writes."""

import math
import re
import sys
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    format_string,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from chaintally.concurrency import run_together
from chaintally.functions.times import in_period, utc_month
from chaintally.operators.frames import (
    distinct_values,
    empty_frame,
    isin_names,
    union_all,
)
from chaintally.schemas import INT, STRING, schema
from chaintally.sources.folders import exists, list_names, matching, remove_owned_folder
from chaintally.warehouse.publishing import PublishedFolders

MONTH_COLUMN = "event_month"
LOAD_ID_COLUMN = "load_id"

# Spark keeps old files until commit only in partitioned tables, so every table has a partition.
_SINGLE_PARTITION = "content"

# Target size per compaction sort task. Row count matters too, as data may be highly compressed.
SLICE_BYTES = 64 << 20
SLICE_ROWS = 500_000

_FILE, _SLICE = "merged_file", "sorted_slice"


class Table:
    """A Parquet table that reads as empty until it is first written.

    ``month_of`` names a timestamp column whose UTC month becomes the leading partition column,
    ``event_month``. Rows are sorted by ``sort_by`` within each file. Writes never shuffle: a load
    spans few months, so each task writes few files, and a large month stays spread across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_schema: StructType,
        *,
        month_of: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.month_of = month_of
        self.schema = (
            schema(data_schema, **{MONTH_COLUMN: INT}) if month_of else data_schema
        )
        self.partition_by = (
            (MONTH_COLUMN, *partition_by) if month_of else tuple(partition_by)
        )
        self.partition_by = self.partition_by or (_SINGLE_PARTITION,)
        self.sort_by = tuple(sort_by)

    def read(self) -> DataFrame:
        """Read the table's current files. The result excludes rows appended later."""
        return self._scan([self.path] if exists(self.spark, self.path) else [])

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given month partitions without listing files in the others."""
        return self._scan(self._month_folders(months)).filter(
            col(MONTH_COLUMN).isin(list(months))
        )

    def read_period(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows in ``[since, until)``, scanning only the matching month partitions."""
        df = self._scan(self._month_folders(_month_key_range(since, until)))
        return filter_by_period(df, self.month_of, since, until)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.read().isEmpty()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is preserved if computing ``df`` fails."""
        self.replace_partitions(df, scope=self._stored_partitions())

    def replace_partitions(self, df: DataFrame, scope: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``scope``.

        ``scope`` holds values of the leading partition column. Spark commits the new files only
        after every task has finished, so a failed job leaves the old files intact, and ``df`` may
        be derived from the table itself.
        """
        df = self._with_month(df).withColumn(_SINGLE_PARTITION, lit("all"))
        if not scope:
            self._write(df)
            return

        leading_column, *subpartition_columns = self.partition_by
        observation = Observation()
        values = collect_set(leading_column).cast("array<string>")
        self._write(df.observe(observation, values.alias("values")))
        empty_df = empty_frame(self.spark, self.schema).drop(leading_column)
        for value in set(map(str, scope)) - set(observation.get["values"]):
            empty_df.write.mode("overwrite").partitionBy(*subpartition_columns).parquet(
                self._folder(value)
            )

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def _stored_partitions(self) -> list[str]:
        entries = (name.partition("=") for name in list_names(self.spark, self.path))
        return [value for column, _, value in entries if column == self.partition_by[0]]

    def _month_folders(self, months: Collection[int]) -> list[str]:
        return [
            self._folder(month)
            for month in self._stored_partitions()
            if int(month) in months
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(MONTH_COLUMN, utc_month(self.month_of))
            if self.month_of
            else df
        )

    def _write(self, df: DataFrame) -> None:
        df = df.select(*dict.fromkeys([*self.schema.names, *self.partition_by]))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.path)


def _to_month_key(timestamp: datetime) -> int:
    return int(timestamp.astimezone(UTC).strftime("%Y%m"))


def _month_key_range(since: datetime | None, until: datetime | None) -> range:
    return range(
        _to_month_key(since) if since else 0,
        _to_month_key(until) + 1 if until else sys.maxsize,
    )


def filter_by_period(
    df: DataFrame, column: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to rows in ``[since, until)``, pruning month partitions where available."""
    if MONTH_COLUMN in df.columns:
        months = _month_key_range(since, until)
        df = df.filter(col(MONTH_COLUMN).between(months.start, months.stop - 1))
    return df.filter(in_period(column, since, until))


@dataclass(frozen=True)
class MergeReport:
    """Counts of active data files before and after compaction.

    ``left_over`` lists superseded folders written by earlier runs. Readers skip them, and their
    owner is responsible for deleting them.
    """

    files_before: int
    files_after: int
    left_over: list[str]


class LoadTable(Table):
    """An append-only table partitioned by load id.

    A new load id appends rows. An existing id overwrites that load's previous output, so retrying
    a job or batch after a crash creates no duplicates. Different loads may be written concurrently.
    Old loads can be compacted into fewer files, after which writes with their ids are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_schema: StructType,
        *,
        month_of: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            schema(data_schema, **{LOAD_ID_COLUMN: STRING}),
            month_of=month_of,
            partition_by=[*partition_by, LOAD_ID_COLUMN],
            sort_by=sort_by,
        )
        self._merges = PublishedFolders(spark, f"{path}/_merged")
        self._written_here: set[str] = set()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as one load. A new, empty load writes no data files."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"A load id has only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        if self._merged_among([load_id]):
            return
        # A rerun that produces no rows must still clear the previous run's output.
        is_rerun = self.partition_by == (LOAD_ID_COLUMN,) and exists(
            self.spark, self._folder(load_id)
        )
        scope = [load_id] if is_rerun else []
        self.replace_partitions(df.withColumn(LOAD_ID_COLUMN, lit(load_id)), scope)
        self._written_here.add(load_id)

    def append_loads(self, df: DataFrame) -> None:
        """Write multiple loads in one pass, identified by the ``load_id`` column."""
        if self._merges.folders():
            df = df.join(self._merged_ids(), LOAD_ID_COLUMN, "left_anti")
        observation = Observation()
        self.replace_partitions(
            df.observe(observation, collect_set(LOAD_ID_COLUMN).alias("loads"))
        )
        self._written_here.update(observation.get["loads"])

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load without listing the files of other loads."""
        return self._scan(list(self._load_folders(load_id))).filter(
            col(LOAD_ID_COLUMN) == load_id
        )

    def read_merged(self) -> DataFrame:
        """Read the rows stored in compacted files."""
        merged_dfs = [
            self._merged_part(folder).read() for folder in self._merges.folders()
        ]
        return union_all([empty_frame(self.spark, self.schema), *merged_dfs])

    def separate_loads(self) -> set[str]:
        """Return the ids of loads that have not been compacted."""
        listed_ids = set(self._load_folders().values())
        return listed_ids - self._merged_among(listed_ids)

    def unknown_among(self, load_ids: Collection[str]) -> set[str]:
        """Return the ``load_ids`` missing from both the uncompacted and the compacted loads."""
        unlisted_ids = set(load_ids) - set(self._load_folders().values())
        return unlisted_ids - self._merged_among(unlisted_ids)

    def merge_loads(
        self,
        load_ids: Collection[str],
        file_bytes: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> MergeReport:
        """Compact loads into sorted files of about ``file_bytes``. Do not run concurrently.

        Rows are sorted in slices whose size grows with neither the input nor ``file_bytes``.
        A single commit marker switches readers from the load folders to the new files, so an
        interruption at any point neither loses nor duplicates rows.
        """
        files_before = self._count_files()
        pending_ids = set(load_ids) - self._merged_among(load_ids)
        if folders := [
            folder
            for folder, load_id in self._load_folders().items()
            if load_id in pending_ids
        ]:
            df = super()._scan(folders)
            files_df = self.spark.read.format("binaryFile").load(
                folders, recursiveFileLookup=True
            )
            total_bytes = files_df.agg(F.sum("length")).first()[0] or 1
            num_files = math.ceil(total_bytes / file_bytes)
            slices_per_file = math.ceil(
                max(total_bytes / SLICE_BYTES, df.count() / SLICE_ROWS) / num_files
            )
            month_columns = [MONTH_COLUMN] if self.month_of else []
            range_columns = dict.fromkeys(
                [*month_columns, *self.sort_by, *self.partition_by]
            )
            slices_df = transform(df).repartitionByRange(
                num_files * slices_per_file, *range_columns
            )
            with self._merges.draft() as draft_path:
                self._write_merged(slices_df, slices_per_file, draft_path)
                df.select(LOAD_ID_COLUMN).distinct().write.parquet(
                    f"{draft_path}/loads"
                )

        load_folders = self._load_folders()
        stale_folders = []
        merged_ids = self._merged_among(set(load_folders.values()))
        for folder, load_id in load_folders.items():
            if load_id in merged_ids and load_id in self._written_here:
                remove_owned_folder(self.spark, folder)
            elif load_id in merged_ids:
                stale_folders.append(folder)
        return MergeReport(files_before, self._count_files(), stale_folders)

    def _write_merged(
        self, slices_df: DataFrame, slices_per_file: int, draft_path: str
    ) -> None:
        """Sort each range partition of ``slices_df`` and write adjacent partitions to one file.

        Each file is written by a single task, which only concatenates the sorted slices.
        """
        merged_table = self._merged_part(draft_path)
        if slices_per_file == 1:
            merged_table.replace(slices_df)
            return

        staging_path = f"{draft_path}/slices"
        staging_table = self._merged_part(staging_path, partition_by=[_FILE, _SLICE])
        partition_id = spark_partition_id()
        # Zero-pad the slice ids so that lexicographic path order matches row order.
        slice_columns = {
            _FILE: floor(partition_id / slices_per_file),
            _SLICE: format_string("%010d", partition_id),
        }
        staging_table.replace(slices_df.withColumns(slice_columns))
        partition_globs = [f"{column}=*" for column in staging_table.partition_by[:-1]]

        def write_file(folder: str) -> None:
            paths = sorted(matching(self.spark, f"{folder}/{_SLICE}=*/*.parquet"))
            # Scan each path separately to preserve order; a single scan would order files by size.
            df = union_all(staging_table._scan([path]) for path in paths).drop(
                MONTH_COLUMN
            )
            target_path = "/".join(
                [merged_table.path, *folder.split("/")[-len(partition_globs) :]]
            )
            df.coalesce(1).write.parquet(target_path)
            remove_owned_folder(self.spark, folder)

        folders = matching(self.spark, "/".join([staging_table.path, *partition_globs]))
        run_together(self.spark, *[partial(write_file, folder) for folder in folders])
        remove_owned_folder(self.spark, staging_path)

    def _count_files(self) -> int:
        unmerged_ids = self.separate_loads()
        folders = [
            folder
            for folder, load_id in self._load_folders().items()
            if load_id in unmerged_ids
        ]
        return len(self._scan(folders).inputFiles())

    def _load_folders(self, load_id: str = "*") -> dict[str, str]:
        """Map partition folders to load ids, for one load or (by default) all loads."""
        parent_globs = [f"{column}=*" for column in self.partition_by[:-1]]
        pattern = "/".join([self.path, *parent_globs, f"{LOAD_ID_COLUMN}={load_id}"])
        return {
            folder: folder.rpartition("=")[2]
            for folder in matching(self.spark, pattern)
        }

    def _merged_part(self, folder: str, partition_by: Sequence[str] = ()) -> Table:
        data_schema = StructType(
            [field for field in self.schema if field.name != MONTH_COLUMN]
        )
        layout = {
            "month_of": self.month_of,
            "partition_by": partition_by,
            "sort_by": self.sort_by,
        }
        return Table(self.spark, f"{folder}/rows", data_schema, **layout)

    def _merged_ids(self) -> DataFrame:
        manifest_paths = [f"{folder}/loads" for folder in self._merges.folders()]
        return self.spark.read.schema(f"{LOAD_ID_COLUMN} string").parquet(
            *manifest_paths
        )

    def _merged_among(self, load_ids: Collection[str]) -> set[str]:
        if not load_ids or not self._merges.folders():
            return set()
        return set(
            distinct_values(
                self._merged_ids().filter(isin_names(LOAD_ID_COLUMN, load_ids)),
                LOAD_ID_COLUMN,
            )
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        loads_df = super()._scan(folders)
        if not self._merges.folders():
            return loads_df
        merged_ids = self._merged_among(set(self._load_folders().values()))
        return union_all(
            [
                loads_df.filter(~isin_names(LOAD_ID_COLUMN, merged_ids)),
                self.read_merged(),
            ]
        )
