"""Build versioned marts, publish them atomically and expose the models by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from chaintally.concurrency import run_together
from chaintally.functions.amounts import total, sum_tokens
from chaintally.functions.times import utc_month
from chaintally.marts import models
from chaintally.operators.frames import union_all
from chaintally.quality.gates import require_valid_fact
from chaintally.schemas import INT, LONG, STRING, TRANSFER_COLUMNS, schema
from chaintally.warehouse.landing import HISTORY_FEED
from chaintally.warehouse.publishing import PublishedFolders
from chaintally.warehouse.tables import LOAD_ID_COLUMN, MONTH_COLUMN, Table

_FACT, _ZERO = "fct_transfers", "zero_transfers"
_COVERED_LOAD = schema(**{LOAD_ID_COLUMN: STRING}, landed_rows=LONG)


class MartVersion:
    """The fact, hourly and daily marts for one landing table snapshot, and its source ``loads``.

    The hourly and daily marts include the zero-amount transfers that the fact mart excludes. These
    are written to a sibling partition in the same pass as the fact mart, so the aggregate marts can
    read three columns from both partitions instead of deduplicating the landing table again.
    """

    def __init__(self, spark: SparkSession, path: str, number: int = 0) -> None:
        self.number = number
        self.transfers = Table(
            spark,
            f"{path}/transfers",
            schema(models.ENRICHED_TRANSFER, part=STRING, **{MONTH_COLUMN: INT}),
            partition_by=["part", MONTH_COLUMN],
            sort_by=["block_timestamp"],
        )
        self.fact = Table(
            spark,
            f"{path}/transfers/part={_FACT}",
            models.ENRICHED_TRANSFER,
            month_of="block_timestamp",
        )
        self.hourly = Table(
            spark,
            f"{path}/fct_hourly_activity",
            models.HOURLY_ACTIVITY,
            sort_by=["hour"],
        )
        self.daily = Table(
            spark, f"{path}/fct_daily_summary", models.DAILY_SUMMARY, sort_by=["day"]
        )
        self.loads = Table(spark, f"{path}/loads", _COVERED_LOAD)

    def covered(self, landed_df: DataFrame) -> DataFrame:
        """Filter landed rows to this version's loads; keep all if there is no load ID column."""
        if LOAD_ID_COLUMN not in landed_df.columns:
            return landed_df
        return landed_df.join(self.loads.read(), LOAD_ID_COLUMN, "left_semi")

    def read_models(self) -> dict[str, DataFrame]:
        """Return the five models, keyed by name."""
        enriched_df = self.transfers.read().drop("part", MONTH_COLUMN)
        return {
            "stg_transfers": enriched_df.select(*TRANSFER_COLUMNS),
            "int_transfers_enriched": enriched_df,
            "fct_transfers": self.fact.read().drop(MONTH_COLUMN),
            "fct_hourly_activity": self.hourly.read(),
            "fct_daily_summary": self.daily.read(),
        }

    def register_views(self) -> None:
        """Register each model by name as a temporary view for ``spark.sql`` and ``spark.table``."""
        for name, df in self.read_models().items():
            df.createOrReplaceTempView(name)

    def control_totals(self) -> DataFrame:
        """Return each model's row count, transfer count and volume. All volumes should match."""
        return union_all(
            _compute_control_totals(df).select(lit(name).alias("model"), "*")
            for name, df in self.read_models().items()
        )


class Marts:
    """The published mart versions under one directory. Each reader pins a single version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = PublishedFolders(spark, path)

    def current(self) -> MartVersion:
        """Return the latest version, or an empty version 0 if none has been published."""
        folders = [f"{self.path}/none", *self._versions.folders()]
        return MartVersion(self.spark, folders[-1], len(folders) - 1)

    def version(self, number: int) -> MartVersion:
        """Return a published version by its 1-based number."""
        folders = dict(enumerate(self._versions.folders(), start=1))
        return MartVersion(self.spark, folders[number], number)

    def rebuild(
        self,
        landed_df: DataFrame,
        *,
        tested: bool = False,
        dedupe: bool = True,
        approximate: bool = False,
    ) -> MartVersion:
        """Publish a version built from the full landing table and register its models as views.

        If ``tested`` is set, the written fact mart must pass its data tests or ``GateFailed`` is
        raised. Any failure leaves the current version unchanged.
        """
        with self._versions.draft() as folder:
            draft = MartVersion(self.spark, folder)
            enriched_df = models.int_transfers_enriched(
                models.stg_transfers(landed_df, dedupe)
            )
            part = when(col("amount_raw") != 0, _FACT).otherwise(_ZERO)
            output_df = enriched_df.withColumns(
                {"part": part, MONTH_COLUMN: utc_month("block_timestamp")}
            )
            load_id = (
                col(LOAD_ID_COLUMN)
                if LOAD_ID_COLUMN in landed_df.columns
                else lit(HISTORY_FEED)
            )
            loads_df = landed_df.groupBy(load_id.alias(LOAD_ID_COLUMN)).agg(
                count("*").alias("landed_rows")
            )
            draft.transfers.replace(output_df)
            self.summarize(draft, approximate)
            # Each step below costs another scan, so defer them until all three marts are written.
            if tested:
                require_valid_fact(draft.fact.read())
            draft.loads.replace(loads_df)
        published = self.current()
        published.register_views()
        return published

    def summarize(self, draft: MartVersion, approximate: bool) -> None:
        """Write a draft's hourly and daily marts from its stored transfers."""
        transfers_df = draft.transfers.read()
        # The tables sort each file on write. Rebalancing replaces the models' global sort, which
        # would recompute the final aggregation just to sample range boundaries.
        hourly_df = models.fct_hourly_activity(transfers_df, approximate).hint(
            "rebalance"
        )
        daily_df = models.fct_daily_summary(transfers_df, approximate).hint("rebalance")
        run_together(
            self.spark,
            lambda: draft.hourly.replace(hourly_df),
            lambda: draft.daily.replace(daily_df),
        )


def _compute_control_totals(model_df: DataFrame) -> DataFrame:
    if "transfer_count" in model_df.columns:
        transfer_count = total("transfer_count")
        volume = total("volume_tokens")
    else:
        transfer_count = count("*")
        volume = sum_tokens()
    return model_df.agg(
        count("*").alias("row_count"),
        transfer_count.alias("transfer_count"),
        volume.alias("volume_tokens"),
    )
