"""Analytics queries over the transfers in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import activity, addresses, approximate, history, patterns
from chaintally.marts.models import read_transfers
from chaintally.scratch import scratch_path
from chaintally.sources.tables import read_table
from chaintally.warehouse.tables import Table


def dim_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the address dimension under ``target``, or a scratch directory, and read it back."""
    labels = read_table(spark, data_dir, "address_labels")
    dimension = addresses.dim_addresses(read_transfers(spark, data_dir), labels)
    root = target or scratch_path(spark, "marts")
    table = Table(spark, f"{root}/dim_addresses", dimension.schema)
    table.replace(dimension)
    return table.read()


def address_label_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 label history with transfer totals per period, and read it back."""
    labels = read_table(spark, data_dir, "address_labels")
    periods = history.build_label_history(read_transfers(spark, data_dir), labels)
    root = target or scratch_path(spark, "marts")
    table = Table(spark, f"{root}/address_label_history", periods.schema)
    table.replace(periods)
    return table.read()


def fund_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each payment funded by earlier receipts, and its mean holding time."""
    return history.compute_holding_times(read_transfers(spark, data_dir))


def address_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inflow, outflow and running balance for each address."""
    return addresses.compute_daily_balances(read_transfers(spark, data_dir))


def counterparty_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow in each direction and the net position for addresses that pay each other."""
    return addresses.counterparty_netting(read_transfers(spark, data_dir))


def flows_between_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flows between address classes, such as from personal wallets to merchants."""
    labels = read_table(spark, data_dir, "address_labels")
    pre_dedup_transfers = read_transfers(spark, data_dir, dedupe=False)
    return addresses.flows_between_classes(
        read_transfers(spark, data_dir), labels, pre_dedup_transfers
    )


def daily_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of senders, receivers, active addresses and new addresses."""
    return activity.daily_participants(read_transfers(spark, data_dir))


def daily_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten senders by volume, with their rank on the previous day."""
    return activity.daily_top_senders(read_transfers(spark, data_dir))


def sender_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sender retention, with cohorts defined by the week of first payment."""
    return activity.build_retention_cohorts(read_transfers(spark, data_dir))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics of volume concentration across senders."""
    return activity.volume_concentration(read_transfers(spark, data_dir))


def mint_burn_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mints, burns and cumulative supply change."""
    return activity.mint_burn_supply(read_table(spark, data_dir, "raw_transfers"))


def hourly_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly transfer counts with their baseline, flagging outages and spikes."""
    return activity.detect_hourly_anomalies(read_transfers(spark, data_dir))


def transaction_net_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer, payee, gross value and net value of each transaction."""
    return patterns.transaction_net_payments(read_transfers(spark, data_dir))


def sender_velocity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's peak activity in a rolling hour, as a basis for velocity limits."""
    return patterns.find_velocity_peaks(read_transfers(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that forward nearly all of the sender's latest receipt within an hour."""
    return patterns.pass_through_transfers(read_transfers(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: a fixed amount paid to the same receiver at regular intervals."""
    return patterns.recurring_payments(read_transfers(spark, data_dir))


def lookalike_zero_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect address poisoning: zero-value transfers to a lookalike of a previous payee."""
    pre_dedup_transfers = read_transfers(spark, data_dir, dedupe=False)
    return patterns.lookalike_zero_transfers(
        read_transfers(spark, data_dir), pre_dedup_transfers
    )


def approx_unique_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per hour, per day and overall from stored hourly sketches."""
    table = Table(
        spark, scratch_path(spark, "sender-sketches"), approximate.HOURLY_SKETCH_SCHEMA
    )
    table.replace(
        approximate.build_hourly_sender_sketches(
            read_table(spark, data_dir, "raw_transfers")
        )
    )
    return approximate.estimate_unique_senders_by_grain(table.read())


def approx_rolling_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active addresses over the trailing 1, 7 and 14 days."""
    return approximate.estimate_rolling_active_addresses(
        read_table(spark, data_dir, "raw_transfers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of transfer amounts, which are robust to outliers."""
    return approximate.estimate_amount_quantiles(read_transfers(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter senders and receivers in the landing table, with estimated row counts."""
    return approximate.find_heavy_hitters(read_table(spark, data_dir, "raw_transfers"))
