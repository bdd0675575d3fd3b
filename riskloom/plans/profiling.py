"""Data profiling and quality checks on the raw, unfiltered ledger."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import ledger
from riskloom.operators import exploration, quality
from riskloom.plans.inputs import read_raw_ledger
from riskloom.sources.store import Store
from riskloom.sources.tables import read_as_stored


def ledger_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data-quality checks, write their reports and return the summary."""
    return ledger.check_quality(
        read_as_stored(spark, data_dir, "ledger_rows"), Store(spark, output_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values and its numeric distribution or most frequent string value."""
    return quality.column_profile(read_raw_ledger(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments in the ledger."""
    return quality.duplicate_transactions(read_raw_ledger(spark, data_dir))


def account_prefix_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sender and recipient account types by transaction type."""
    return quality.account_prefix_crosstab(read_raw_ledger(spark, data_dir))


def balance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often balance changes reconcile with the amount, per transaction type."""
    return quality.balance_consistency(read_raw_ledger(spark, data_dir))


def flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the legacy rule's flag against the fraud label."""
    return quality.flag_crosstab(read_raw_ledger(spark, data_dir))


def followup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero amounts, very large payments, amounts exceeding the balance and other anomalies by type and class."""
    return quality.anomaly_counts(read_raw_ledger(spark, data_dir))


def fraud_by_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the hourly time series of transaction volume and fraud, and write its summary."""
    hourly_stats = exploration.fraud_by_step(read_raw_ledger(spark, data_dir))
    Store(spark, output_dir).write(
        "step_summary.json", exploration.step_summary(hourly_stats)
    )
    return hourly_stats


def step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours with transactions, with fraud and with only fraud, which shows why time is not used as a feature."""
    return exploration.step_summary(
        exploration.fraud_by_step(read_raw_ledger(spark, data_dir))
    )


def raw_fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which transaction types contain fraud, which determines the model's scope."""
    return exploration.raw_fraud_by_type(read_raw_ledger(spark, data_dir))


def amount_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of fraudulent and legitimate amounts."""
    return exploration.amount_quantiles_by_class(read_raw_ledger(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin fraudulent and legitimate amounts on a logarithmic scale."""
    return exploration.amount_histogram(read_raw_ledger(spark, data_dir))


def common_fraud_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent fraud amounts."""
    return exploration.common_fraud_amounts(read_raw_ledger(spark, data_dir))


def balance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each balance pattern per class."""
    return exploration.balance_patterns(read_raw_ledger(spark, data_dir))


def fraction_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the transaction amount as a fraction of the sender's balance, per class."""
    return exploration.fraction_moved(read_raw_ledger(spark, data_dir))
