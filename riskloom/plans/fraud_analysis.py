"""Descriptive fraud analysis over valid transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import analysis, sketches
from riskloom.plans.inputs import transactions


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total transaction count and amount, and the fraudulent share of each."""
    return analysis.dataset_overview(transactions(spark, data_dir))


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's fraud rate and its share of all transactions and all fraud."""
    return analysis.fraud_rate_by_type(transactions(spark, data_dir))


def amount_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraudulent and legitimate amounts within transfers and cash-outs."""
    return analysis.amount_profile_by_class(transactions(spark, data_dir))


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of transfers and cash-outs by amount band."""
    return analysis.fraud_rate_by_amount_band(transactions(spark, data_dir))


def fraud_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume, fraud and fraud-only hours by day."""
    return analysis.fraud_by_day(transactions(spark, data_dir))


def fraud_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume and fraud by hour of day."""
    return analysis.fraud_by_hour_of_day(transactions(spark, data_dir))


def top_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 fraudulent transactions by amount."""
    return analysis.top_fraud_transactions(transactions(spark, data_dir))


def existing_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the legacy rule's fraud flag, which is the baseline for the models."""
    return analysis.existing_rule_performance(transactions(spark, data_dir))


def full_balance_drain_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that flags payments equal to the sender's full balance."""
    return analysis.full_balance_drain_rule(transactions(spark, data_dir))


def origin_balance_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each category of sender balance mismatch."""
    return analysis.origin_balance_inconsistency(transactions(spark, data_dir))


def high_risk_pattern_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by whether the sender's balance is drained and whether the recipient's stays at zero."""
    return analysis.high_risk_pattern_matrix(transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per type and class in one scan, with a bounded rank error."""
    return sketches.amount_quantiles(transactions(spark, data_dir))
