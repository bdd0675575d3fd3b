"""Investigation queries for account activity, transfer-to-cash-out chains and fraud rings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import accounts, chains, graph, sketches
from riskloom.plans.inputs import read_raw_ledger, transactions


def transfer_to_cashout_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers and cash-outs matched on amount and hour, grouped by the fraud label of each leg."""
    return chains.transfer_to_cashout_chains(transactions(spark, data_dir))


def chain_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the legs of fraud chains share an account or are only consecutive."""
    return chains.chain_linkage(transactions(spark, data_dir))


def chained_fraud_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fraudulent transfer was cashed out within the hour."""
    return chains.chained_fraud_transfers(read_raw_ledger(spark, data_dir))


def suspicious_destination_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 recipients by fraud count, which are likely mule accounts."""
    return accounts.suspicious_destination_accounts(transactions(spark, data_dir))


def suspicious_origin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 repeat senders by fraud involvement, which are likely repeat victims."""
    return accounts.suspicious_origin_accounts(transactions(spark, data_dir))


def account_activity(
    spark: SparkSession, data_dir: str, account: str | None = None
) -> DataFrame:
    """Return an account's full history in chronological order, defaulting to the most frequent recipient."""
    transactions_df = transactions(spark, data_dir)
    return accounts.account_activity(
        transactions_df,
        accounts.busiest_recipient(transactions_df) if account is None else account,
    )


def account_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare account reuse between fraudulent and legitimate transactions."""
    return accounts.account_reuse(read_raw_ledger(spark, data_dir))


def prior_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time sender and recipient history for each transaction."""
    return accounts.prior_account_activity(transactions(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group victims, mules and cash-out agents into rings (connected components of the fraud graph)."""
    return graph.fraud_rings(transactions(spark, data_dir))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds through subsequent transfers to every reachable account."""
    return graph.trace_fraud_funds(transactions(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and recipient counts per day and overall."""
    return sketches.distinct_accounts(transactions(spark, data_dir))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts that receive at least 0.2% of all transactions."""
    return sketches.heavy_hitter_recipients(transactions(spark, data_dir))
