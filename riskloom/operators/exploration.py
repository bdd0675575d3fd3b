"""Compare fraudulent and legitimate transactions in the raw ledger, before invalid rows are filtered out."""

from pyspark.sql import DataFrame

from riskloom.functions.ledger import DEST_STAYS_ZERO, IS_LABELLED
from riskloom.functions.numbers import is_finite, percent
from riskloom.functions.sql import literal
from riskloom.operators.analysis import fraud_rate_by_type, fraud_rates
from riskloom.operators.cleaning import nullify_non_finite_money
from riskloom.operators.distributions import describe, log_histogram
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import filter_by_matching_values
from riskloom.sources.scratch import materialise

BALANCE_PATTERN_CONDITIONS = {
    "origin_emptied": "new_balance_orig = 0",
    "full_balance_moved": "abs(amount - old_balance_orig) <= 1e-8 + 1e-5 * abs(old_balance_orig)",
    "origin_zero_before": "old_balance_orig = 0",
    "dest_zero_before_and_after": DEST_STAYS_ZERO,
}


def raw_fraud_by_type(ledger: DataFrame) -> DataFrame:
    """Compute fraud rates and shares per transaction type over all labelled rows, including invalid ones."""
    return fraud_rate_by_type(ledger.filter(f"type IS NOT NULL AND {IS_LABELLED}"))


def filter_types_with_fraud(ledger: DataFrame) -> DataFrame:
    """Keep the labelled rows of transaction types that contain fraud, so the classes are comparable."""
    return nullify_non_finite_money(
        filter_by_matching_values(
            ledger.filter(IS_LABELLED), ledger.filter("is_fraud = 1"), "type"
        )
    )


def _hourly_fraud_rates(ledger: DataFrame) -> DataFrame:
    return fraud_rates(ledger.filter(f"step IS NOT NULL AND {IS_LABELLED}"), "step")


def fraud_by_step(ledger: DataFrame) -> DataFrame:
    """Return hourly transaction and fraud counts, along with the median hourly fraud count."""
    hourly_stats = materialise(_hourly_fraud_rates(ledger))
    median = hourly_stats.selectExpr("median(fraud)").first()[0]
    return hourly_stats.selectExpr(
        "*",
        "fraud = transactions AS fraud_only",
        f"double({literal(median)}) AS median_fraud_per_step",
    )


def step_summary(hourly_stats: DataFrame) -> DataFrame:
    """Summarise the output of `fraud_by_step` in one row, counting hours with transactions, fraud and only fraud."""
    return hourly_stats.selectExpr(
        "count(*) AS steps_with_transactions",
        "count_if(fraud > 0) AS steps_with_fraud",
        "count_if(fraud_only) AS fraud_only_steps",
        "min(fraud) AS min_fraud_per_step",
        "max(median_fraud_per_step) AS median_fraud_per_step",
        "max(fraud) AS max_fraud_per_step",
    )


def amount_quantiles_by_class(ledger: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quantiles of the amount per class, including the upper tail."""
    amounts = filter_types_with_fraud(ledger).selectExpr("is_fraud", "amount AS value")
    column_renames = {
        "n": "transactions",
        "min_value": "min_amount",
        "max_value": "max_amount",
    }
    return describe(amounts, ["is_fraud"], (25, 50, 75, 95, 99)).withColumnsRenamed(
        column_renames
    )


def amount_histogram(ledger: DataFrame, bins: int = 59) -> DataFrame:
    """Compute a histogram of amounts per class, using shared logarithmic bins."""
    amounts = filter_types_with_fraud(ledger).selectExpr("is_fraud", "amount AS value")
    return log_histogram(amounts, "is_fraud", bins, "transactions")


def common_fraud_amounts(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent fraud amounts, which reveal transaction caps. Ties go to the smaller amount."""
    frauds = ledger.filter(
        f"is_fraud = 1 AND type IS NOT NULL AND {is_finite('amount')}"
    )
    top_amounts = (
        aggregate(frauds, ["amount"], "-count(*) AS rarity")
        .orderBy("rarity", "amount")
        .limit(limit)
    )
    ranked = top_amounts.selectExpr(
        "posexplode(sort_array(collect_list(struct(rarity, amount)))) AS (place, entry)"
    )
    return ranked.selectExpr(
        "place + 1 AS position", "entry.amount", "-entry.rarity AS frauds"
    )


def balance_patterns(ledger: DataFrame) -> DataFrame:
    """Compute the percentage of transactions in each class that match each balance pattern."""
    pct_exprs = (
        f"{percent(f'count_if({condition})', 'count(*)')} AS {name}_pct"
        for name, condition in BALANCE_PATTERN_CONDITIONS.items()
    )
    return aggregate(
        filter_types_with_fraud(ledger),
        ["is_fraud"],
        "count(*) AS transactions",
        *pct_exprs,
    )


def fraction_moved(ledger: DataFrame) -> DataFrame:
    """Summarise the ratio of amount to the sender's opening balance per class. The ratio is capped at 10."""
    funded = filter_types_with_fraud(ledger).filter(
        "amount IS NOT NULL AND old_balance_orig > 0"
    )
    fractions = funded.selectExpr(
        "is_fraud", "least(try_divide(amount, old_balance_orig), 10D) AS value"
    )
    column_renames = {
        "n": "transactions",
        "min_value": "min_fraction",
        "max_value": "max_fraction",
    }
    return describe(fractions, ["is_fraud"]).withColumnsRenamed(column_renames)
