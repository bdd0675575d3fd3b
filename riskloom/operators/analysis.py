"""Fraud analysis of the published transactions by type, amount, time and balance pattern.

Queries that only count and sum also accept a pre-aggregated summary instead of transactions, so they can share one scan.
"""

from pyspark.sql import DataFrame

from riskloom.functions.ledger import (
    DAY,
    DEST_STAYS_ZERO,
    FRAUD_AMOUNT,
    IN_MODEL_SCOPE,
    MOVES_ENTIRE_BALANCE,
)
from riskloom.functions.numbers import to_cents, from_cents, money_sum, percent
from riskloom.functions.sql import alias_expressions
from riskloom.operators.frames import aggregate, with_totals

FRAUD_RATE = f"{percent('fraud', 'transactions', 4)} AS fraud_rate_pct"

# Exactly 10M gets its own band because payments are capped at that amount.
AMOUNT_BAND = """CASE
    WHEN amount < 1e4 THEN '1. under 10K'
    WHEN amount < 1e5 THEN '2. 10K to 100K'
    WHEN amount < 1e6 THEN '3. 100K to 1M'
    WHEN amount < 1e7 THEN '4. 1M to under 10M'
    WHEN amount = 1e7 THEN '5. exactly 10M'
    ELSE '6. over 10M' END"""

ORIGIN_BALANCE_STATE = """CASE
    WHEN abs(old_balance_orig - amount - new_balance_orig) <= 0.01D THEN '1. consistent (old - amount = new)'
    WHEN amount > old_balance_orig AND new_balance_orig = 0 THEN '2. amount exceeds balance, balance floored at 0'
    ELSE '3. other inconsistency' END"""

# Summary columns: each group's row count, and the derived columns that replace raw amounts and balances.
_GROUP_SIZE = "_group_size"
_PATTERN_EXPRESSIONS = {
    "_amount_band": AMOUNT_BAND,
    "_balance_state": ORIGIN_BALANCE_STATE,
    "_drains_origin": MOVES_ENTIRE_BALANCE,
    "_dest_stays_zero": DEST_STAYS_ZERO,
}
_ADDITIVE_MEASURES = {
    "_cents": to_cents("amount"),
    "_fraud_cents": to_cents(FRAUD_AMOUNT),
    "_known_amounts": "int(amount IS NOT NULL)",
}
_ROW_EXPRESSIONS = (
    _PATTERN_EXPRESSIONS
    | _ADDITIVE_MEASURES
    | {"_min_amount": "amount", "_max_amount": "amount"}
)


def hourly_summary(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate transaction counts by hour and class for the time-based queries."""
    return aggregate(transactions, ["step", "is_fraud"], f"count(*) AS {_GROUP_SIZE}")


def pattern_summary(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate by type, class, flag, amount band and balance pattern for queries on those dimensions."""
    return aggregate(
        transactions,
        [
            "type",
            "is_fraud",
            "is_flagged_fraud",
            *alias_expressions(_PATTERN_EXPRESSIONS),
        ],
        f"count(*) AS {_GROUP_SIZE}",
        *(f"sum({expr}) AS {name}" for name, expr in _ADDITIVE_MEASURES.items()),
        "min(amount) AS _min_amount",
        "max(amount) AS _max_amount",
    )


def _value(df: DataFrame, column: str) -> str:
    """Return the column name if `df` is a summary, otherwise the equivalent row-level expression."""
    return column if _GROUP_SIZE in df.columns else _ROW_EXPRESSIONS[column]


def _count_transactions(df: DataFrame, condition: str = "true") -> str:
    """Build a SQL expression counting transactions that match `condition`, for either row-level or summary input."""
    if _GROUP_SIZE in df.columns:
        return f"coalesce(sum(IF({condition}, {_GROUP_SIZE}, 0)), 0)"
    return f"count_if({condition})"


def fraud_rates(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the transaction count, fraud count and fraud rate, grouped by the key expressions."""
    return aggregate(
        df,
        keys,
        f"{_count_transactions(df)} AS transactions",
        f"{_count_transactions(df, 'is_fraud = 1')} AS fraud",
    ).selectExpr("*", FRAUD_RATE)


def dataset_overview(transactions: DataFrame) -> DataFrame:
    """Compute the total transaction count and amount, and the fraudulent share of each."""
    totals = transactions.selectExpr(
        f"{_count_transactions(transactions)} AS transactions",
        f"{_count_transactions(transactions, 'is_fraud = 1')} AS fraud",
        f"sum({_value(transactions, '_cents')}) AS all_cents",
        f"sum({_value(transactions, '_fraud_cents')}) AS fraud_cents",
    )
    return totals.selectExpr(
        "transactions",
        "fraud AS fraud_transactions",
        FRAUD_RATE,
        f"{from_cents('all_cents')} AS total_amount",
        f"{from_cents('fraud_cents')} AS fraud_amount",
        f"{percent('fraud_cents', 'all_cents', 4)} AS fraud_amount_pct",
    )


def fraud_rate_by_type(transactions: DataFrame) -> DataFrame:
    """Compute each transaction type's fraud rate and its share of total volume and total fraud."""
    return with_totals(
        fraud_rates(transactions, "type"), "transactions", "fraud"
    ).selectExpr(
        "* EXCEPT (total)",
        f"{percent('transactions', 'total.transactions', 2)} AS share_of_transactions_pct",
        f"{percent('fraud', 'total.fraud', 2)} AS share_of_fraud_pct",
    )


def amount_profile_by_class(transactions: DataFrame) -> DataFrame:
    """Compute amount statistics for fraudulent and legitimate transfers and cash-outs."""
    total_cents, non_null_count = (
        f"sum({_value(transactions, column)})"
        for column in ("_cents", "_known_amounts")
    )
    return aggregate(
        transactions.filter(IN_MODEL_SCOPE),
        ["type", "IF(is_fraud = 1, 'fraud', 'legitimate') AS class"],
        f"{_count_transactions(transactions)} AS transactions",
        f"{from_cents(f'try_divide({total_cents}, {non_null_count})')} AS avg_amount",
        f"round(min({_value(transactions, '_min_amount')}), 2) AS min_amount",
        f"round(max({_value(transactions, '_max_amount')}), 2) AS max_amount",
        f"{from_cents(total_cents)} AS total_amount",
    )


def fraud_rate_by_amount_band(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate per amount band for transfers and cash-outs."""
    return fraud_rates(
        transactions.filter(IN_MODEL_SCOPE),
        f"{_value(transactions, '_amount_band')} AS amount_band",
    )


def fraud_by_day(transactions: DataFrame) -> DataFrame:
    """Compute daily volume and fraud rate, with the number of active and fraud-only hours."""
    daily_counts = aggregate(
        fraud_rates(transactions, "step"),
        [f"{DAY} AS day"],
        "count(*) AS active_hours",
        "sum(transactions) AS transactions",
        "sum(fraud) AS fraud",
        "count_if(fraud = transactions) AS fraud_only_hours",
    )
    return daily_counts.selectExpr(
        "day", "active_hours", "transactions", "fraud", FRAUD_RATE, "fraud_only_hours"
    )


def daily_totals_by_type(transactions: DataFrame) -> DataFrame:
    """Compute total and fraudulent counts and amounts per day and type. Also supports streaming DataFrames."""
    return aggregate(
        transactions,
        [f"{DAY} AS day", "type"],
        "count(*) AS transactions",
        "count_if(is_fraud = 1) AS fraud",
        f"{money_sum('amount')} AS total_amount",
        f"{money_sum(FRAUD_AMOUNT)} AS fraud_amount",
    )


def fraud_by_hour_of_day(transactions: DataFrame) -> DataFrame:
    """Compute fraud counts and rates by hour of day, alongside legitimate volume for comparison."""
    return fraud_rates(transactions, "step % 24 AS hour_of_day").selectExpr(
        "*", "transactions - fraud AS legitimate"
    )


def top_fraud_transactions(transactions: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` largest fraudulent transactions by amount, breaking ties by ascending ID."""
    fraud_df = transactions.filter("is_fraud = 1").drop("is_fraud")
    return fraud_df.orderBy(
        ["amount", "transaction_id"], ascending=[False, True]
    ).limit(count)


def existing_rule_performance(transactions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the existing `is_flagged_fraud` rule."""
    counts = transactions.selectExpr(
        f"{_count_transactions(transactions)} AS everything",
        f"{_count_transactions(transactions, 'is_flagged_fraud = 1')} AS flagged",
        f"{_count_transactions(transactions, 'is_fraud = 1')} AS frauds",
        f"{_count_transactions(transactions, 'is_flagged_fraud = 1 AND is_fraud = 1')} AS caught",
    )
    return counts.selectExpr(
        "caught AS true_positives",
        "flagged - caught AS false_positives",
        "frauds - caught AS false_negatives",
        "everything - flagged - frauds + caught AS true_negatives",
        f"{percent('caught', 'flagged', 2)} AS precision_pct",
        f"{percent('caught', 'frauds', 2)} AS recall_pct",
    )


def full_balance_drain_rule(transactions: DataFrame) -> DataFrame:
    """Evaluate a rule that flags every full-balance drain. The fraud rate is its precision; the share of fraud is its recall."""
    pattern_expr = f"IF({_value(transactions, '_drains_origin')}, 'moves entire balance', 'other') AS pattern"
    rates = with_totals(
        fraud_rates(transactions.filter(IN_MODEL_SCOPE), pattern_expr),
        "transactions",
        "fraud",
    )
    return rates.selectExpr(
        "* EXCEPT (total)",
        f"{percent('fraud', 'total.fraud', 2)} AS share_of_fraud_pct",
    )


def origin_balance_inconsistency(transactions: DataFrame) -> DataFrame:
    """Compute counts and fraud rates by how the origin balance change reconciles with the transaction amount."""
    state_expr = f"{_value(transactions, '_balance_state')} AS origin_balance_state"
    return fraud_rates(transactions.filter(IN_MODEL_SCOPE), state_expr)


def high_risk_pattern_matrix(transactions: DataFrame) -> DataFrame:
    """Compute fraud rates by whether the origin account is drained and whether the destination balance stays at zero."""
    return fraud_rates(
        transactions.filter(IN_MODEL_SCOPE),
        f"int({_value(transactions, '_drains_origin')}) AS drains_origin",
        f"int({_value(transactions, '_dest_stays_zero')}) AS dest_stays_zero",
    )
