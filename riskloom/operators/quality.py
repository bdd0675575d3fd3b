"""Data quality reports for the raw ledger. They profile the data without dropping or modifying rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ledger import (
    DEST_STAYS_ZERO,
    IS_LABELLED,
    MONEY_COLUMNS,
    STEP_IN_RANGE,
)
from riskloom.functions.numbers import percent
from riskloom.functions.sql import inline_structs, literal, is_in, named_struct
from riskloom.operators.cleaning import nullify_non_finite_money
from riskloom.operators.distributions import exact_quantiles
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import lookup_join
from riskloom.sources.schemas import LEDGER_COLUMNS, PAYMENT_COLUMNS, PAYMENT_FIELDS
from riskloom.sources.scratch import materialise

TEXT_COLUMNS = tuple(field.name for field in PAYMENT_FIELDS if field.type == "string")
NUMERIC_COLUMNS = tuple(
    field.name for field in PAYMENT_FIELDS if field.type != "string"
)
PAYMENT_DEDUP_KEYS = ("step", "type", "amount", "name_orig", "name_dest")


def schema_report(ledger: DataFrame) -> dict:
    """Report missing and unexpected columns relative to the ledger schema, and the actual column types."""
    types = dict(ledger.dtypes)
    return {
        "missing_columns": [name for name in LEDGER_COLUMNS if name not in types],
        "unexpected_columns": [name for name in types if name not in LEDGER_COLUMNS],
        "column_types": types,
    }


def quality_summary(ledger: DataFrame) -> DataFrame:
    """Summarise row count, missing values, duplicates, class balance and invalid values as (section, metric, value)."""

    def count_where(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, copies, 0)), 0)"

    row_count = count_where("true")
    legit_count = count_where("is_fraud = 0")
    fraud_count = count_where("is_fraud = 1")
    sections = {
        "shape": {"rows": row_count},
        "missing": {name: count_where(f"{name} IS NULL") for name in PAYMENT_COLUMNS},
        "duplicates": {
            "duplicate_rows": f"{row_count} - count(*)",
            "duplicate_pct": f"coalesce({percent(f'{row_count} - count(*)', row_count, 4)}, 0)",
        },
        "classes": {
            "legitimate": legit_count,
            "fraud": fraud_count,
            "fraud_pct": f"coalesce({percent(fraud_count, f'{fraud_count} + {legit_count}', 4)}, 0)",
            "imbalance_ratio": f"try_divide(greatest({fraud_count}, {legit_count}), least({fraud_count}, {legit_count}))",
        },
        "impossible": {
            **{
                f"negative_{name}": count_where(f"{name} < 0") for name in MONEY_COLUMNS
            },
            "zero_amount": count_where("amount = 0"),
            "step_out_of_range": count_where(f"step IS NULL OR NOT {STEP_IN_RANGE}"),
        },
    }
    metric_structs = (
        named_struct(
            section=literal(section), metric=literal(metric), value=f"double({value})"
        )
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    )
    return aggregate(
        nullify_non_finite_money(ledger), PAYMENT_COLUMNS, "count(*) AS copies"
    ).selectExpr(inline_structs(metric_structs))


def column_profile(ledger: DataFrame) -> DataFrame:
    """Profile each payment column in one row: missing values, plus summary statistics (numeric) or the mode (string)."""
    df = nullify_non_finite_money(ledger)

    def unpivot(columns: Sequence[str], data_type: str) -> DataFrame:
        return df.selectExpr(
            inline_structs(
                named_struct(column_name=literal(name), value=f"{data_type}({name})")
                for name in columns
            )
        )

    def build_stats_struct(name: str) -> str:
        aggregations = {
            "mean": "avg",
            "stddev": "stddev_samp",
            "min_value": "min",
            "max_value": "max",
        }
        is_numeric = name in NUMERIC_COLUMNS
        return named_struct(
            column_name=literal(name),
            missing_count=f"count(*) - count({name})",
            missing_pct=percent(f"count(*) - count({name})", "count(*)", 4),
            **{
                stat: f"double({agg_func}({name}))" if is_numeric else "NULL"
                for stat, agg_func in aggregations.items()
            },
        )

    value_counts = aggregate(
        unpivot(TEXT_COLUMNS, "string").filter("value IS NOT NULL"),
        ["column_name", "value"],
        "count(*) AS uses",
    )
    text_stats = aggregate(
        value_counts,
        ["column_name"],
        "count(*) AS distinct_values",
        "min(struct(-uses AS rarity, value)).value AS top_value",
        "max(uses) AS top_count",
    )
    is_text = is_in("column_name", TEXT_COLUMNS)
    return (
        df.selectExpr(inline_structs(map(build_stats_struct, PAYMENT_COLUMNS)))
        .join(text_stats, "column_name", "left")
        .join(
            exact_quantiles(unpivot(NUMERIC_COLUMNS, "double"), ["column_name"]),
            "column_name",
            "left",
        )
        .selectExpr(
            *("column_name", "missing_count", "missing_pct"),
            f"IF({is_text}, coalesce(distinct_values, 0), NULL) AS distinct_count",
            *(
                "top_value",
                "top_count",
                "mean",
                "stddev",
                "min_value",
                "p25",
                "p50",
                "p75",
                "max_value",
            ),
        )
    )


def duplicate_transactions(
    ledger: DataFrame, dedup_keys: Sequence[str] = PAYMENT_DEDUP_KEYS
) -> DataFrame:
    """Return rows that duplicate an earlier row on `dedup_keys`, flagging those that match on all payment columns."""
    df = nullify_non_finite_money(ledger)
    non_key_columns = [name for name in PAYMENT_COLUMNS if name not in dedup_keys]
    duplicate_groups = aggregate(
        df,
        dedup_keys,
        "count(*) AS group_rows",
        "min(transaction_id) AS first_transaction_id",
        *(
            f"min_by({name}, transaction_id) AS first_{name}"
            for name in non_key_columns
        ),
    ).filter("group_rows > 1")
    is_exact_copy = (
        " AND ".join(f"{name} <=> first_{name}" for name in non_key_columns) or "true"
    )
    return (
        lookup_join(df, duplicate_groups, dedup_keys, null_safe=True)
        .filter("transaction_id != first_transaction_id")
        .selectExpr(
            "transaction_id",
            "first_transaction_id",
            "group_rows",
            f"{is_exact_copy} AS exact_copy",
        )
    )


def account_prefix_crosstab(ledger: DataFrame) -> DataFrame:
    """Count sender and recipient rows by type and account prefix (C customer, M merchant), with marginal totals."""
    pair_counts = aggregate(
        ledger,
        [
            "coalesce(type, '(missing)') AS type",
            "left(name_orig, 1) AS sender",
            "left(name_dest, 1) AS recipient",
        ],
        "count(*) AS n",
    )
    unpivoted = pair_counts.selectExpr(
        "type", "stack(2, sender, n, 0L, recipient, 0L, n) AS (prefix, sent, received)"
    )
    cube = unpivoted.filter("prefix != ''").cube("type", "prefix")
    return cube.agg(
        F.expr("sum(sent) AS sender_rows"), F.expr("sum(received) AS recipient_rows")
    ).selectExpr(
        "coalesce(type, 'All') AS type",
        "coalesce(prefix, 'All') AS prefix",
        "sender_rows",
        "recipient_rows",
    )


def balance_consistency(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Report how often the balance change matches the amount, per transaction type.

    Merchants have no recorded balance, so they are excluded from the destination checks.
    """

    def change_matches_amount(side: str) -> str:
        return f"abs(abs(new_balance_{side} - old_balance_{side}) - amount) <= {literal(tolerance)}"

    def percent_where(condition: str, row_filter: str = "true") -> str:
        return percent(
            f"count_if({row_filter} AND {condition})", f"count_if({row_filter})", 2
        )

    is_customer_dest = "startswith(name_dest, 'C')"
    return aggregate(
        nullify_non_finite_money(ledger).filter("type IS NOT NULL"),
        ["type"],
        "count(*) AS transactions",
        f"{percent_where(change_matches_amount('orig'))} AS orig_change_matches_amount_pct",
        f"{percent_where('old_balance_orig = 0')} AS orig_zero_before_pct",
        f"count_if({is_customer_dest}) AS customer_dest_rows",
        f"{percent_where(change_matches_amount('dest'), is_customer_dest)} AS dest_change_matches_amount_pct",
        f"{percent_where(f'{DEST_STAYS_ZERO} AND amount > 0', is_customer_dest)} AS dest_zero_before_and_after_pct",
    )


def flag_crosstab(ledger: DataFrame) -> DataFrame:
    """Cross-tabulate the legacy rule's flag against the label, with marginal totals and zeros for missing combinations."""
    non_null_df = ledger.filter("is_flagged_fraud IS NOT NULL AND is_fraud IS NOT NULL")
    counts = aggregate(non_null_df, ["is_flagged_fraud", "is_fraud"], "count(*) AS n")
    crosstab = materialise(
        counts.cube("is_flagged_fraud", "is_fraud")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "coalesce(string(is_flagged_fraud), 'total') AS flagged",
            "coalesce(string(is_fraud), 'total') AS fraud",
            "n",
        )
    )
    label_values = crosstab.selectExpr("collect_set(fraud)").scalar()
    flags_with_labels = crosstab.filter("fraud = 'total'").withColumn(
        "headings", label_values
    )
    zero_filled = crosstab.unionByName(
        flags_with_labels.selectExpr("flagged", "explode(headings) AS fraud", "0L AS n")
    )
    return aggregate(zero_filled, ["flagged", "fraud"], "sum(n) AS transactions")


def anomaly_counts(ledger: DataFrame) -> DataFrame:
    """Count known ledger anomalies per transaction type and class."""
    return aggregate(
        nullify_non_finite_money(ledger).filter(f"type IS NOT NULL AND {IS_LABELLED}"),
        ["type", "is_fraud"],
        "count(*) AS transactions",
        "count_if(amount = 0) AS zero_amount",
        "count_if(amount = 0 AND old_balance_orig = 0) AS zero_amount_from_empty",
        "count_if(is_flagged_fraud = 1) AS flagged",
        "count_if(amount > 200000) AS over_200k",
        "count_if(amount > 10000000) AS over_10m",
        f"count_if(startswith(name_dest, 'M') AND NOT ({DEST_STAYS_ZERO})) AS merchant_with_balance",
        "count_if(amount > old_balance_orig + 0.01D) AS exceeds_balance",
        "min(IF(is_flagged_fraud = 1, amount, NULL)) AS min_flagged_amount",
        "count(DISTINCT name_orig) AS senders",
        "count(DISTINCT name_dest) AS recipients",
    )
