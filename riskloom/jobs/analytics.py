"""Run analyst queries and fraud scoring on the stored transaction table."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.jobs import ledger
from riskloom.models.fraud_bundle import FraudBundle
from riskloom.operators import accounts, analysis, scoring
from riskloom.operators.frames import aggregate
from riskloom.operators.named_queries import NAMED_QUERIES, run_named_query
from riskloom.session import concurrently
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store

SCORED_LEDGER = "scored_ledger"

# Named queries that share a table scan, grouped by the staged dataset they read instead of the full table.
_HOURLY_QUERIES = ("fraud_by_day", "fraud_by_hour_of_day")
_PATTERN_QUERIES = (
    "dataset_overview",
    "fraud_rate_by_type",
    "amount_profile_by_class",
    "fraud_rate_by_amount_band",
    "existing_rule_performance",
    "full_balance_drain_rule",
    "origin_balance_inconsistency",
    "high_risk_pattern_matrix",
)
_EXTRACT_QUERIES = ("top_fraud_transactions", "chain_linkage", "account_activity")


def run_named_queries(store: Store, account: str | None = None) -> dict[str, DataFrame]:
    """Write each named query's result under `answers/`. `account` defaults to the busiest recipient."""
    transactions_df = ledger.open_transactions(store)
    account = (
        accounts.busiest_recipient(transactions_df) if account is None else account
    )
    extract_filter = f"is_fraud = 1 OR name_orig = {literal(account)} OR name_dest = {literal(account)}"
    with (
        Staged(analysis.hourly_summary(transactions_df)) as hourly,
        Staged(analysis.pattern_summary(transactions_df)) as patterns,
        Staged(transactions_df.filter(extract_filter)) as extract,
    ):
        shared_sources = {
            _HOURLY_QUERIES: hourly.rows,
            _PATTERN_QUERIES: patterns.rows,
            _EXTRACT_QUERIES: extract.rows,
        }
        source_by_query = {
            name: df for names, df in shared_sources.items() for name in names
        }
        params_by_query = {
            "account_activity": {"account": account},
            "suspicious_origin_accounts": {"frauds": extract.rows},
        }

        def run_and_save(name: str) -> DataFrame:
            result_df = run_named_query(
                name,
                source_by_query.get(name, transactions_df),
                **params_by_query.get(name, {}),
            )
            return store.write(f"answers/{name}", result_df)

        return dict(
            zip(NAMED_QUERIES, concurrently(store.spark, run_and_save, NAMED_QUERIES))
        )


def score_table(store: Store, model: FraudBundle) -> DataFrame:
    """Overwrite the stored table's scores. Type, label and lineage are included so reports need no join."""
    scored_df = scoring.score_payments(
        ledger.read_with_lineage(store), model
    ).selectExpr(
        "transaction_id",
        *scoring.PREDICTION_COLUMNS,
        "type",
        "is_fraud",
        "correction_id IS NOT NULL AS is_corrected",
        "file_name IS NOT NULL AS is_delivered",
    )
    return store.write(SCORED_LEDGER, scored_df)


def refresh_analytics(store: Store, model: FraudBundle) -> DataFrame:
    """Run the queries and scoring, and return fraud, changed-row and alert metrics per transaction type."""
    fraud_by_type_df = run_named_queries(store)["fraud_rate_by_type"]
    alerts_df = aggregate(
        score_table(store, model),
        ["type"],
        "count_if(is_corrected) AS corrected_rows",
        "count_if(is_delivered) AS delivered_rows",
        "count_if(risk_level = 'MEDIUM') AS medium_alerts",
        "count_if(risk_level = 'HIGH') AS high_alerts",
        "count_if(risk_level != 'LOW' AND is_fraud = 1) AS caught_fraud",
        "avg(fraud_score) AS mean_score",
    )
    return fraud_by_type_df.join(alerts_df, "type")
