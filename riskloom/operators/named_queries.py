"""Registry of named analyst queries over the published transactions."""

from pyspark.sql import DataFrame

from riskloom.operators import accounts, analysis, chains

# Maps each query to its display sort columns; a leading minus means descending.
_QUERY_SORT_ORDER = {
    analysis.dataset_overview: (),
    analysis.fraud_rate_by_type: ("-fraud_rate_pct", "-transactions", "type"),
    analysis.amount_profile_by_class: ("type", "class"),
    analysis.fraud_rate_by_amount_band: ("amount_band",),
    analysis.fraud_by_day: ("day",),
    analysis.fraud_by_hour_of_day: ("hour_of_day",),
    analysis.top_fraud_transactions: (),
    analysis.existing_rule_performance: (),
    analysis.full_balance_drain_rule: ("pattern",),
    analysis.origin_balance_inconsistency: ("origin_balance_state",),
    analysis.high_risk_pattern_matrix: (
        "-fraud_rate_pct",
        "drains_origin",
        "dest_stays_zero",
    ),
    chains.transfer_to_cashout_chains: (
        "-matched_pairs",
        "transfer_is_fraud",
        "cashout_is_fraud",
    ),
    chains.chain_linkage: (),
    accounts.suspicious_destination_accounts: (),
    accounts.suspicious_origin_accounts: (),
    accounts.account_activity: (),
}
NAMED_QUERIES = {query.__name__: query for query in _QUERY_SORT_ORDER}


def get_query_descriptions() -> dict[str, str]:
    """Return the question each named query answers, taken from its docstring."""
    return {
        name: query.__doc__.partition("?")[0] + "?"
        for name, query in NAMED_QUERIES.items()
    }


def run_named_query(name: str, transactions: DataFrame, **parameters) -> DataFrame:
    """Run a named query and apply its display sort order, if any."""
    if name not in NAMED_QUERIES:
        raise KeyError(
            f"There is no query '{name}'. Choose from: {', '.join(NAMED_QUERIES)}"
        )
    query = NAMED_QUERIES[name]
    result = query(transactions, **parameters)
    sort_keys = _QUERY_SORT_ORDER[query]
    if not sort_keys:
        return result
    return result.orderBy(
        [key.lstrip("-") for key in sort_keys],
        ascending=[not key.startswith("-") for key in sort_keys],
    )
