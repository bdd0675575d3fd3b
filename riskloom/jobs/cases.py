"""Build case facts from transactions and generate narratives grounded in those facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.functions.ledger import BALANCE_COLUMNS
from riskloom.models.fraud_bundle import FraudBundle
from riskloom.operators import explanations, grounding, narratives, scoring
from riskloom.operators.requests import lookup_transactions
from riskloom.session import task_count
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store

MAX_INVESTIGATION_FACTORS = 6


def generate_narratives(
    cases_df: DataFrame,
    store: Store,
    writer_factory: Callable[[], narratives.Writer] | None = None,
) -> DataFrame:
    """Generate an LLM narrative for each case from its facts alone, keeping only grounded output.

    Raw responses are persisted so that reading the result does not call the LLM again. Without
    `writer_factory`, no LLM is called: each case gets its request and the template narrative.
    """
    if writer_factory is not None:
        cases_df = cases_df.repartition(task_count(store.spark), "case_id")
    drafts_df = store.write(
        "drafts",
        narratives.with_replies(narratives.with_requests(cases_df), writer_factory),
    )
    llm_called = f"stop_reason != '{grounding.NO_MODEL}'"
    return grounding.final_explanations(
        drafts_df, "facts", "reply_schema", was_asked=llm_called
    )


def investigate(
    requests_df: DataFrame, transactions_df: DataFrame, model: FraudBundle, store: Store
) -> DataFrame:
    """Look up each requested transaction by display id, then score and explain it regardless of risk level.

    An explained request yields one row per top factor, and its case facts are written without the
    ground-truth label. A malformed, unknown or out-of-scope id yields one row with a `factor_rank` of 0.
    """
    lookup_df = lookup_transactions(requests_df, transactions_df, BALANCE_COLUMNS)
    scored_df = scoring.score_payments(lookup_df, model).selectExpr(
        "* EXCEPT (risk_level)", "IF(status = 'found', risk_level, NULL) AS risk_level"
    )
    scored_df = Staged(scored_df).rows
    explained_df = Staged(
        explanations.explain_payments(scored_df, model, MAX_INVESTIGATION_FACTORS)
    ).rows
    provenance_columns = (
        "request_id",
        "'template' AS generated_by",
        "'no_model_asked' AS fallback",
    )
    store.write(
        "case_facts.json",
        explanations.case_facts(explained_df, "transaction_ref", *provenance_columns),
    )

    output_columns = (
        *lookup_df.drop("step", *BALANCE_COLUMNS).columns,
        "in_model_scope",
        "fraud_score",
        "risk_level",
    )
    unexplained_df = scored_df.filter("in_model_scope IS NOT TRUE").selectExpr(
        *output_columns, "0 AS factor_rank"
    )
    return explanations.factor_rows(explained_df, *output_columns).unionByName(
        unexplained_df, allowMissingColumns=True
    )
