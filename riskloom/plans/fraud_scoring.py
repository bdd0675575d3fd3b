"""Scoring and explaining payments with a saved fraud model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.ledger import format_display_id
from riskloom.operators import explanations, requests, scoring
from riskloom.operators.model_table import build_model_table
from riskloom.plans.inputs import (
    LINEAR_MODEL,
    TREE_MODEL,
    read_validated_requests,
    read_explained_requests,
    load_fraud_model,
    transactions,
)
from riskloom.sources.scratch import materialise
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table


def score_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TREE_MODEL,
) -> DataFrame:
    """Assign a fraud score and risk level to every transaction, and write the scored ledger."""
    scored = scoring.score_payments(
        transactions(spark, data_dir), load_fraud_model(spark, data_dir, model)
    )
    return Store(spark, output_dir).write(
        "scored_ledger", scored.select("transaction_id", *scoring.PREDICTION_COLUMNS)
    )


def validate_scoring_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate scoring requests, report each invalid field, and write the accepted and quarantined requests."""
    validated = materialise(read_validated_requests(spark, data_dir))
    Store(spark, output_dir).write_all(
        {
            "accepted_requests": validated.filter("accepted").select(
                *requests.ACCEPTED_COLUMNS
            ),
            "quarantined_requests": validated.filter("NOT accepted").select(
                *requests.REJECTED_COLUMNS
            ),
        }
    )
    value_exprs = (
        f"IF(accepted, {name}, NULL) AS {name}"
        for name in ("transaction_ref", "type", "amount")
    )
    return validated.selectExpr("request_id", "accepted", "problems", *value_exprs)


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the display IDs in scoring requests to transactions and their ground-truth labels."""
    return requests.lookup_transactions(
        read_table(spark, data_dir, "scoring_requests"), transactions(spark, data_dir)
    )


def tree_attributions(
    spark: SparkSession, data_dir: str, model: str = TREE_MODEL
) -> DataFrame:
    """Compute exact per-transaction feature attributions for a tree model."""
    bundle = load_fraud_model(spark, data_dir, model)
    return explanations.attributions(
        build_model_table(transactions(spark, data_dir)), bundle
    )


def linear_attributions(
    spark: SparkSession, data_dir: str, model: str = LINEAR_MODEL
) -> DataFrame:
    """Compute per-transaction feature attributions for a linear model, relative to the average transaction."""
    bundle = load_fraud_model(spark, data_dir, model)
    return explanations.attributions(
        build_model_table(transactions(spark, data_dir)), bundle
    )


def global_feature_importance(
    spark: SparkSession, data_dir: str, model: str = TREE_MODEL
) -> DataFrame:
    """Rank features by attribution magnitude across all transactions."""
    bundle = load_fraud_model(spark, data_dir, model)
    return explanations.global_importance(
        build_model_table(transactions(spark, data_dir)), bundle
    )


def feature_effect_directions(
    spark: SparkSession, data_dir: str, model: str = TREE_MODEL
) -> DataFrame:
    """Report whether high and low values of each feature increase or decrease the fraud score."""
    bundle = load_fraud_model(spark, data_dir, model)
    return explanations.effect_directions(
        build_model_table(transactions(spark, data_dir)), bundle
    )


def factor_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feature value as a factual, human-readable description."""
    return explanations.factor_descriptions(transactions(spark, data_dir))


def explain_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TREE_MODEL,
) -> DataFrame:
    """Describe the top five factors for each MEDIUM or HIGH risk transaction, and write its case facts."""
    bundle = load_fraud_model(spark, data_dir, model)
    alerts = scoring.alerts(transactions(spark, data_dir), bundle)
    explained = materialise(explanations.explain_payments(alerts, bundle))
    Store(spark, output_dir).write(
        "case_facts.json",
        explanations.case_facts(explained, format_display_id("transaction_id")),
    )
    return explanations.factor_rows(explained, "transaction_id")


def explain_scoring_requests(
    spark: SparkSession, data_dir: str, model: str = TREE_MODEL
) -> DataFrame:
    """Describe the top five factors for each accepted request that the model can score."""
    return explanations.factor_rows(
        read_explained_requests(spark, data_dir, model), "request_id"
    )
