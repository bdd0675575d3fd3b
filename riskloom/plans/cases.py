"""LLM-generated case narratives and their grounding checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.cases import investigate, generate_narratives
from riskloom.operators import grounding
from riskloom.operators.narratives import Writer
from riskloom.plans.inputs import (
    TREE_MODEL,
    read_explained_requests,
    load_feature_labels,
    load_fraud_model,
    transactions,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table


def _load_draft_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts = read_table(spark, data_dir, "case_drafts").dropDuplicates(["case_id"])
    return grounding.drafts_to_cases(drafts, load_feature_labels(spark, data_dir))


def draft_case_narratives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connect: Callable[[], Writer] | None = None,
) -> DataFrame:
    """Regenerate each recorded case's narrative using the LLM client from `connect`, or the template as a fallback."""
    return generate_narratives(
        _load_draft_cases(spark, data_dir).drop("stop_reason", "reply"),
        Store(spark, output_dir),
        connect,
    )


def investigate_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TREE_MODEL,
    connect: Callable[[], Writer] | None = None,
) -> DataFrame:
    """Score and explain each request in the model's scope, then generate and validate its narrative."""
    cases = grounding.requests_to_cases(read_explained_requests(spark, data_dir, model))
    return generate_narratives(cases, Store(spark, output_dir), connect)


def investigate_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TREE_MODEL,
) -> DataFrame:
    """Resolve each request's display ID to its transaction, score and top six factors, regardless of risk level."""
    bundle = load_fraud_model(spark, data_dir, model)
    requests = read_table(spark, data_dir, "scoring_requests")
    return investigate(
        requests, transactions(spark, data_dir), bundle, Store(spark, output_dir)
    )


def grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each LLM-generated reason against the facts provided to the model."""
    return grounding.grounding_check(_load_draft_cases(spark, data_dir))


def investigate_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one final explanation per case from the draft's grounded reasons, falling back to a template."""
    explanations = Store(spark, output_dir).write(
        "case_explanations",
        grounding.final_explanations(_load_draft_cases(spark, data_dir)),
    )
    return explanations.selectExpr(
        "case_id",
        "generated_by",
        "fallback",
        "summary",
        "reasons.feature AS reason_features",
        "size(grounding_problems) AS dropped_reasons",
    )
