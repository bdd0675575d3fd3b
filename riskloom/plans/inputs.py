"""Input table readers and model loaders shared across plans.

A job's output directory can be used as the input directory. Plans then read that job's published
transactions, score log and trained models.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.functions.features import FEATURE_LABELS
from riskloom.jobs import fraud, ledger
from riskloom.jobs import prompts as prompt_jobs
from riskloom.models.fraud_bundle import FraudBundle
from riskloom.models.prompt_bundle import PromptBundle
from riskloom.operators import (
    cleaning,
    corpus,
    evaluation,
    explanations,
    requests,
    scoring,
)
from riskloom.operators.frames import union_all, repartition_small_scan
from riskloom.sources.prompt_sets import read_prompt_sets
from riskloom.sources.scratch import materialise
from riskloom.sources.store import Store
from riskloom.sources.tables import has_table, read_table

# Default model versions. A plan's `model` argument can override these with another version in the
# bundle table or the path to a training job's output directory.
TREE_MODEL = "trees-full-v2"
LINEAR_MODEL = "linear-full-v2"
PROMPT_MODEL = "words-chars-v2"


def _should_read_output(
    spark: SparkSession, data_dir: str, table_name: str, output_name: str
) -> bool:
    """Return True if the input table is missing from `data_dir` but the equivalent job output is available."""
    return not has_table(spark, data_dir, table_name) and Store(
        spark, data_dir
    ).is_current(output_name)


def read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    if _should_read_output(spark, data_dir, "ledger_rows", ledger.TRANSACTIONS):
        return ledger.open_transactions(Store(spark, data_dir))
    return read_table(spark, data_dir, "ledger_rows")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ledger rows, matching what would be published to the transaction table."""
    return cleaning.valid_rows(read_raw_ledger(spark, data_dir))


def logged_scores(
    spark: SparkSession, data_dir: str, training_dir: str | None = None
) -> DataFrame:
    if training_dir or _should_read_output(
        spark, data_dir, "fraud_score_log", fraud.SCORE_LOG
    ):
        return fraud.read_score_log(Store(spark, training_dir or data_dir))
    return read_table(spark, data_dir, "fraud_score_log")


def read_labelled_scores(
    spark: SparkSession, data_dir: str, training_dir: str | None = None
) -> DataFrame:
    return evaluation.labelled_scores(
        logged_scores(spark, data_dir, training_dir), read_raw_ledger(spark, data_dir)
    )


def load_fraud_model(spark: SparkSession, data_dir: str, model: str) -> FraudBundle:
    if "/" in model:
        return fraud.load_model(Store(spark, model))
    if model == TREE_MODEL and _should_read_output(
        spark, data_dir, "fraud_bundles", fraud.BUNDLE
    ):
        return fraud.load_model(Store(spark, data_dir))
    return FraudBundle.from_table(read_table(spark, data_dir, "fraud_bundles"), model)


def load_feature_labels(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the default model's feature display labels, falling back to `FEATURE_LABELS` if the model is missing."""
    try:
        return {
            feature.name: feature.label
            for feature in load_fraud_model(spark, data_dir, TREE_MODEL).features
        }
    except MissingInputError:
        return FEATURE_LABELS


def read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        read_table(spark, data_dir, "scoring_requests").distinct()
    )


def read_explained_requests(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    """Return the accepted requests in the model's scope, with their scores and top factors."""
    bundle = load_fraud_model(spark, data_dir, model)
    validated = materialise(
        read_validated_requests(spark, data_dir).select(
            "accepted", *requests.ACCEPTED_COLUMNS
        )
    )
    return explanations.explain_payments(
        scoring.score_payments(validated.filter("accepted"), bundle), bundle
    )


def load_prompt_model(spark: SparkSession, data_dir: str, model: str) -> PromptBundle:
    if "/" in model:
        return prompt_jobs.load_model(Store(spark, model))
    if model == PROMPT_MODEL and _should_read_output(
        spark, data_dir, "prompt_bundles", prompt_jobs.BUNDLE
    ):
        return prompt_jobs.load_model(Store(spark, data_dir))
    return PromptBundle.from_table(read_table(spark, data_dir, "prompt_bundles"), model)


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both labelled prompt datasets and union them under a common schema."""
    datasets = read_prompt_sets(spark, data_dir, corpus.PROMPT_SETS)
    return union_all(corpus.as_prompts(df, source) for source, df in datasets.items())


def kept_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.kept_prompts(
        corpus.audit_prompts(repartition_small_scan(read_prompts(spark, data_dir)))
    )
