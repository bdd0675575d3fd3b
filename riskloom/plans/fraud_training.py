"""Feature engineering, dataset splits and training for fraud models.

Models are fitted on all training rows by default. For a very large ledger, `max_class_rows` caps the sample per class.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import assessment, fraud, tuning
from riskloom.models.fraud_training import DEFAULT_KINDS, Boosted, Forest, Logistic
from riskloom.operators import model_table
from riskloom.plans.inputs import transactions
from riskloom.sources.store import Store


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 model features for every transfer and cash-out."""
    return model_table.build_model_table(transactions(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's univariate separation of fraudulent and legitimate transactions."""
    return model_table.feature_separation(fraud_features(spark, data_dir))


def collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs."""
    return model_table.collinear_features(fraud_features(spark, data_dir))


def build_model_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model table in stratified 70/15/15 train, validation and test splits."""
    splits = fraud.build_splits(transactions(spark, data_dir), Store(spark, output_dir))
    return splits.select("transaction_id", "is_fraud", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row count and fraud rate of each split without writing any output."""
    return model_table.split_summary(
        model_table.with_split(fraud_features(spark, data_dir))
    )


def fraud_logistic_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Train and save a class-weighted logistic regression, and score every transfer and cash-out."""
    return fraud.fit_and_score(
        transactions(spark, data_dir),
        Logistic(),
        Store(spark, output_dir),
        max_class_rows,
    )


def fraud_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Train and save a class-weighted random forest, and score every transfer and cash-out."""
    return fraud.fit_and_score(
        transactions(spark, data_dir),
        Forest(),
        Store(spark, output_dir),
        max_class_rows,
    )


def fraud_boosted_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Train and save class-weighted boosted trees, and score every transfer and cash-out."""
    return fraud.fit_and_score(
        transactions(spark, data_dir),
        Boosted(),
        Store(spark, output_dir),
        max_class_rows,
    )


def _store_with_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_dir)
    if not store.is_current(fraud.SPLIT_SUMMARY, since=fraud.SPLITS):
        fraud.build_splits(transactions(spark, data_dir), store)
    return store


def compare_fraud_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse: bool = True,
    tuned: bool = False,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Compare three model types on two feature sets against two rule baselines, using the validation split.

    Existing splits in `output_dir` are reused, as are saved models unless `reuse` is False. If `tuned` is
    True, all models are retrained with the hyperparameters that `tune_fraud_model` saved there.
    """
    store = _store_with_splits(spark, data_dir, output_dir)
    model_kinds = tuning.load_tuned_kinds(store) if tuned else DEFAULT_KINDS
    comparison = fraud.compare_models(
        store, model_kinds, reuse=reuse and not tuned, max_class_rows=max_class_rows
    )
    return comparison.drop("train_seconds")


def finalise_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Select the model to deploy, set its risk thresholds, evaluate it once on the test split and save it.

    If `output_dir` has no up-to-date model comparison, only models using the full feature set are fitted.
    """
    store = _store_with_splits(spark, data_dir, output_dir)
    if not store.is_current(fraud.COMPARISON, since=fraud.SPLITS):
        fraud.compare_models(
            store, feature_sets=["full"], reuse=True, max_class_rows=max_class_rows
        )
    return fraud.finalise_model(store)


def evaluate_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Evaluate the final model in `output_dir` by threshold, by risk level and against the rule baselines.

    Trains the model first if needed. The directory can then be passed as `score_log` to `fraud_evaluation` plans.
    """
    store = Store(spark, output_dir)
    if not all(
        store.is_current(fraud.OUTCOME, since=upstream)
        for upstream in (fraud.SPLITS, fraud.COMPARISON)
    ):
        finalise_fraud_model(spark, data_dir, store.root, max_class_rows)
    return assessment.assess_model(store, transactions(spark, data_dir))


def rebuild_fraud_system(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Run the pipeline from CSV ingestion to a saved, evaluated fraud model, resuming an interrupted run by default."""
    return fraud.rebuild(
        data_dir, Store(spark, output_dir), resume=resume, max_class_rows=max_class_rows
    )


def tune_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Compare each model type's deployed hyperparameters with alternatives on a holdout from the training split."""
    splits = model_table.with_split(fraud_features(spark, data_dir))
    return tuning.tune(splits, Store(spark, output_dir), max_class_rows=max_class_rows)
