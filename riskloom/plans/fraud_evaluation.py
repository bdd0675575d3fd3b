"""Fraud model evaluation and monitoring based on logged scores.

Scores come from the `fraud_score_log` input table, unless `score_log` points to a training run's output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import calibration, evaluation, metrics, monitoring
from riskloom.operators.evaluation import MODEL_KEY, VALIDATION
from riskloom.plans.inputs import read_labelled_scores, logged_scores, transactions


def model_metrics(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, exact ROC AUC and average precision per model and split."""
    return metrics.ranking_metrics(
        read_labelled_scores(spark, data_dir, score_log), [*MODEL_KEY, "split"]
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Compute each model's full precision-recall curve on the validation split."""
    curve = metrics.score_curve(
        read_labelled_scores(spark, data_dir, score_log).filter(VALIDATION), MODEL_KEY
    )
    return curve.select(*MODEL_KEY, "score", "tp", "fp", "precision", "recall")


def risk_boundaries(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Derive each model's MEDIUM and HIGH risk thresholds from precision targets on the validation split."""
    return metrics.find_score_boundaries(
        read_labelled_scores(spark, data_dir, score_log).filter(VALIDATION), MODEL_KEY
    )


def select_model(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Select the model to deploy for each feature set."""
    scores = read_labelled_scores(spark, data_dir, score_log).filter(VALIDATION)
    candidates = metrics.ranking_metrics(scores, ["feature_set", *MODEL_KEY])
    return evaluation.select_model(candidates.filter("pr_auc IS NOT NULL"))


def threshold_table(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Count each model's false negatives and false positives at five thresholds."""
    return evaluation.threshold_table(read_labelled_scores(spark, data_dir, score_log))


def risk_level_table(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Summarise fraud per risk level on the test split, using thresholds from the validation split."""
    return evaluation.risk_level_table(read_labelled_scores(spark, data_dir, score_log))


def calibration_table(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Compare mean score and observed fraud rate per score band."""
    return evaluation.calibration_table(
        read_labelled_scores(spark, data_dir, score_log)
    )


def system_comparison(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Compare each model at both risk thresholds against the rule baselines on the test split."""
    return evaluation.system_comparison(
        read_labelled_scores(spark, data_dir, score_log)
    )


def case_picks(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Select a typical true positive, the worst false negative and the worst false positive for each model."""
    return evaluation.case_picks(read_labelled_scores(spark, data_dir, score_log))


def review_sample(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Sample 300 fraudulent and 700 legitimate transactions from the test split for analyst review."""
    return evaluation.review_sample(
        transactions(spark, data_dir), logged_scores(spark, data_dir, score_log)
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Convert test scores to probabilities using isotonic regression fitted on the validation split."""
    return calibration.isotonic_calibration(
        read_labelled_scores(spark, data_dir, score_log)
    )


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Fit a sigmoid calibrator per model on the validation split and measure the improvement on the test split."""
    return calibration.sigmoid_calibration(
        read_labelled_scores(spark, data_dir, score_log)
    )


def score_drift(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Detect the days on which a model's scores drift from its historical distribution."""
    scores = monitoring.dated_scores(
        logged_scores(spark, data_dir, score_log)
    ).distinct()
    return monitoring.score_drift(monitoring.daily_score_stats(scores))
